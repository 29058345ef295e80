import pytest

from tests.support import CAMPAIGN_CSV_HEADER, collect_sorted_rows
from viewmill import jobs
from viewmill.sources.campaign_csv import read_campaign_csv

# Synthetic CSV lines with typical manual editing errors, mapped to their expected rows.
CSV_LINE_CASES = {
    '1,10,"Spring, \\"early\\""': (1, 10, 'Spring, "early"'),
    '2,20," padded "': (2, 20, " padded "),
    "3,30": (3, 30, None),
    "4,40,Name,extra": (4, 40, "Name"),
    "5,99999999999,Large": (5, None, "Large"),
    "n/a,60,春": (None, 60, "春"),
    "\t": (None, None, None),
}


@pytest.fixture
def file(tmp_path):
    path = tmp_path / "campaigns.csv"
    path.write_text(
        "\r\n".join([CAMPAIGN_CSV_HEADER, "", *CSV_LINE_CASES, "  "]), encoding="utf-8"
    )
    return path


def test_parses_invalid_fields_as_null_and_skips_blank_lines(spark, file):
    assert collect_sorted_rows(read_campaign_csv(spark, str(file))) == list(
        CSV_LINE_CASES.values()
    )


@pytest.mark.parametrize(
    "text, row",
    [
        (
            '\ufeff"Campaign_Name",note,CAMPAIGN_ID,network_id\n"a, \\"b\\"","x,y",10,1',
            (1, 10, 'a, "b"'),
        ),
        ("campaign_id,network_id\n10,1,Unnamed", (1, 10, None)),
    ],
)
def test_resolves_columns_by_name(spark, file, text, row):
    file.write_text(text, encoding="utf-8")
    assert collect_sorted_rows(read_campaign_csv(spark, str(file))) == [row]


def test_infers_schema_from_valid_file(spark, file):
    file.write_text(f'{CAMPAIGN_CSV_HEADER}\n1,10,"Spring"\n')
    assert (
        read_campaign_csv(spark, str(file), infer_types=True).dtypes
        == read_campaign_csv(spark, str(file)).dtypes
    )


def test_missing_or_empty_file_error_includes_filename(spark, tmp_path):
    path = tmp_path / "list.csv"
    with pytest.raises(FileNotFoundError, match="list.csv is missing"):
        read_campaign_csv(spark, str(path))
    path.touch()
    with pytest.raises(ValueError, match="list.csv is empty"):
        read_campaign_csv(spark, str(path))


def test_load_fails_without_saved_files(spark, empty_dir):
    with pytest.raises(FileNotFoundError):
        jobs.load_campaign_csv(spark, empty_dir)
