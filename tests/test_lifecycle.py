"""Test campaign file releases and archive retention. All rows are synthetic."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    CAMPAIGN_CSV_HEADER,
    assert_same_rows,
    timestamp_at,
    create_df,
    make_archive_record,
    collect_sorted_rows,
    write_tables,
)
from viewmill import jobs, schemas
from viewmill.functions.clock import DAY
from viewmill.operators.joins import broadcast_if_small
from viewmill.paths import OwnedFolder, SharedPath
from viewmill.plans.archive import retention
from viewmill.plans.archive.retention import CUTOFFS, RetainedArchive
from viewmill.settings import CAMPAIGN_FILE
from viewmill.sources.campaign_csv import read_campaign_csv
from viewmill.sources.tables import read_view_log

# File versions with their expected statuses. The fifth omits exactly a quarter of the active campaigns.
CSV_VERSIONS = [
    ("bad_header", ["network_id, campaign_id", "1,10"]),
    ("released", [CAMPAIGN_CSV_HEADER, "1,10,a", "1,20,b", "1,30,c", "1,40,d"]),
    ("shrunk", [CAMPAIGN_CSV_HEADER, "1,10,a", "1,20,b"]),
    ("shrunk", [CAMPAIGN_CSV_HEADER, "1,10,a", "1,20,b"]),
    ("released", ["CAMPAIGN_ID,note,Network_Id", '10,"x,y",2', "20,,2", "", "30"]),
    ("empty", [CAMPAIGN_CSV_HEADER, "1,none,a"]),
]


@pytest.fixture
def saves_dir(tmp_path) -> str:
    lines = [
        (timestamp_at(saved_at), *line)
        for saved_at, (_, csv_lines) in enumerate(CSV_VERSIONS)
        for line in enumerate(csv_lines, start=1)
    ]
    return write_tables(tmp_path / "tables", campaign_files=lines)


def read_released_campaigns(spark, folder: Path) -> list[tuple]:
    (path,) = folder.glob(f"*/{CAMPAIGN_FILE}")
    return collect_sorted_rows(read_campaign_csv(spark, str(path)))


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_releases_only_valid_files_and_logs_rejections(
    spark, saves_dir, tmp_path, caplog
):
    actual = collect_sorted_rows(
        jobs.release_campaign_files(spark, saves_dir, str(tmp_path))
    )
    active_versions = [None, 1, 1, 1, 4, 4]
    assert sorted({row[:3] for row in actual}) == [
        (timestamp_at(n), CSV_VERSIONS[n][0], timestamp_at(active_versions[n]))
        for n in range(len(CSV_VERSIONS))
    ]
    assert actual[0][2:] == (None,) * 5
    assert [row[3:] for row in actual[-3:]] == [
        (2, 2, 10, None),
        (3, 2, 20, None),
        (5, None, 30, None),
    ]
    assert read_released_campaigns(spark, tmp_path) == [row[4:] for row in actual[-3:]]
    rejection_reasons = [
        line.split()[-1] for line in caplog.messages if "refused" in line
    ]
    assert rejection_reasons == ["bad_header", "shrunk", "shrunk", "empty"]


def test_interrupted_release_keeps_previous_version_and_tolerance_is_configurable(
    spark, saves_dir, tmp_path, monkeypatch
):
    allowed_calls = iter([OwnedFolder.replace] * 2)
    monkeypatch.setattr(
        OwnedFolder, "replace", lambda *args: next(allowed_calls)(*args)
    )
    with pytest.raises(StopIteration):
        jobs.release_campaign_files(spark, saves_dir, str(tmp_path), tolerated_loss=0.5)
    assert read_released_campaigns(spark, tmp_path) == [(1, 10, "a"), (1, 20, "b")]


def test_expired_rows_are_deleted_from_storage(spark, odd_dir, tmp_path):
    summary_df = jobs.archive_retention(spark, odd_dir, str(tmp_path))
    stored_df = spark.read.parquet(*map(str, tmp_path.glob("*/records/*/*/*.parquet")))
    assert (
        stored_df.count()
        == sum(row[-1] for row in collect_sorted_rows(summary_df))
        < read_view_log(spark, odd_dir).count()
    )


def test_expiry_is_idempotent_and_recovers_from_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    def simulate_connection_loss(*_args):
        raise OSError("lost the connection")

    archive = RetainedArchive(SharedPath(spark, str(tmp_path)))
    archive.create(read_view_log(spark, odd_dir))
    initial_summary_df = archive.summary()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive.records, "replace", simulate_connection_loss)
        archive.expire(date(2025, 3, 9))
    assert_same_rows(archive.summary(), initial_summary_df)
    for day in (8, 9, 9, 10, 8):
        archive.expire(date(2025, 3, day))
    assert_same_rows(
        archive.summary(), jobs.archive_retention(spark, odd_dir, cutoffs=CUTOFFS[-1:])
    )


def test_expiry_does_not_rewrite_expired_views(spark, tmp_path, writes):
    records = [make_archive_record(str(i), 0, 10, 10) for i in range(500)] + [
        make_archive_record("7", 0, 10, 10, received=DAY)
    ]
    archive = RetainedArchive(SharedPath(spark, str(tmp_path)))
    archive.create(create_df(spark, records, schemas.ARCHIVED_VIEW))
    writes.clear()
    archive.expire(date(2025, 3, 18))
    assert sum(write.row_count for write in writes) < 10
    assert sum(write.plan.count("partial_max") for write in writes) == 1
    assert collect_sorted_rows(archive.summary()) == [
        (10, date(2025, 3, 17), 500, 500, 5_000, 0, 0)
    ]


@pytest.mark.parametrize(
    "limit, join", [(51, "BroadcastHashJoin"), (50, "SortMergeJoin")]
)
def test_expiry_estimates_duplicate_id_size_without_extra_scan(
    spark, tmp_path, writes, monkeypatch, limit, join
):
    """The three IDs present on both days are estimated at 51 bytes. Repeated and null IDs do not add to the size."""
    first_day_rows = [
        make_archive_record(view_id, 0, 10, 10)
        for view_id in ("a", "", "é", None, "never copied")
    ]
    second_day_rows = [
        make_archive_record(view_id, 0, 10, 10, received=DAY)
        for view_id in ("a", "", "é", None, "kept")
    ]
    archive = RetainedArchive(SharedPath(spark, str(tmp_path)))
    archive.create(
        create_df(spark, (first_day_rows + second_day_rows) * 2, schemas.ARCHIVED_VIEW)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            retention,
            "broadcast_if_small",
            partial(broadcast_if_small, limit_bytes=limit),
        )
        patch.setattr(
            type(spark.range(0)),
            "collect",
            lambda _df: pytest.fail("a query ran besides the writes"),
        )
        archive.expire(date(2025, 3, 18))
    assert re.search(rf"{join} .*LeftAnti", writes[-1].plan)
    assert collect_sorted_rows(archive.summary()) == [
        (10, date(2025, 3, 17), 4, 4, 40, 1, 4)
    ]


def test_expiry_deduplicates_only_non_null_ids_across_days(spark, tmp_path):
    records = [
        *[make_archive_record("a", 0, 10, 10)] * 2,
        *[
            make_archive_record("a", 0, 99, 20, received=day * DAY)
            for day in (1, 2, 2, 3)
        ],
        *[
            make_archive_record("", None, None, None, received=day * DAY)
            for day in (1, 2, 3)
        ],
        *[
            make_archive_record(None, 0, 10, 10, received=day * DAY)
            for day in (0, 2, 2)
        ],
        make_archive_record("b", 9, 5, 10),
        make_archive_record("kept", 0, 10, 10, received=2 * DAY),
        make_archive_record("kept", 0, 10, 30, received=3 * DAY),
    ]
    cutoffs = [date(2025, 3, day) for day in (16, 18, 19, 25)]
    data_dir = write_tables(tmp_path, view_log=records)
    day = date(2025, 3, 17)
    assert collect_sorted_rows(
        jobs.archive_retention(spark, data_dir, cutoffs=cutoffs[:3])
    ) == [
        (10, day, 2, 2, 6, 1, 3),
        (30, day, 0, 0, 0, 0, 1),
        (None, None, 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        jobs.archive_retention(spark, data_dir, cutoffs=cutoffs[3:])
    ) == [
        (10, day, 3, 3, 16, 0, 0),
        (None, None, 1, 0, 0, 0, 0),
    ]
