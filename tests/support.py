"""Test helpers for building small input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmill import schemas
from viewmill.sql import expand_shared_definitions

TABLE_SCHEMAS = {
    "view_messages": schemas.MESSAGE,
    "view_log": schemas.ARCHIVED_VIEW,
    "campaigns": schemas.CAMPAIGN,
    "campaign_files": schemas.CAMPAIGN_LINE,
    "fast_clock_messages": schemas.MESSAGE,
    "loose_messages": schemas.MESSAGE,
}

CAMPAIGN_CSV_HEADER = "network_id,campaign_id,campaign_name"
BASE_TIMESTAMP = datetime(2025, 3, 17, tzinfo=UTC)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after BASE_TIMESTAMP, the start time of the test topics."""
    return None if seconds is None else BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_payload(view_id, start, end, campaign_id, banner_id=1) -> bytes:
    """Serialize a view event in the producer's JSON format. Times are given in seconds after BASE_TIMESTAMP."""
    start_iso, end_iso = (
        timestamp_at(seconds) and timestamp_at(seconds).replace(tzinfo=None).isoformat()
        for seconds in (start, end)
    )
    values = (view_id, start_iso, end_iso, banner_id, campaign_id)
    return json.dumps(dict(zip(schemas.VIEW.names, values))).encode()


def make_message(
    offset: int, arrival: float, value: bytes | None, partition: int = 0
) -> tuple:
    return offset, partition, "view_log", None, value, timestamp_at(arrival), 0


def make_archive_record(
    view_id, start, end, campaign_id, banner_id=1, received=None
) -> tuple:
    """Build an archived view row. `received` defaults to the view's end time."""
    return (
        view_id,
        timestamp_at(start),
        timestamp_at(end),
        banner_id,
        campaign_id,
        timestamp_at((end or 0) if received is None else received),
    )


def campaign_file(saved_at: float, *lines: str) -> list[tuple]:
    return [
        (timestamp_at(saved_at), line_number, line)
        for line_number, line in enumerate([CAMPAIGN_CSV_HEADER, *lines], start=1)
    ]


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pyarrow.parquet.write_table(
            create_arrow_table(rows_by_table.get(name, ()), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pyarrow.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pyarrow.table(connection.sql(query))


def _normalize_value(value):
    return (
        value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pyarrow.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_sorted_rows(result), key=_sort_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


class Write(NamedTuple):
    plan: str
    row_count: int


def list_parquet_files(folder: Path | str) -> list[Path]:
    """Recursively list the Parquet files under `folder` as sorted relative paths."""
    return sorted(file.relative_to(folder) for file in Path(folder).rglob("*.parquet"))


def read_archive_records(data_dir: str) -> pandas.DataFrame:
    return run_sql(
        data_dir, expand_shared_definitions("WITH ${records} FROM records")
    ).to_pandas()


def read_deduplicated_views(data_dir: str) -> pandas.DataFrame:
    """Return the first archived record for each view, with its duration and UTC timestamps."""
    return run_sql(
        data_dir, expand_shared_definitions("WITH ${views} FROM views")
    ).to_pandas()
