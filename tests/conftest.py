import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from tests.odd_tables import write_edge_case_tables
from tests.support import Write, get_query_plan, write_tables
from viewmill.session import session_options

# The tests run thousands of tiny query plans, so favour fast JIT compilation over peak performance.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a daylight saving time zone, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of tables with representative sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def writes(spark, monkeypatch):
    """Record each Parquet write's plan and row count, with auto-broadcast disabled to simulate large tables."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        recorded_writes.append(
            Write(
                get_query_plan(writer._df),
                spark.read.schema(writer._df.schema).parquet(path).count(),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield recorded_writes
