"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmill import schemas
from viewmill.operators.campaign_list import get_latest_file, parse_campaign_lines
from viewmill.operators.dedup import get_unique_views
from viewmill.paths import SharedPath
from viewmill.session import tune_shuffle_partitions

# Optional recordings of the same topic from producers with known defects, stored separately from the main one.
CLOCK_SKEW_MESSAGES = "fast_clock_messages"
LOOSE_MESSAGES = "loose_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read_with_schema_evolution(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    df = spark.read.schema(schema).parquet(*paths)
    tune_shuffle_partitions(
        spark, lambda: sum(SharedPath(spark, path).size() for path in paths)
    )
    return df


def read_messages(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> DataFrame:
    """Read the topic recording, one row per broker record, plus any tables named in ``also`` that exist."""
    extra_paths = [
        path
        for name in also
        if SharedPath(spark, path := table_path(data_dir, name)).exists()
    ]
    return _read_with_schema_evolution(
        spark, [table_path(data_dir, "view_messages"), *extra_paths], schemas.MESSAGE
    )


def read_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive: one decoded, uncleaned row per received record, including duplicates."""
    return _read_with_schema_evolution(
        spark, [table_path(data_dir, "view_log")], schemas.ARCHIVED_VIEW
    )


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaign list associated with the archive."""
    return spark.read.schema(schemas.CAMPAIGN).parquet(
        table_path(data_dir, "campaigns")
    )


def read_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshots of the campaign CSV file, one row per line."""
    return spark.read.schema(schemas.CAMPAIGN_LINE).parquet(
        table_path(data_dir, "campaign_files")
    )


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive, deduplicated to one row per view."""
    return get_unique_views(read_view_log(spark, data_dir))


def read_current_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaign list from the latest file snapshot."""
    campaigns = parse_campaign_lines(
        get_latest_file(read_campaign_files(spark, data_dir))
    )
    return campaigns.select(*schemas.CAMPAIGN.names)
