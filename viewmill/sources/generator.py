"""Generate valid synthetic views for load testing a topic or a cluster.

Values are derived by hashing the row ID rather than from a per-task random number generator, so they are
deterministic across clusters and retries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.measures import MAX_VIEW_SECONDS
from viewmill.schemas import LAST_BANNER_ID

# Campaign IDs assigned to generated views: 10, 20, ..., 140.
GENERATED_CAMPAIGNS = range(10, 141, 10)

_ROWS_PER_TASK = 5_000_000


def _random_bits(seed: int, salt: str) -> Column:
    """Return a deterministic 64-bit hash of the seed, salt and row ID. Distinct row IDs never collide."""
    return F.xxhash64(F.xxhash64(F.lit(f"{seed} {salt}")), "id")


def _random_int(max_value: Column | int, seed: int, salt: str) -> Column:
    return (F.pmod(_random_bits(seed, salt), max_value) + 1).cast("int")


def _uuid(seed: int) -> Column:
    """Build a version 4 UUID. It includes all 64 bits of the first hash, so it is unique per row."""
    high_hex, low_hex = (
        F.lpad(F.hex(_random_bits(seed, salt)), 16, "0")
        for salt in ("id head", "id tail")
    )
    variant = F.hex(_random_int(4, seed, "id variant") + 7)
    groups = [
        high_hex.substr(1, 8),
        high_hex.substr(9, 4),
        F.concat(F.lit("4"), high_hex.substr(13, 3)),
        F.concat(variant, high_hex.substr(16, 1), low_hex.substr(1, 2)),
        low_hex.substr(3, 12),
    ]
    return F.lower(F.concat_ws("-", *groups))


def generate_views_from_ids(ids: DataFrame, as_of: datetime, seed: int) -> DataFrame:
    """Generate one view per ``id`` that starts in the 30 minutes before ``as_of`` and ends by ``as_of``."""
    age_seconds = _random_int(MAX_VIEW_SECONDS, seed, "age")
    start_seconds = F.unix_seconds(F.lit(as_of)) - age_seconds
    campaign_index = _random_int(len(GENERATED_CAMPAIGNS), seed, "campaign")
    return ids.select(
        _uuid(seed).alias("view_id"),
        F.timestamp_seconds(start_seconds).alias("start_timestamp"),
        F.timestamp_seconds(
            start_seconds + _random_int(age_seconds, seed, "duration")
        ).alias("end_timestamp"),
        _random_int(LAST_BANNER_ID, seed, "banner").alias("banner_id"),
        F.element_at(F.lit(list(GENERATED_CAMPAIGNS)), campaign_index).alias(
            "campaign_id"
        ),
    )


def generate_views(
    spark: SparkSession, count: int, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``count`` synthetic views."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return generate_views_from_ids(
        spark.range(count, numPartitions=num_partitions), as_of, seed
    )
