"""Health checks for topic partitions: offset gaps and load skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import MINUTE, floor_div, period_start
from viewmill.scratch import materialize
from viewmill.sources.tables import read_messages

OFFSETS_PER_BLOCK = 2**16


def _find_range_gaps(ranges: DataFrame, *keys: str) -> DataFrame:
    """Return the gaps between consecutive offset ranges with the same keys."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    first_missing = F.lag("last_offset").over(offset_window) + 1
    return ranges.select(
        "msg_partition",
        first_missing.alias("first_missing"),
        (F.col("first_offset") - 1).alias("last_missing"),
        (F.col("first_offset") - first_missing).alias("missing_count"),
        F.lag("last_at").over(offset_window).alias("before_at"),
        F.col("first_at").alias("after_at"),
    ).filter(F.col("missing_count") > 0)


def find_offset_gaps(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the offset ranges that are missing between the records of each topic partition.

    Records are counted per block of offsets, and only blocks with fewer records than their offset span are sorted.
    Gaps between blocks are found from the blocks' first and last offsets, so no task processes a whole partition.
    """
    block_key = ["msg_partition", "block"]
    records = messages.withColumn("block", floor_div(F.col("msg_offset"), block_size))
    blocks = materialize(
        records.groupBy(*block_key).agg(
            F.count("*").alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min_by("msg_timestamp", "msg_offset").alias("first_at"),
            F.max_by("msg_timestamp", "msg_offset").alias("last_at"),
        )
    )
    blocks_with_gaps = blocks.filter(
        F.col("last_offset") - F.col("first_offset") >= F.col("records")
    )
    record_ranges = records.join(blocks_with_gaps, block_key, "left_semi").select(
        *block_key,
        *(F.col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(F.col("msg_timestamp").alias(name) for name in ("first_at", "last_at")),
    )
    return _find_range_gaps(record_ranges, *block_key).unionByName(
        _find_range_gaps(blocks, "msg_partition")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from each topic partition, which the report would silently skip."""
    return find_offset_gaps(read_messages(spark, data_dir))


def measure_partition_load(messages: DataFrame) -> DataFrame:
    """Count records and bytes per partition and minute. ``load_ratio`` is 1 for an even share of a minute's records."""
    value_bytes = F.zeroifnull(F.octet_length("msg_value")).cast("long")
    minute_stats = messages.groupBy(
        "msg_partition", period_start("msg_timestamp", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("record_count"),
        F.sum(value_bytes).alias("value_bytes"),
        F.max(value_bytes).alias("largest_value_bytes"),
    )
    num_partitions = messages.agg(F.count_distinct("msg_partition")).scalar()
    mean_record_count = (
        F.sum("record_count").over(Window.partitionBy("minute_start")) / num_partitions
    )
    return minute_stats.withColumn(
        "load_ratio", F.col("record_count") / mean_record_count
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure records, bytes and skew per topic partition and minute, to help size the consumer."""
    return measure_partition_load(read_messages(spark, data_dir))
