"""Running aggregates over series that are too large for a single task.

A window function sends all rows of a key to one task. These operators split each key's series into blocks,
process the blocks in parallel, and apply the per-key window to only one summary row per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import floor_div
from viewmill.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: str,
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the sum, min or max of ``value`` over all preceding rows with the same key (null for the first row).

    ``block`` must be non-decreasing in ``order``. If it is omitted, an extra shuffle range-partitions the rows
    into equally sized blocks, regardless of skew. The input is scanned twice.
    """
    if block is None:
        df = materialize(
            df.repartitionByRange(*keys, *order).withColumn(
                "block", F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn("block", block)
    preceding_blocks_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*_PRECEDING_FRAME)
    )
    carry_rows = (
        df.groupBy(*keys, "block")
        .agg(agg_func(value).alias(value))
        .withColumns(
            {
                value: agg_func(value).over(preceding_blocks_window),
                "is_carried": F.lit(True),
            }
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(
        F.desc_nulls_last("is_carried"), *order
    )
    return (
        df.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            name, agg_func(value).over(block_window.rowsBetween(*_PRECEDING_FRAME))
        )
        .filter(F.isnull("is_carried"))
        .drop("block", "is_carried")
    )


def compute_interval_concurrency(
    intervals: DataFrame, key: str, block_length: int
) -> DataFrame:
    """Compute per-key concurrency metrics for non-empty, half-open integer intervals ``[opens, closes)``.

    Returns ``peak``, the maximum number of concurrent intervals; ``peak_at``, the earliest point at which the
    peak is reached; and ``covered``, the number of points covered by at least one interval.
    """
    endpoints = F.array(
        F.struct(F.col("opens").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("closes").alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        intervals.select(key, F.inline(endpoints))
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("block", floor_div(F.col("at"), block_length))
    )
    # Concurrency levels are relative to the start of the block. The absolute level is never negative, so it
    # can only be zero where the relative level is at its minimum.
    block_window = Window.partitionBy(key, "block")
    relative_levels = deltas.withColumns(
        {
            "level": F.sum("change").over(
                block_window.orderBy("at").rowsBetween(*_CUMULATIVE_FRAME)
            ),
            "lasts": F.lead("at").over(block_window.orderBy("at")) - F.col("at"),
        }
    ).withColumn("lowest", F.min("level").over(block_window))
    block_stats = relative_levels.groupBy(key, "block", "lowest").agg(
        F.sum("change").alias("change"),
        F.max(F.struct("level", (-F.col("at")).alias("earliness"))).alias("top"),
        F.sum(F.when(F.col("level") == F.col("lowest"), F.col("lasts"))).alias(
            "at_lowest"
        ),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    key_window = Window.partitionBy(key).orderBy("block")
    block_stats = block_stats.withColumns(
        {
            "level_after": F.sum("change").over(
                key_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            "until_next": F.lead("first_at").over(key_window) - F.col("last_at"),
        }
    )
    level_before = F.col("level_after") - F.col("change")
    idle_in_block = F.when(level_before + F.col("lowest") == 0, F.col("at_lowest"))
    covered_after = F.when(F.col("level_after") > 0, F.col("until_next"))
    covered = (
        F.col("last_at")
        - F.col("first_at")
        - F.zeroifnull(idle_in_block)
        + F.zeroifnull(covered_after)
    )
    block_peak = F.struct(
        (level_before + F.col("top.level")).alias("level"), "top.earliness"
    )
    totals = block_stats.groupBy(key).agg(
        F.max(block_peak).alias("top"), F.sum(covered).alias("covered")
    )
    return totals.select(
        key,
        F.col("top.level").alias("peak"),
        (-F.col("top.earliness")).alias("peak_at"),
        "covered",
    )
