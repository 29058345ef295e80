"""Estimate consumer lag at a given throughput."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import HOUR, floor_div
from viewmill.operators.running import with_preceding_aggregate
from viewmill.scratch import materialize_with_metrics
from viewmill.sources.tables import read_messages

CANDIDATE_PERCENTS = (100, 110, 125, 150, 200)


def backlog_by_capacity(
    messages: DataFrame, percents: Sequence[int] = CANDIDATE_PERCENTS
) -> DataFrame:
    """Compute the peak backlog for each consumer capacity, given as a percentage of the mean arrival rate.

    The backlog after each second is the cumulative surplus (arrivals minus capacity) less that surplus's
    running minimum, so the queue does not have to be simulated sequentially.
    """
    if not percents or min(percents) < 1:
        raise ValueError("capacities must be positive percentages")
    arrivals_per_second, metrics = materialize_with_metrics(
        messages.groupBy(F.unix_seconds("msg_timestamp").alias("second")).agg(
            F.count("*").alias("arrivals")
        ),
        records=F.zeroifnull(F.sum("arrivals")),
        first=F.zeroifnull(F.min("second")),
        span=F.zeroifnull(F.max("second") - F.min("second")) + 1,
    )
    window_options = {"order": ["second"], "block": floor_div(F.col("second"), HOUR)}
    rate = F.col("records_per_second")
    scaled_record_count = F.col("capacity_percent").cast("long") * metrics["records"]
    surpluses = (
        with_preceding_aggregate(
            arrivals_per_second, "earlier", F.sum, "arrivals", **window_options
        )
        .withColumn("capacity_percent", F.explode(F.lit(sorted(set(percents)))))
        .withColumn(
            "records_per_second",
            -floor_div(-scaled_record_count, 100 * metrics["span"]),
        )
        .withColumn(
            "surplus",
            F.zeroifnull("earlier") - rate * (F.col("second") - metrics["first"]),
        )
    )
    backlog = F.col("surplus") + F.col("arrivals") - rate - F.least("surplus", "lowest")
    peak_sort_key = F.when(
        backlog > 0,
        F.struct(backlog.alias("backlog"), (-F.col("second")).alias("earliness")),
    )
    peak_backlog = F.zeroifnull("worst.backlog")
    return (
        with_preceding_aggregate(
            surpluses,
            "lowest",
            F.min,
            "surplus",
            keys=["capacity_percent"],
            **window_options
        )
        .groupBy("capacity_percent", "records_per_second")
        .agg(F.max(peak_sort_key).alias("worst"))
        .select(
            "capacity_percent",
            "records_per_second",
            peak_backlog.alias("peak_backlog"),
            F.timestamp_seconds(-F.col("worst.earliness")).alias("peak_at"),
            (-floor_div(-peak_backlog, rate)).alias("longest_wait_seconds"),
        )
    )


def consumer_backlog_tradeoff(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = CANDIDATE_PERCENTS
) -> DataFrame:
    """Report the peak backlog and longest wait for each consumer capacity, to help size the job."""
    return backlog_by_capacity(read_messages(spark, data_dir), percents)
