"""Hourly rollup of the stored minute report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import parse_window_label
from viewmill.plans.reports.backfill import report_backfill
from viewmill.scratch import output_folder
from viewmill.sinks.tables import read_snapshot, write_snapshot


def roll_up_to_hours(report: DataFrame) -> DataFrame:
    """Aggregate minute rows by campaign, network and hour, weighting their stored means by their counts.

    Duplicate rows caused by repeated entries in the campaign list are counted once.
    """
    group_keys = ["campaign_id", "network_id", "hour_label"]
    # An hour has at most 60 rows per campaign list entry, so the distinct and the groupBy can share one shuffle.
    minute_rows = report.withColumn(
        "hour_label", F.substring_index("minute_timestamp", "-", 3)
    )
    minute_rows = minute_rows.repartition(*group_keys).distinct()
    # Sum in whole hundredths so that the result is exact and independent of row order.
    weighted_sum = F.sum(F.rint(F.col("avg_duration") * 100) * F.col("total_count"))
    total_weight = F.sum(
        F.when(F.col("avg_duration").isNotNull(), F.col("total_count"))
    )
    hourly_rows = minute_rows.groupBy(*group_keys).agg(
        F.count("*").alias("active_minutes"),
        F.sum("total_count").alias("total_count"),
        F.max("total_count").alias("peak_minute_count"),
        F.try_divide(weighted_sum, total_weight * 100).alias("avg_duration"),
    )
    hour_start = parse_window_label(F.concat("hour_label", F.lit("-00-00")))
    return hourly_rows.withColumn("hour_label", hour_start).withColumnRenamed(
        "hour_label", "hour_start"
    )


def report_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    backfill_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Roll up a stored minute report to an hourly table without rereading the views.

    ``backfill_dir`` is the output table of an earlier backfill. If omitted, the archive is backfilled first.
    """
    minute_report = (
        read_snapshot(spark, backfill_dir)
        if backfill_dir
        else report_backfill(spark, data_dir)
    )
    return write_snapshot(
        roll_up_to_hours(minute_report), output_folder(spark, table_dir, "hours")
    )
