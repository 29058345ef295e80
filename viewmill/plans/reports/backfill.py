"""Compute the report in a single batch, so no view is dropped as late."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.durations import window_seconds
from viewmill.functions.clock import period_start
from viewmill.functions.measures import merge_partial_aggregates
from viewmill.operators.codec import decode_messages
from viewmill.operators.dedup import (
    TOPIC_ORDER,
    deduplicate_topic_records,
    deduplicate_archive,
)
from viewmill.operators.report import (
    build_campaign_report,
    join_campaigns,
    aggregate_windows,
)
from viewmill.scratch import output_folder
from viewmill.settings import Settings
from viewmill.sinks.tables import write_snapshot
from viewmill.sources.tables import (
    read_campaigns,
    read_current_campaigns,
    read_messages,
    read_view_log,
)


def report_backfill(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Compute and write the minute report for the whole archive. A rerun overwrites the stored report.

    The table is unpartitioned, since partitioning weeks of data by minute would create around 100,000 directories.
    """
    report = build_campaign_report(
        deduplicate_archive(read_view_log(spark, data_dir)),
        read_campaigns(spark, data_dir),
    )
    return write_snapshot(
        report, output_folder(spark, table_dir, "report"), compression="gzip"
    )


def report_for_windows(
    views: DataFrame, campaigns: DataFrame, windows: Sequence[str]
) -> DataFrame:
    """Build the report for several window lengths by pre-aggregating once at their greatest common divisor."""
    window_lengths = sorted({window_seconds(window) for window in windows})
    if not window_lengths:
        raise ValueError("name at least one window length")
    aggregates = (
        aggregate_windows(views, math.gcd(*window_lengths))
        .withColumn("window_seconds", F.explode(F.lit(window_lengths)))
        .withColumn(
            "window_start", period_start("window_start", F.col("window_seconds"))
        )
        .groupBy("window_seconds", "campaign_id", "window_start")
        .agg(*merge_partial_aggregates())
    )
    return join_campaigns(aggregates, campaigns, keep=["window_seconds"])


def report_configured_windows(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[str] = ("90 seconds", "7 minutes", "1 day"),
) -> DataFrame:
    """Report on the archive for custom window lengths, including lengths that don't divide an hour."""
    views = deduplicate_archive(read_view_log(spark, data_dir))
    return report_for_windows(views, read_campaigns(spark, data_dir), windows)


def report_in_sender_zone(
    spark: SparkSession,
    data_dir: str,
    zone: str = "Asia/Kolkata",
    window: str = "1 hour",
) -> DataFrame:
    """Build the report using the senders' time zone to parse naive timestamps and to label windows.

    Windows remain aligned to the UTC epoch, so an hourly window's label can fall on the half hour.
    """
    settings = Settings(sender_zone=zone, window=window)
    records = decode_messages(
        read_messages(spark, data_dir),
        TOPIC_ORDER,
        settings.sender_zone,
        skip=["banner_id"],
    )
    views = deduplicate_topic_records(records)
    campaigns = read_current_campaigns(spark, data_dir)
    return build_campaign_report(
        views, campaigns, window_seconds(settings.window), settings.sender_zone
    )
