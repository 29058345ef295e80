"""Concurrency and watch time metrics that treat each view as a half-open interval [start, end) in seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import DAY, MINUTE
from viewmill.functions.measures import (
    all_not_null,
    has_plausible_duration,
    view_duration,
)
from viewmill.operators.campaign_list import with_network
from viewmill.operators.running import compute_interval_concurrency
from viewmill.sources.tables import read_campaigns, read_views


def _intervals(views: DataFrame, key: str) -> DataFrame:
    return views.select(
        key,
        F.unix_seconds("start_timestamp").alias("opens"),
        F.unix_seconds("end_timestamp").alias("closes"),
    )


def measure_concurrency(views: DataFrame) -> DataFrame:
    """Compute peak concurrency and covered seconds per campaign, using two rows per view regardless of duration."""
    valid_views = views.filter(all_not_null("campaign_id") & (view_duration() > 0))
    return compute_interval_concurrency(
        _intervals(valid_views, "campaign_id"), "campaign_id", block_length=DAY
    ).select(
        "campaign_id",
        F.col("peak").alias("peak_views"),
        F.timestamp_seconds("peak_at").alias("peak_at"),
        F.col("covered").alias("covered_seconds"),
    )


def campaign_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's peak concurrent views, when the peak occurred, and the total time with an active view."""
    return measure_concurrency(read_views(spark, data_dir))


def allocate_watch_time_by_minute(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute active views and watch seconds per network and minute. A plausible view overlaps at most 31 minutes."""
    intervals = _intervals(
        with_network(views.filter(has_plausible_duration()), campaigns), "network_id"
    )
    minute_starts = F.sequence(
        F.col("opens") - F.pmod("opens", MINUTE), F.col("closes") - 1, F.lit(MINUTE)
    )
    overlap_seconds = F.least("closes", F.col("minute") + MINUTE) - F.greatest(
        "opens", "minute"
    )
    return (
        intervals.withColumn("minute", F.explode(minute_starts))
        .groupBy("network_id", F.timestamp_seconds("minute").alias("minute_start"))
        .agg(
            F.count("*").alias("open_views"),
            F.sum(overlap_seconds).alias("watch_seconds"),
        )
    )


def watch_seconds_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each view's watch time across the minutes it overlaps, instead of attributing it all to the last."""
    return allocate_watch_time_by_minute(
        read_views(spark, data_dir), read_campaigns(spark, data_dir)
    )
