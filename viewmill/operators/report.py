"""The campaign report: view count and mean duration per campaign and window, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.clock import MINUTE, window_label
from viewmill.functions.measures import mean_duration, partial_aggregates


def aggregate_windows(views: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Aggregate views by campaign_id and window_start.

    Windows are tumbling, epoch-aligned and end-exclusive. Views are assigned to a window by end_timestamp
    and are dropped if it is null.
    """
    window_aggregates = views.groupBy(
        "campaign_id", F.window("end_timestamp", f"{window_seconds} seconds")
    ).agg(*partial_aggregates())
    return window_aggregates.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )


def join_campaigns(
    window_aggregates: DataFrame,
    campaigns: DataFrame,
    zone: str = "UTC",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join window aggregates to the campaign list, producing one report row per matching list entry.

    Unlisted campaigns are dropped and a campaign listed twice appears twice. Joining after aggregation avoids
    skew, since even a hot campaign contributes only one row per window.
    """
    return window_aggregates.join(
        campaigns.select("campaign_id", "network_id"), "campaign_id"
    ).select(
        *keep,
        "campaign_id",
        "network_id",
        window_label("window_start", zone).alias("minute_timestamp"),
        mean_duration().alias("avg_duration"),
        "total_count",
    )


def build_campaign_report(
    views: DataFrame,
    campaigns: DataFrame,
    window_seconds: int = MINUTE,
    zone: str = "UTC",
) -> DataFrame:
    """Build the report from already deduplicated views, with window labels in the time zone ``zone``."""
    return join_campaigns(aggregate_windows(views, window_seconds), campaigns, zone)
