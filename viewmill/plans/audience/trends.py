"""Hourly time series per campaign. Views are pre-aggregated by hour, so later steps don't scale with view volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import DAY, HOUR, period_index, utc_hour
from viewmill.functions.measures import (
    PARTIAL_AGGREGATE_COLUMNS,
    all_not_null,
    mean_duration,
    partial_aggregates,
)
from viewmill.operators.dedup import get_unique_views
from viewmill.sources.tables import read_view_log, read_views

# An hourly count is anomalous if it is more than this many Poisson standard deviations from the median.
ANOMALY_DEVIATIONS = 4


def _group_by_campaign_day_hour(views: DataFrame):
    return views.filter(all_not_null("campaign_id", "end_timestamp")).groupBy(
        "campaign_id",
        period_index("end_timestamp", DAY).alias("day"),
        utc_hour("end_timestamp").alias("hour"),
    )


def compute_rolling_24h_metrics(views: DataFrame) -> DataFrame:
    """Compute rolling 24-hour metrics for every hour of each date on which a campaign has views."""
    hourly_partials = _group_by_campaign_day_hour(views).agg(*partial_aggregates())
    campaign_days = (
        hourly_partials.repartition("campaign_id")
        .groupBy("campaign_id", "day")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour", F.struct(*PARTIAL_AGGREGATE_COLUMNS)))
            ).alias("by_hour")
        )
    )
    gap_filled = campaign_days.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).select(
        "campaign_id",
        (F.col("day") * 24 + F.col("hour")).alias("hour_no"),
        F.try_element_at("by_hour", "hour").alias("tally"),
    )
    window_24h = (
        Window.partitionBy("campaign_id").orderBy("hour_no").rangeBetween(-23, 0)
    )
    rolling = gap_filled.withColumns(
        {
            name: F.sum(f"tally.{name}").over(window_24h)
            for name in PARTIAL_AGGREGATE_COLUMNS
        }
    )
    return rolling.select(
        "campaign_id",
        F.timestamp_seconds(F.col("hour_no") * HOUR).alias("hour_start"),
        F.zeroifnull("tally.total_count").alias("view_count"),
        F.zeroifnull("total_count").alias("trailing_count"),
        mean_duration().alias("trailing_avg_duration"),
    )


def campaign_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series per campaign with rolling 24-hour view count and mean duration."""
    return compute_rolling_24h_metrics(read_views(spark, data_dir))


def find_anomalies(
    view_log: DataFrame, deviations: float = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Return hours whose view count is an outlier relative to the campaign's median for that hour of day.

    The median covers all days on which the archive received any data, counting hours without views as 0.
    """
    observed_days = view_log.agg(
        F.collect_set(period_index("received_at", DAY))
    ).scalar()
    series = (
        _group_by_campaign_day_hour(get_unique_views(view_log))
        .count()
        .groupBy("campaign_id", "hour")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("by_day")
        )
        .withColumn("day", observed_days)
        .withColumn(
            "view_count",
            F.transform("day", lambda day: F.coalesce(F.col("by_day")[day], F.lit(0))),
        )
        .withColumn("ascending", F.sort_array("view_count"))
    )
    median_low, median_high = (
        F.get("ascending", F.shiftright(F.size("ascending") - offset, 1))
        for offset in (1, 0)
    )
    hourly_counts = series.withColumn(
        "usual_count", (median_low + median_high) / 2
    ).select(
        "campaign_id",
        "hour",
        "usual_count",
        F.inline(F.arrays_zip("day", "view_count")),
    )
    residual = F.col("view_count") - F.col("usual_count")
    return hourly_counts.filter(
        residual * residual > deviations**2 * (F.col("usual_count") + 1)
    ).select(
        "campaign_id",
        F.timestamp_seconds(F.col("day") * DAY + F.col("hour") * HOUR).alias(
            "hour_start"
        ),
        "view_count",
        "usual_count",
        F.when(residual > 0, "spike").otherwise("drop").alias("direction"),
    )


def campaign_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly traffic spikes and drops relative to each campaign's baseline for that hour of day."""
    return find_anomalies(read_view_log(spark, data_dir))
