"""View duration drift and banner wear-out. Only views with a plausible duration are included."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import utc_date
from viewmill.functions.measures import (
    all_not_null,
    has_plausible_duration,
    has_valid_banner_id,
    mean_duration,
    view_duration,
)
from viewmill.sources.tables import read_views

FIRST_LATER_DAY = date(2025, 3, 10)
SIGNIFICANCE = 0.01


def compare_periods(
    views: DataFrame, split_date: date, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per campaign on durations before vs. on or after ``split_date``.

    ``shift`` is the signed KS statistic (the largest gap between the two empirical CDFs) and is positive if
    views got longer. ``at_seconds`` is the shortest duration at which it occurs. Views are pre-aggregated by
    duration in seconds, so each window partition has at most 1800 rows.
    """
    is_after = utc_date("end_timestamp") >= split_date
    counts = (
        views.filter(all_not_null("campaign_id") & has_plausible_duration())
        .groupBy("campaign_id", view_duration().alias("at_seconds"))
        .agg(F.count_if(~is_after).alias("before"), F.count_if(is_after).alias("after"))
    )
    running_window = Window.partitionBy("campaign_id").orderBy("at_seconds")
    campaign_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use a common denominator so that the CDF differences are integers and ties compare exactly.
    n_before, n_after = (
        F.col(name).cast("decimal(18,0)") for name in ("views_before", "views_after")
    )
    cdf_gaps = (
        counts.withColumns(
            {
                f"views_{period}": F.sum(period).over(campaign_window)
                for period in ("before", "after")
            }
        )
        .withColumn(
            "gap",
            F.sum("before").over(running_window) * n_after
            - F.sum("after").over(running_window) * n_before,
        )
        .filter(F.least("views_before", "views_after") > 0)
    )
    max_gap = F.min(
        F.struct((-F.abs("gap")).alias("narrowness"), "at_seconds", "gap")
    ).alias("widest")
    shift = F.col("widest.gap").cast("double") / (n_before * n_after).cast("double")
    critical_value = F.sqrt(
        -math.log(significance / 2)
        / 2
        * (1 / F.col("views_before") + 1 / F.col("views_after"))
    )
    keys = ["campaign_id", "views_before", "views_after"]
    return (
        cdf_gaps.groupBy(*keys)
        .agg(max_gap)
        .select(
            *keys,
            shift.alias("shift"),
            "widest.at_seconds",
            (F.abs(shift) > critical_value).alias("drifted"),
        )
    )


def campaign_duration_drift(
    spark: SparkSession, data_dir: str, split_date: date = FIRST_LATER_DAY
) -> DataFrame:
    """Flag campaigns with statistically significant drift in view duration between two periods."""
    return compare_periods(read_views(spark, data_dir), split_date)


def compute_wearout_curve(views: DataFrame) -> DataFrame:
    """Aggregate each campaign's views by banner age, in days since the banner first appeared in the campaign.

    ``relative_duration`` is the ratio of actual watch time to the watch time expected at each banner's first-day
    mean duration, so a change in the banner mix isn't mistaken for wear-out.
    """
    daily_stats = (
        views.filter(
            all_not_null("campaign_id")
            & has_valid_banner_id()
            & has_plausible_duration()
        )
        .groupBy("campaign_id", "banner_id", utc_date("end_timestamp").alias("day"))
        .agg(F.count("*").alias("views"), F.sum(view_duration()).alias("seconds"))
    )
    banner_window = Window.partitionBy("campaign_id", "banner_id").orderBy("day")
    stats_with_age = daily_stats.withColumns(
        {
            "age_days": F.date_diff("day", F.first("day").over(banner_window)),
            "expected_seconds": F.col("views")
            * F.first(F.col("seconds") / F.col("views")).over(banner_window),
        }
    )
    return stats_with_age.groupBy("campaign_id", "age_days").agg(
        F.count("*").alias("banner_count"),
        F.sum("views").alias("view_count"),
        mean_duration(F.sum("seconds"), F.sum("views")).alias("avg_duration"),
        (F.sum("seconds") / F.sum("expected_seconds")).alias("relative_duration"),
    )


def banner_wearout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view duration by banner age for each campaign, to help decide when to replace banners."""
    return compute_wearout_curve(read_views(spark, data_dir))
