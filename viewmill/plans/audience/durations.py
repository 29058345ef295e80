"""View duration distributions: retention curves, quantiles and per-banner lift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.measures import (
    all_not_null,
    has_plausible_duration,
    view_duration,
)
from viewmill.sources.tables import read_views

RETENTION_THRESHOLDS = (1, 2, 5, 10, 30, 60, 300, 1800)

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the campaign's view count.
QUANTILE_ACCURACY = 2_000


def compute_retention_curve(
    views: DataFrame, thresholds: Sequence[int] = RETENTION_THRESHOLDS
) -> DataFrame:
    """Compute the count and share of each campaign's views that reach each duration threshold, in seconds."""
    curve_points = [
        F.struct(
            F.lit(seconds).alias("threshold_seconds"),
            F.count("*").alias("view_count"),
            F.count_if(F.col("duration") >= seconds).alias("reached_count"),
        )
        for seconds in thresholds
    ]
    return (
        views.withColumn("duration", view_duration())
        .filter(all_not_null("campaign_id") & (F.col("duration") >= 0))
        .groupBy("campaign_id")
        .agg(F.array(*curve_points).alias("curve"))
        .select("campaign_id", F.inline("curve"))
        .withColumn("reached_share", F.col("reached_count") / F.col("view_count"))
    )


def duration_retention_curve(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = RETENTION_THRESHOLDS
) -> DataFrame:
    """Report the share of each campaign's views that last at least a given number of seconds."""
    return compute_retention_curve(read_views(spark, data_dir), thresholds)


def estimate_duration_quantiles(views: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 duration per campaign using mergeable, bounded-size sketches."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        views.select("campaign_id", view_duration().alias("duration"))
        .filter(all_not_null("campaign_id", "duration"))
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("view_count"),
            *(
                quantiles[i].alias(f"duration_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail view durations per campaign, since outliers from faulty clocks distort the mean."""
    return estimate_duration_quantiles(read_views(spark, data_dir))


def _variance_of_mean(views: Column, seconds: Column, squares: Column) -> Column:
    """Return the sample variance divided by the view count. Exact subtraction avoids catastrophic cancellation."""
    count = views.cast("decimal(15,0)")
    total = seconds.cast("decimal(18,0)")
    numerator = (count * squares.cast("decimal(22,0)") - total * total).cast("double")
    return numerator / views / views / (views - 1)


def compare_banners(views: DataFrame) -> DataFrame:
    """Compare each banner's mean duration with that of the other banners in its campaign.

    The baseline is the campaign total minus the banner's contribution, which avoids a pairwise self-join.
    """
    banner_stats = (
        views.filter(
            all_not_null("campaign_id", "banner_id") & has_plausible_duration()
        )
        .groupBy("campaign_id", "banner_id")
        .agg(
            F.count("*").alias("views"),
            F.sum(view_duration()).alias("seconds"),
            F.sum(view_duration() * view_duration()).alias("squares"),
        )
    )
    moments = ("views", "seconds", "squares")
    totals = banner_stats.groupBy("campaign_id").agg(
        *(F.sum(name).alias(f"all_{name}") for name in moments)
    )
    banner = {name: F.col(name) for name in moments}
    rest = {name: F.col(f"all_{name}") - F.col(name) for name in moments}
    banner_mean = banner["seconds"] / banner["views"]
    rest_mean = rest["seconds"] / rest["views"]
    return (
        banner_stats.join(totals, "campaign_id")
        .filter(F.least(banner["views"], rest["views"]) >= 2)
        .select(
            "campaign_id",
            "banner_id",
            banner["views"].alias("banner_views"),
            rest["views"].alias("rest_views"),
            banner_mean.alias("banner_mean"),
            rest_mean.alias("rest_mean"),
            (banner_mean / rest_mean).alias("lift"),
            F.sqrt(_variance_of_mean(**banner) + _variance_of_mean(**rest)).alias(
                "standard_error"
            ),
        )
    )


def banner_duration_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each banner's mean view duration with the rest of its campaign, with a standard error."""
    return compare_banners(read_views(spark, data_dir))
