"""View count aggregations by campaign and network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import utc_date, to_local_timestamp
from viewmill.functions.measures import (
    merge_partial_aggregates,
    all_not_null,
    mean_duration,
    partial_aggregates,
    view_duration,
)
from viewmill.operators.campaign_list import campaign_networks, with_network
from viewmill.operators.quantiles import cumulative_counts, median
from viewmill.sources.tables import read_campaigns, read_views


def aggregate_by_level(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Roll up view count, distinct banners and mean duration by campaign-day, campaign, network and overall.

    Views are pre-aggregated by campaign, day and banner, so the rollup only expands the partial aggregates.
    """
    partials = (
        views.filter(all_not_null("end_timestamp"))
        .groupBy(
            "campaign_id", utc_date("end_timestamp").alias("view_day"), "banner_id"
        )
        .agg(*partial_aggregates())
    )
    totals = (
        with_network(partials, campaigns)
        .rollup("network_id", "campaign_id", "view_day")
        .agg(
            *merge_partial_aggregates(),
            F.count_distinct("banner_id").alias("banner_count")
        )
    )
    level = (
        F.when(F.isnull("network_id"), "overall")
        .when(F.isnull("campaign_id"), "network")
        .when(F.isnull("view_day"), "campaign")
        .otherwise("day")
    )
    return totals.select(
        level.alias("total_level"),
        "network_id",
        "campaign_id",
        "view_day",
        F.col("total_count").alias("view_count"),
        "banner_count",
        mean_duration().alias("avg_duration"),
    )


def view_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view count, distinct banners and mean duration by campaign and day, with subtotals and a grand total."""
    return aggregate_by_level(
        read_views(spark, data_dir), read_campaigns(spark, data_dir)
    )


def rank_daily(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count daily views per campaign, with network share and rank, previous-day count and running total."""
    daily_counts = (
        views.filter(all_not_null("end_timestamp"))
        .groupBy("campaign_id", utc_date("end_timestamp").alias("view_day"))
        .agg(F.count("*").alias("view_count"))
        .join(campaign_networks(campaigns), "campaign_id")
    )
    network_day_window = Window.partitionBy("network_id", "view_day")
    campaign_window = Window.partitionBy("campaign_id").orderBy(F.unix_date("view_day"))
    return daily_counts.select(
        "campaign_id",
        "view_day",
        "network_id",
        "view_count",
        (F.col("view_count") / F.sum("view_count").over(network_day_window)).alias(
            "network_share"
        ),
        F.rank()
        .over(network_day_window.orderBy(F.desc("view_count")))
        .alias("network_rank"),
        F.coalesce(
            F.sum("view_count").over(campaign_window.rangeBetween(-1, -1)), F.lit(0)
        ).alias("previous_day_count"),
        F.sum("view_count").over(campaign_window).alias("running_count"),
    )


def campaign_daily_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's daily rank and share in its network, with previous-day count and running total."""
    return rank_daily(read_views(spark, data_dir), read_campaigns(spark, data_dir))


def profile_dayparts(views: DataFrame, campaigns: DataFrame, zone: str) -> DataFrame:
    """Compute view count and median duration per network, weekday (Monday is 1) and hour in time zone ``zone``."""
    local_views = with_network(
        views.filter(all_not_null("end_timestamp")), campaigns
    ).withColumn("local_end", to_local_timestamp("end_timestamp", zone))
    local_views = local_views.withColumns(
        {"local_weekday": F.weekday("local_end") + 1, "local_hour": F.hour("local_end")}
    )
    group_keys = ["network_id", "local_weekday", "local_hour"]
    daypart_stats = (
        cumulative_counts(local_views, group_keys, view_duration())
        .groupBy(*group_keys)
        .agg(F.sum("rows").alias("view_count"), median().alias("median_duration"))
    )
    share = F.col("view_count") / F.sum("view_count").over(
        Window.partitionBy("network_id")
    )
    return daypart_stats.select(
        *group_keys, "view_count", share.alias("view_share"), "median_duration"
    )


def network_daypart_profile(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Profile each network's views by local weekday and hour (DST-aware) for scheduling."""
    return profile_dayparts(
        read_views(spark, data_dir), read_campaigns(spark, data_dir), zone
    )
