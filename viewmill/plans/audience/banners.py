"""Banner rankings, heavy hitters and distinct banner counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import utc_date
from viewmill.functions.measures import (
    SKETCH_PRECISION,
    all_not_null,
    estimate_distinct_count,
    mean_duration,
    partial_aggregates,
)
from viewmill.scratch import materialize, output_folder
from viewmill.sinks.tables import write_snapshot
from viewmill.sources.tables import read_view_log, read_views


def rank_banners(views: DataFrame, top_n: int) -> DataFrame:
    """Return each campaign's ``top_n`` banners by view count, breaking ties by lowest banner ID."""
    banner_stats = materialize(
        views.filter(all_not_null("campaign_id", "banner_id"))
        .groupBy("campaign_id", "banner_id")
        .agg(*partial_aggregates())
    )
    window = Window.partitionBy("campaign_id").orderBy(
        F.desc("total_count"), "banner_id"
    )
    ranked = banner_stats.withColumn("banner_rank", F.row_number().over(window)).filter(
        F.col("banner_rank") <= top_n
    )
    totals = banner_stats.groupBy("campaign_id").agg(
        F.sum("total_count").alias("campaign_views")
    )
    return ranked.join(totals, "campaign_id").select(
        "campaign_id",
        "banner_rank",
        "banner_id",
        F.col("total_count").alias("view_count"),
        (F.col("total_count") / F.col("campaign_views")).alias("view_share"),
        mean_duration().alias("avg_duration"),
    )


def top_banners_per_campaign(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """List each campaign's ``top_n`` most viewed banners with their view share and mean duration."""
    return rank_banners(read_views(spark, data_dir), top_n)


def find_heavy_hitter_banners(view_log: DataFrame, min_share: float) -> DataFrame:
    """Return banners that account for at least ``min_share`` of the records with a non-null banner ID.

    Counts are exact, since shuffling one partial count per banner and task costs about the same as a sketch.
    """
    total_records = view_log.agg(F.count("banner_id")).scalar()
    counts = (
        view_log.filter(all_not_null("banner_id"))
        .groupBy("banner_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    return counts.filter(F.col("estimated_rows") / total_records >= min_share)


def approx_heavy_banners(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter banners in the raw view log, including duplicate records and placeholder IDs."""
    return find_heavy_hitter_banners(read_view_log(spark, data_dir), min_share)


def sketch_banners(view_log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of banner IDs per campaign and day. Duplicate records don't affect it."""
    return (
        view_log.filter(all_not_null("campaign_id", "banner_id", "end_timestamp"))
        .groupBy("campaign_id", utc_date("end_timestamp").alias("view_day"))
        .agg(F.hll_sketch_agg("banner_id", SKETCH_PRECISION).alias("sketch"))
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct banners for each day with a sketch and for the seven calendar days ending on that day."""
    daily_estimate = F.when(
        F.col("days_ago") == 0, estimate_distinct_count(F.col("sketch"))
    )
    return (
        sketches.withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("campaign_id", F.date_add("view_day", "days_ago").alias("view_day"))
        .agg(
            F.max(daily_estimate).alias("day_banners"),
            estimate_distinct_count(F.hll_union_agg("sketch")).alias("week_banners"),
        )
        .filter(all_not_null("day_banners"))
    )


def approx_banner_reach(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Estimate each campaign's distinct banners per day and trailing week from stored daily sketches."""
    sketches = write_snapshot(
        sketch_banners(read_view_log(spark, data_dir)),
        output_folder(spark, table_dir, "sketches"),
    )
    return reach_from_sketches(sketches)
