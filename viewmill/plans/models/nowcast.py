"""Estimate final daily view counts from the views that arrived on time for the live report."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import MINUTE, period_end, utc_date
from viewmill.functions.measures import all_not_null, smoothed_rate
from viewmill.operators.deliveries import DELAY_SECONDS
from viewmill.scratch import materialize_with_metrics
from viewmill.sources.tables import read_views

FIRST_NOWCAST_DAY = date(2025, 3, 12)

# Prior weight: the number of views at which a campaign's on-time rate has the same weight as the global rate.
PRIOR_VIEWS = 10


def nowcast_days(
    views: DataFrame, first_day: date, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Estimate final daily counts by dividing on-time views by the campaign's smoothed on-time rate.

    The rate is estimated from the views received before ``first_day``.
    """
    deadline = period_end("end_timestamp", MINUTE) + delay_seconds
    is_on_time = F.unix_seconds("received_at") < deadline
    is_training = F.col("received_at") < datetime.combine(first_day, time(), UTC)
    daily_counts, global_stats = materialize_with_metrics(
        views.filter(all_not_null("campaign_id", "end_timestamp"))
        .groupBy("campaign_id", utc_date("end_timestamp").alias("view_day"))
        .agg(
            F.count_if(is_on_time).alias("prompt_count"),
            F.count("*").alias("final_count"),
            F.count_if(is_training & is_on_time).alias("known_prompt"),
            F.count_if(is_training).alias("known"),
        ),
        share=smoothed_rate(
            F.sum("known_prompt"), F.sum("known"), prior=1.0, prior_weight=1
        ),
    )
    train_on_time, train_total = (
        F.sum(name).over(Window.partitionBy("campaign_id"))
        for name in ("known_prompt", "known")
    )
    on_time_rate = smoothed_rate(
        train_on_time, train_total, global_stats["share"], PRIOR_VIEWS
    )
    return (
        daily_counts.withColumn("estimated_count", F.col("prompt_count") / on_time_rate)
        .filter((F.col("view_day") >= first_day) & (F.col("prompt_count") > 0))
        .drop("known_prompt", "known")
    )


def nowcast_final_counts(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_NOWCAST_DAY
) -> DataFrame:
    """Estimate each campaign's final daily view count from on-time views and include the actual count."""
    return nowcast_days(read_views(spark, data_dir), first_day)
