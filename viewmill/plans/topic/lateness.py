"""Analyze view arrival lag and its effect on the choice of watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import DAY, HOUR, MINUTE, floor_div, period_end, utc_date
from viewmill.functions.measures import all_not_null
from viewmill.operators.codec import decode_messages
from viewmill.operators.dedup import TOPIC_ORDER, deduplicate_topic_records
from viewmill.operators.deliveries import DELAY_SECONDS
from viewmill.operators.quantiles import cumulative_counts, percentile
from viewmill.operators.running import with_preceding_aggregate
from viewmill.scratch import materialize
from viewmill.sources.tables import read_messages, read_views

CANDIDATE_DELAYS = (0, 10, 30, 60, 300, 900, 1800)
CANDIDATE_WAITS = (10, 60, 300, 1800, HOUR, DAY, 4 * DAY)


def measure_arrival_lag(
    views: DataFrame, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Compute exact per-campaign percentiles of arrival lag, in whole seconds from view end to receipt."""
    lag = F.unix_seconds("received_at") - F.unix_seconds("end_timestamp")
    lag_counts = cumulative_counts(
        views.filter(all_not_null("campaign_id", "end_timestamp")), ["campaign_id"], lag
    )
    return lag_counts.groupBy("campaign_id").agg(
        F.sum("rows").alias("view_count"),
        *(percentile(percent).alias(f"lag_p{percent}") for percent in (50, 90, 99)),
        F.max("value").alias("lag_max"),
        F.sum(F.when(F.col("value") > delay_seconds, F.col("rows")).otherwise(0)).alias(
            "over_delay"
        ),
    )


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag per campaign and compare it with the report's watermark delay."""
    return measure_arrival_lag(read_views(spark, data_dir))


def losses_by_delay(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count dropped views and affected campaign-minutes per watermark delay, assuming a one-second trigger.

    ``lateness`` is the time from the end of a view's one-minute window to the maximum event time received in any
    earlier second. Any delay up to and including that value drops the view, so one pass evaluates all delays.
    """
    delays = sorted(set(delays))
    records = decode_messages(
        messages, TOPIC_ORDER, skip=["start_timestamp", "banner_id"]
    )
    views = deduplicate_topic_records(records.filter(all_not_null("view_id"))).filter(
        all_not_null("campaign_id", "end_timestamp")
    )
    minute_end = period_end("end_timestamp", MINUTE)
    arrivals = materialize(
        views.groupBy(
            F.unix_seconds("msg_timestamp").alias("second"),
            "campaign_id",
            minute_end.alias("minute_end"),
        ).agg(
            F.count("*").alias("views"),
            F.max(F.unix_seconds("end_timestamp")).alias("latest_end"),
        )
    )
    max_event_times = arrivals.groupBy("second").agg(
        F.max("latest_end").alias("latest_end")
    )
    high_water_marks = with_preceding_aggregate(
        max_event_times,
        "high_mark",
        F.max,
        "latest_end",
        order=["second"],
        block=floor_div(F.col("second"), HOUR),
    )
    lateness = F.col("high_mark") - F.col("minute_end")
    campaign_minutes = (
        arrivals.join(high_water_marks.select("second", "high_mark"), "second")
        .groupBy("campaign_id", "minute_end")
        .agg(
            F.sum("views").alias("views"),
            *(
                F.sum(F.when(lateness >= delay, F.col("views"))).alias(f"lost_{delay}")
                for delay in delays
            ),
        )
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("views")).alias("view_count"),
            F.zeroifnull(F.sum(f"lost_{delay}")).alias("lost_views"),
            F.count(f"lost_{delay}").alias("affected_groups"),
        )
        for delay in delays
    ]
    return campaign_minutes.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Report how many of the topic's views each candidate watermark delay, in seconds, would drop."""
    return losses_by_delay(read_messages(spark, data_dir), delays)


def compute_completeness_curve(
    views: DataFrame, waits: Sequence[int] = CANDIDATE_WAITS
) -> DataFrame:
    """Count received views and complete campaign-minutes per day, for each wait time after the window ends."""
    waits = sorted(set(waits))
    minute_end = period_end("end_timestamp", MINUTE)
    lateness = F.unix_seconds("received_at") - minute_end
    campaign_minutes = (
        views.filter(all_not_null("campaign_id", "end_timestamp"))
        .groupBy(utc_date("end_timestamp").alias("view_day"), "campaign_id", minute_end)
        .agg(
            F.count("*").alias("views"),
            *(F.count_if(lateness < wait).alias(f"within_{wait}") for wait in waits),
        )
    )
    points = [
        F.struct(
            F.lit(wait).alias("wait_seconds"),
            F.sum("views").alias("view_count"),
            F.sum(f"within_{wait}").alias("arrived_views"),
            F.count("*").alias("campaign_minutes"),
            F.count_if(F.col(f"within_{wait}") == F.col("views")).alias(
                "complete_minutes"
            ),
        )
        for wait in waits
    ]
    return (
        campaign_minutes.groupBy("view_day")
        .agg(F.array(*points).alias("curve"))
        .select("view_day", F.inline("curve"))
    )


def report_completeness_curve(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = CANDIDATE_WAITS
) -> DataFrame:
    """Report daily completeness after each wait time, in seconds, to help schedule backfills."""
    return compute_completeness_curve(read_views(spark, data_dir), waits)
