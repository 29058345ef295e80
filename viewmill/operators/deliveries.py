"""Simulate the streaming report in batch over a recorded topic.

The streaming query does not report which records it dropped. These operators apply its rules to a recorded
topic delivered in ten-minute slots, so that dropped records can be counted and backfilled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import MINUTE, period_start
from viewmill.functions.measures import all_not_null, partial_aggregates
from viewmill.operators.codec import decode_messages
from viewmill.operators.dedup import keep_first
from viewmill.scratch import materialize, materialize_with_metrics

SLOT_SECONDS = 10 * MINUTE
DELAY_SECONDS = 10


def arrival_slot() -> Column:
    """Return the start of the ten-minute slot in which a record arrived."""
    return period_start("msg_timestamp", SLOT_SECONDS)


def count_records_per_slot(messages: DataFrame) -> DataFrame:
    """Return the record_count for each slot_start."""
    return messages.groupBy(arrival_slot().alias("slot_start")).agg(
        F.count("*").alias("record_count")
    )


def _aggregate_by_minute(views: DataFrame, *keys: str) -> DataFrame:
    window_start = period_start("end_timestamp", MINUTE).alias("window_start")
    return views.groupBy(*keys, "campaign_id", window_start).agg(
        *partial_aggregates(),
        F.count("*").alias("record_count"),
        F.max(F.unix_seconds("end_timestamp")).alias("latest_end"),
    )


def _is_closed_by(max_event_time: Column, delay_seconds: int) -> Column:
    """Return whether the watermark for ``max_event_time`` has closed the row's window, or false if there is none."""
    return F.coalesce(
        F.unix_seconds("window_start") + MINUTE <= max_event_time - delay_seconds,
        F.lit(False),
    )


def aggregate_closed_minutes(
    messages: DataFrame, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Aggregate the one-minute windows that the report would emit if all messages arrived in a single batch."""
    views = decode_messages(messages, skip=["banner_id"]).dropDuplicates(["view_id"])
    minute_aggregates, metrics = materialize_with_metrics(
        _aggregate_by_minute(views.filter(all_not_null("campaign_id"))),
        latest_end=F.max("latest_end"),
    )
    return minute_aggregates.filter(
        _is_closed_by(F.lit(metrics["latest_end"]), delay_seconds)
    )


def aggregate_delivered_minutes(
    messages: DataFrame, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Aggregate the streaming report's deduplicated records by slot_start, campaign_id and window_start.

    Each slot is a micro-batch that emits the windows closed by earlier batches. So ``is_late`` flags records
    whose window was already closed two batches earlier, and ``is_written`` flags windows that were closed before
    the last batch.
    """
    records = decode_messages(
        messages.withColumn("slot_start", arrival_slot()),
        ["slot_start"],
        skip=["banner_id"],
    )
    deduplicated = keep_first(records, "view_id", ["slot_start"])
    minute_aggregates = materialize(_aggregate_by_minute(deduplicated, "slot_start"))

    event_times = minute_aggregates.filter(all_not_null("campaign_id")).select(
        "slot_start", "latest_end"
    )
    slots = (
        event_times.unionByName(
            count_records_per_slot(messages).select("slot_start"),
            allowMissingColumns=True,
        )
        .groupBy("slot_start")
        .agg(F.max("latest_end").alias("latest_end"))
    )
    # These unpartitioned windows process only one row per micro-batch.
    window_spec = Window.orderBy("slot_start")
    watermarks = slots.select(
        "slot_start",
        F.max("latest_end")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, -2))
        .alias("late_mark"),
        F.max("latest_end")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        .alias("write_mark"),
    ).withColumn("write_mark", F.max("write_mark").over(Window.partitionBy()))
    return minute_aggregates.join(watermarks, "slot_start").select(
        *minute_aggregates.columns,
        _is_closed_by(F.col("late_mark"), delay_seconds).alias("is_late"),
        _is_closed_by(F.col("write_mark"), delay_seconds).alias("is_written"),
    )
