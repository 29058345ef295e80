"""Replays of the report job on a recorded topic, covering normal runs and operational scenarios.

Each replay returns the job's output. The default timestamps are specific to one recorded hour;
override them when using a different recording.
"""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.scratch import materialize
from viewmill.settings import Settings
from viewmill.sinks.report_store import read_report
from viewmill.sources.campaign_csv import export_campaign_files
from viewmill.sources.tables import (
    CLOCK_SKEW_MESSAGES,
    read_campaign_files,
    read_messages,
)
from viewmill.streaming.progress import ProgressLog
from viewmill.streaming.replay import SLOT, IncrementalReplay, SingleBatchReplay
from viewmill.streaming.report import start_report

TWENTY_PAST = datetime(2025, 3, 17, 0, 20, tzinfo=UTC)
HALF_PAST = datetime(2025, 3, 17, 0, 30, tzinfo=UTC)


def report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming report on the whole recording as a single batch, so no view is late."""
    return read_report(
        spark,
        SingleBatchReplay(spark, data_dir).with_current_campaigns().run(start_report),
    )


def report_stream_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report incrementally, closing windows as the watermark advances and dropping late views."""
    with IncrementalReplay(spark, data_dir) as replay:
        return read_report(spark, replay.with_current_campaigns().run(start_report))


def report_stream_from_broker(
    spark: SparkSession, data_dir: str, interval: str = "250 milliseconds"
) -> DataFrame:
    """Run the report on a processing-time trigger, as in production, until the recording is consumed.

    A directory stands in for the broker. ``viewmill stream report`` runs the same job against Kafka.
    """
    with IncrementalReplay(
        spark, data_dir, starting_offsets="latest", trigger_interval=interval
    ) as replay:
        return read_report(spark, replay.with_current_campaigns().run(start_report))


def report_stream_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = HALF_PAST
) -> DataFrame:
    """Stop the report and resume it from its checkpoint; run_no identifies the run that wrote each row."""
    with IncrementalReplay(spark, data_dir) as replay:
        partial_report = read_report(
            spark, replay.with_current_campaigns().run(start_report, before=stop_at)
        )
        # All rows of a window are written together, so minute_timestamp identifies the run.
        first_run = materialize(
            partial_report.select(
                "minute_timestamp", F.lit(1).alias("run_no")
            ).distinct()
        )
        report = read_report(spark, replay.run(start_report))
    return report.join(first_run, "minute_timestamp", "left").select(
        *report.columns, F.coalesce("run_no", F.lit(2)).alias("run_no")
    )


def report_stream_from_latest(
    spark: SparkSession, data_dir: str, start_at: datetime = TWENTY_PAST
) -> DataFrame:
    """Start from ``latest`` offsets, skipping the initial backlog but not records from later downtime."""
    with IncrementalReplay(
        spark, data_dir, starting_offsets="latest", flush_when_idle=True
    ) as replay:
        replay.with_current_campaigns().deliver(before=start_at)
        replay.run(start_report, before=start_at)
        replay.deliver()
        return read_report(spark, replay.run(start_report))


def get_midpoint_offsets(messages: DataFrame, topic: str) -> str:
    """Return starting offsets as JSON, at the midpoint of each topic partition's offset range."""
    ranges = (
        messages.groupBy("msg_partition")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .collect()
    )
    return json.dumps(
        {topic: {partition: (low + high) // 2 for partition, low, high in ranges}}
    )


def report_stream_from_offsets(
    spark: SparkSession, data_dir: str, offsets: str | None = None
) -> DataFrame:
    """Rebuild the report from per-partition starting offsets, defaulting to each partition's midpoint."""
    if offsets is None:
        offsets = get_midpoint_offsets(read_messages(spark, data_dir), Settings.topic)
    replay = SingleBatchReplay(spark, data_dir, starting_offsets=offsets)
    return read_report(spark, replay.with_current_campaigns().run(start_report))


def report_stream_after_data_loss(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = TWENTY_PAST,
    expired_before: datetime = HALF_PAST,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Resume the report after unread records expire: warn and continue, or fail if ``fail_on_data_loss`` is set."""
    with IncrementalReplay(
        spark, data_dir, fail_on_data_loss=fail_on_data_loss
    ) as replay:
        replay.with_current_campaigns().run(start_report, before=stop_at)
        replay.deliver(before=expired_before)
        replay.expire(before=expired_before)
        return read_report(spark, replay.run(start_report))


def report_stream_campaign_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming report while replaying the recorded campaign file updates."""
    with IncrementalReplay(spark, data_dir) as replay:
        pending = export_campaign_files(
            read_campaign_files(spark, data_dir), replay.folder / "campaign_files"
        )

        def install_effective_file(slot_start: datetime) -> None:
            due_files = [
                pending.pop(saved_at)
                for saved_at in sorted(pending)
                if saved_at < slot_start + SLOT
            ]
            if due_files:
                replay.install_campaign_file(due_files[-1])

        replay.install_campaign_file(None)
        return read_report(
            spark, replay.run(start_report, prepare=install_effective_file)
        )


def report_stream_clock_guard(
    spark: SparkSession, data_dir: str, max_clock_lead: str = "5 seconds"
) -> DataFrame:
    """Run the streaming report, dropping clock-skewed records that would close windows prematurely.

    The fast_clock_messages table, if present, is replayed with the recording. A dropped record doesn't mark
    its view_id as seen, so the view still counts if it is resent with valid timestamps.
    """
    with IncrementalReplay(
        spark, data_dir, also=[CLOCK_SKEW_MESSAGES], max_clock_lead=max_clock_lead
    ) as replay:
        return read_report(spark, replay.with_current_campaigns().run(start_report))


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's input rows, dropped duplicates, IDs in state, watermark and output rows per batch."""
    with IncrementalReplay(spark, data_dir, count_known_ids=True) as replay:
        replay.with_current_campaigns().run(start_report)
    log = ProgressLog(spark, replay.settings).read()
    return log.select(
        "delivery_no",
        "input_records",
        "known_ids",
        (F.col("input_records") - F.col("new_ids")).alias("removed_repeats"),
        "watermark_at",
        "written_rows",
        "elapsed_ms",
    )
