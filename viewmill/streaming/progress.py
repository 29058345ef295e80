"""Persistent log of streaming query progress metrics, with one row per micro-batch."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmill.paths import SharedPath
from viewmill.settings import Settings

logger = logging.getLogger(__name__)

# Observation name for the output row count, which file sinks don't report.
WRITTEN_OBSERVATION = "written"

# Observation name for the event-time shift relative to end_timestamp, in seconds.
SHIFTED_OBSERVATION = "shifted"

_PROGRESS_SCHEMA = """
    delivery_no int, input_records bigint, new_ids bigint, known_ids bigint, watermark_at timestamp,
    shift_seconds bigint, written_rows bigint, elapsed_ms bigint
"""


def _get_watermark(progress: dict) -> str | None:
    watermark = progress.get("eventTime", {}).get("watermark")
    # Spark reports an uninitialised watermark as the Unix epoch.
    return (
        None
        if not watermark or watermark.startswith("1970-01-01T00:00:00.000")
        else watermark
    )


def _build_log_entry(progress: dict, count_known_ids: bool) -> dict:
    dedup_metrics = next(
        (op for op in progress["stateOperators"] if op["operatorName"] == "dedupe"), {}
    )
    observed_metrics = progress.get("observedMetrics", {})
    return {
        "input_records": progress["numInputRows"],
        "new_ids": dedup_metrics.get("numRowsUpdated"),
        "known_ids": dedup_metrics.get("numRowsTotal") if count_known_ids else None,
        "watermark_at": _get_watermark(progress),
        "shift_seconds": observed_metrics.get(SHIFTED_OBSERVATION, {}).get("seconds"),
        "written_rows": observed_metrics.get(WRITTEN_OBSERVATION, {}).get("rows"),
        "elapsed_ms": progress["durationMs"]["triggerExecution"],
    }


class ProgressLog:
    """Stores one small JSON file per micro-batch, named by batch ID to prevent duplicate entries.

    Spark reports progress only after committing a batch. A crash in between loses that batch's metrics;
    the next run backfills its row with nulls.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self._folder = (
            SharedPath(spark, settings.progress_dir) / "batches"
        ).make_folder()
        self._count_known_ids = settings.count_known_ids
        self._next_batch = 0

    def _file(self, batch_id: int) -> SharedPath:
        return self._folder / f"{batch_id:012d}.json"

    def _write(self, batch_id: int, metrics: dict) -> None:
        entry = json.dumps({"delivery_no": batch_id + 1, **metrics})
        logger.info("processed %s", entry)
        self._file(batch_id).write_text(entry)

    def _fill_gap_before(self, batch_id: int) -> None:
        first_missing_id = batch_id
        while (
            first_missing_id > self._next_batch
            and not self._file(first_missing_id - 1).exists()
        ):
            first_missing_id -= 1
        for missing_id in range(first_missing_id, batch_id):
            self._write(missing_id, {})
        self._next_batch = batch_id

    def catch_up(self, query: StreamingQuery) -> list[dict]:
        """Log the micro-batches completed since the last call and return their progress updates."""
        completed = []
        for progress in query.recentProgress:
            if progress.batchId < self._next_batch:
                continue
            self._fill_gap_before(progress.batchId)
            if "addBatch" in progress.durationMs:
                completed.append(json.loads(progress.json))
                if not self._file(progress.batchId).exists():
                    self._write(
                        progress.batchId,
                        _build_log_entry(completed[-1], self._count_known_ids),
                    )
                self._next_batch += 1
        return completed

    def read(self) -> DataFrame:
        log = self._folder.spark.read.schema(_PROGRESS_SCHEMA).json(str(self._folder))
        watermark = F.timestamp_micros(
            F.unix_micros("watermark_at") - F.zeroifnull("shift_seconds") * 1_000_000
        )
        return log.withColumn("watermark_at", watermark).drop("shift_seconds")
