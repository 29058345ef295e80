"""Shared utilities for starting streaming jobs, writing their output and monitoring them."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewmill.durations import to_spark_interval
from viewmill.paths import SharedPath
from viewmill.session import is_local_mode, session_options
from viewmill.settings import Settings
from viewmill.sinks.tables import AppendTable, BatchTable
from viewmill.sources.topic import open_topic
from viewmill.streaming.progress import WRITTEN_OBSERVATION, ProgressLog

logger = logging.getLogger(__name__)

StreamJob = Callable[[SparkSession, Settings], StreamingQuery]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Deduplication state outgrows the heap, so use RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# On a mounted file system, Hadoop already writes checksums, and the default checkpoint file manager
# spawns several processes per rename.
_MOUNTED_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
}

# Polling interval for progress updates. Spark retains far more updates than one interval can produce.
_POLL_SECONDS = 2
_RETAINED_PROGRESS_UPDATES = 100

_STOP_GRACE_SECONDS = 5


def observe_row_count(df: DataFrame) -> DataFrame:
    """Attach an observation that reports each micro-batch's row count to the progress log."""
    return df.observe(WRITTEN_OBSERVATION, F.count("*").alias("rows"))


def _get_tuning_options(spark: SparkSession, settings: Settings) -> dict[str, object]:
    """Return performance options that don't affect results. User-configured values take precedence."""
    is_mounted = SharedPath(spark, settings.checkpoint_dir).is_local()
    defaults = _STATE_OPTIONS | (_MOUNTED_CHECKPOINT_OPTIONS if is_mounted else {})
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Settings,
    options: Mapping | None = None,
) -> StreamingQuery:
    """Start a streaming query with the configured checkpoint, trigger and state store.

    A query copies the session configuration at startup, so the caller's options are restored afterwards.
    """
    if not is_local_mode(spark) and SharedPath(spark, settings.base_dir).is_local():
        logger.warning(
            "%s is a local path; every machine of the cluster must mount it",
            settings.base_dir,
        )
    options = {
        **_get_tuning_options(spark, settings),
        "spark.sql.streaming.numRecentProgressUpdates": _RETAINED_PROGRESS_UPDATES,
        "spark.sql.streaming.noDataMicroBatches.enabled": settings.flush_when_idle,
        # Tracking the row count adds a lookup for every state row written.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": settings.count_known_ids,
        **(options or {}),
    }
    if settings.state_partitions:
        options["spark.sql.shuffle.partitions"] = settings.state_partitions
    if settings.run_once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=to_spark_interval(settings.trigger_interval)
        )
    with session_options(spark, options):
        return writer.option("checkpointLocation", settings.checkpoint_dir).start()


def append_to_files(
    df: DataFrame,
    settings: Settings,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> StreamingQuery:
    """Append a stream to Parquet files in the output directory with exactly-once semantics."""
    writer = (
        observe_row_count(df)
        .writeStream.format("parquet")
        .option("path", settings.output_dir)
    )
    return start(
        df.sparkSession, writer.partitionBy(list(partition_by)), settings, options
    )


def publish_batches(
    df: DataFrame,
    table: AppendTable | BatchTable,
    settings: Settings,
    transform: Callable[[DataFrame, int], DataFrame],
) -> StreamingQuery:
    """Publish ``transform(batch, batch_id)`` as one table step per micro-batch, exactly once."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_step(batch_id):
            # Already published before a failure. The batch must still run so that its state is committed.
            batch.write.format("noop").mode("append").save()
        else:
            table.publish(transform(batch, batch_id), batch_id)

    return start(df.sparkSession, df.writeStream.foreachBatch(publish_batch), settings)


class RunningJob:
    """Handle to a running job that logs progress and checks the topic for data loss while the caller waits."""

    def __init__(self, spark: SparkSession, job: StreamJob, settings: Settings):
        self._start = partial(job, spark, settings)
        self.query = self._start()
        self._log = ProgressLog(spark, settings)
        self._topic = open_topic(spark, settings)

    def _catch_up(self) -> None:
        self._topic.check_for_loss(self._log.catch_up(self.query))

    def drain(self) -> None:
        """Block until all available records in the topic have been processed and committed."""
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(self.query.processAllAvailable)
            while not wait([future], _POLL_SECONDS).done:
                self._catch_up()
        future.result()
        if not self.query.isActive:
            raise RuntimeError("the job was stopped before it had caught up")
        self._catch_up()

    def wait(self, stop_event: Event) -> None:
        """Block until ``stop_event`` is set or the query terminates. Raises if the query fails."""
        while not stop_event.is_set() and not self.query.awaitTermination(
            _POLL_SECONDS
        ):
            self._catch_up()

    def _is_busy(self) -> bool:
        status = self.query.status
        return status["isTriggerActive"] and status["isDataAvailable"]

    def stop(self) -> None:
        """Stop between micro-batches, or interrupt the current one if the grace period expires."""
        deadline = time.monotonic() + _STOP_GRACE_SECONDS
        while self._is_busy() and time.monotonic() < deadline:
            time.sleep(0.01)
        self.query.stop()
        self._catch_up()

    @contextmanager
    def paused(self) -> Iterator[None]:
        """Stop the job for the duration of a ``with`` block, then resume it from its checkpoint."""
        self.stop()
        yield
        self.query = self._start()


@contextmanager
def running(
    spark: SparkSession, job: StreamJob, settings: Settings
) -> Iterator[RunningJob]:
    """Run a job for the duration of a ``with`` block. Exceptions are logged and re-raised."""
    try:
        running_job = RunningJob(spark, job, settings)
        logger.info("started; writing to %s", settings.output_dir)
        try:
            yield running_job
        finally:
            running_job.stop()
    except Exception as exc:
        logger.error("the job that writes to %s failed: %s", settings.output_dir, exc)
        raise


def run(
    spark: SparkSession,
    job: StreamJob,
    settings: Settings,
    stop_event: Event | None = None,
) -> None:
    """Run a job until it fails, is stopped or, with ``run_once``, has processed all available data.

    An interrupted micro-batch is reprocessed on the next start.
    """
    with running(spark, job, settings) as running_job:
        running_job.wait(stop_event or Event())
