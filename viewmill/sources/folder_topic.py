"""File-backed view topics for running the streaming jobs without a broker."""

import json
import logging
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from viewmill import schemas
from viewmill.paths import SharedPath
from viewmill.settings import Settings
from viewmill.sinks.tables import AppendTable
from viewmill.sources.position import LATEST, StartPosition

logger = logging.getLogger(__name__)

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# Name of the streaming observation that tracks which deliveries each micro-batch has read.
_DELIVERIES_READ = "deliveries_read"


class DataLossError(RuntimeError):
    """Raised when records expire from the topic before the job consumes them."""


def _write_step_marker(folder: SharedPath, step: int) -> None:
    if not (folder / f"step={step}").exists():
        (folder / f"step={step}").write_text("")


def _next_step_from_markers(folder: SharedPath) -> int:
    return max(folder.numbers("step"), default=-1) + 1


class FolderTopic:
    """A topic stored as a directory, with one numbered subdirectory of broker records per delivery.

    Retention may delete any delivery. Each one leaves an empty marker file in ``_published``, so that step
    numbers are never reused and a job can detect data loss.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings
        self.deliveries = AppendTable(
            SharedPath(spark, settings.source_path).make_folder(), schemas.MESSAGE
        )
        self._published = self.deliveries.folder / "_published"
        self._read = SharedPath(spark, settings.checkpoint_dir) / _DELIVERIES_READ

    def _next_step(self) -> int:
        return max(
            self.deliveries.next_step(), _next_step_from_markers(self._published)
        )

    def add_delivery(self, records_dir: SharedPath) -> None:
        """Move a directory of broker records into the topic."""
        step = self._next_step()
        records_dir.move_to(self.deliveries.step_folder(step))
        _write_step_marker(self._published, step)

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``msg_value`` as a keyless record, all in one atomic delivery."""
        step = self._next_step()
        observation = Observation()
        records = messages.observe(observation, F.count("*").alias("messages")).select(
            (
                F.monotonically_increasing_id() % _ROWS_PER_TASK + step * _ROWS_PER_TASK
            ).alias("msg_offset"),
            F.spark_partition_id().alias("msg_partition"),
            F.lit(self._settings.topic).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.timestamp_millis(F.unix_millis(F.current_timestamp())).alias(
                "msg_timestamp"
            ),
            F.lit(0).alias("timestamp_type"),
        )

        def validate_row_count(staged: DataFrame) -> None:
            actual = staged.count()
            expected = observation.get["messages"]
            if actual != expected:
                raise OSError(f"{expected} messages were sent, but {actual} are stored")

        self.deliveries.publish(records, step, check=validate_row_count)
        _write_step_marker(self._published, step)

    def read_stream(self) -> DataFrame:
        """Stream records from the starting offsets, or resume from the checkpoint after a restart."""
        initial_state = self._first_start()
        position = StartPosition.parse(
            initial_state["starting_offsets"], self._settings.topic
        )
        self.check_for_loss()
        return (
            self._spark.readStream.schema(
                StructType(list(schemas.MESSAGE)).add("step", LongType())
            )
            .option("ignoreMissingFiles", not self._settings.fail_on_data_loss)
            .parquet(str(self.deliveries.folder))
            .filter(position.admits(is_new=F.col("step") >= initial_state["next_step"]))
            .observe(_DELIVERIES_READ, F.to_json(F.collect_set("step")).alias("steps"))
            .drop("step")
        )

    def _present_steps(self) -> set[int]:
        return set(self.deliveries.folder.numbers("step"))

    def _first_start(self) -> dict:
        """Return the starting offsets and the topic's step range, as checkpointed on the job's first run."""
        state_file = (
            SharedPath(self._spark, self._settings.checkpoint_dir) / "first_start.json"
        )
        if not state_file.exists():
            initial_state = {
                "starting_offsets": self._settings.starting_offsets,
                "oldest_step": min(self._present_steps(), default=self._next_step()),
                "next_step": self._next_step(),
            }
            state_file.write_text(json.dumps(initial_state))
        return json.loads(state_file.read_text())

    def _first_unread(self) -> int:
        initial_state = self._first_start()
        skips_backlog = (
            StartPosition.parse(
                initial_state["starting_offsets"], self._settings.topic
            ).default
            == LATEST
        )
        return max(
            initial_state["next_step" if skips_backlog else "oldest_step"],
            _next_step_from_markers(self._read),
        )

    def check_for_loss(self, batches: Sequence[dict] = ()) -> None:
        """Record the progress of committed micro-batches, and warn or fail if an unread delivery has expired.

        The consumer position is stored as a marker file in the checkpoint. A crash just before the marker is
        written can cause a consumed delivery to be reported as lost, but never hides real data loss.
        """
        observed = (
            batch.get("observedMetrics", {})
            .get(_DELIVERIES_READ, {})
            .get("steps", "[]")
            for batch in batches
        )
        consumed = {step for steps_json in observed for step in json.loads(steps_json)}
        pending = range(self._first_unread(), self._next_step())
        consumed_or_present = consumed | self._present_steps()
        if lost_steps := [step for step in pending if step not in consumed_or_present]:
            message = f"deliveries {lost_steps} expired from {self.deliveries.folder} before they were read"
            if self._settings.fail_on_data_loss:
                raise DataLossError(message)
            logger.warning("%s; carrying on without them", message)
        if consumed_or_skipped := consumed.union(
            takewhile(lambda step: step not in consumed_or_present, pending)
        ):
            _write_step_marker(self._read, max(consumed_or_skipped))


class RecordedTopic:
    """A Parquet table of broker records, streamed in place. All records are treated as backlog."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings

    def read_stream(self) -> DataFrame:
        recording = SharedPath(self._spark, self._settings.source_path)
        if not recording.exists():
            raise FileNotFoundError(f"the recording {recording} is missing")
        path = str(recording)
        if not recording.is_folder():
            # The file source rejects a single-file path, but accepts a glob that matches only that file.
            path = f"{path[:-1]}[{path[-1]}]"
        position = StartPosition.parse(
            self._settings.starting_offsets, self._settings.topic
        )
        records = (
            self._spark.readStream.schema(schemas.MESSAGE)
            .parquet(path)
            .select(*schemas.MESSAGE.names)
        )
        return records.filter(position.admits(is_new=F.lit(False)))

    def check_for_loss(self, batches: Sequence[dict] = ()) -> None:
        """No-op: records never expire from a recording."""

    def publish(self, messages: DataFrame) -> None:
        raise ValueError("a recording is read-only; publish to kafka or to a folder")
