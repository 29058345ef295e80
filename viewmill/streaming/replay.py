"""Replay a recorded topic through a streaming job in an isolated working directory.

A replay shows what a job would have written and can simulate restarts and outages on real traffic.
Records are passed through unchanged; the replay only controls when each one becomes visible.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from viewmill.operators.campaign_list import get_latest_file
from viewmill.operators.deliveries import SLOT_SECONDS, arrival_slot
from viewmill.paths import SharedPath
from viewmill.scratch import new_folder
from viewmill.settings import CAMPAIGN_FILE, Settings
from viewmill.sources.campaign_csv import HEADER, export_campaign_files
from viewmill.sources.folder_topic import FolderTopic
from viewmill.sources.tables import read_campaign_files, read_messages, table_path
from viewmill.streaming.runtime import StreamJob, run, running

SLOT = timedelta(seconds=SLOT_SECONDS)

# Lower and upper targets for the bytes of recorded input per state partition.
_MIN_PARTITION_BYTES = 2**19
_LARGE_PARTITION_BYTES = 2**27

# Parsing JSON costs far more than reading it, so use small row groups to split a delivery across many tasks.
_DELIVERY_ROW_GROUP_BYTES = 4 * 2**20


def estimate_state_partitions(input_bytes: int, cores: int) -> int:
    """Estimate the state partition count: one per core, fewer for small inputs and more for large ones.

    Each partition keeps a state store open on its executor, so large clusters are capped at four per core.
    """
    for_parallelism = min(cores, 1 + input_bytes // _MIN_PARTITION_BYTES)
    for_data_size = min(input_bytes // _LARGE_PARTITION_BYTES, max(4 * cores, 200))
    return max(2, for_parallelism, for_data_size)


class _BaseReplay:
    settings: Settings

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = new_folder(spark, "replay")
        self._data_dir = data_dir
        self._recording = table_path(data_dir, "view_messages")

    def _settings(self, **overrides) -> Settings:
        input_bytes = SharedPath(self.spark, self._recording).size()
        defaults = {
            "starting_offsets": "earliest",
            "state_partitions": estimate_state_partitions(
                input_bytes, self.spark.sparkContext.defaultParallelism
            ),
        }
        return Settings(base_dir=str(self.folder), **(defaults | overrides))

    def install_campaign_file(self, source: SharedPath | None) -> None:
        """Move a CSV file to the job's campaign file path, or write a header-only file if ``source`` is None."""
        target = self.folder / CAMPAIGN_FILE
        self.folder.remove(target)
        if source:
            source.move_to(target)
        else:
            target.write_text(f"{HEADER}\n")

    def with_current_campaigns(self) -> Self:
        """Install the latest saved campaign file for the job."""
        latest_file = get_latest_file(read_campaign_files(self.spark, self._data_dir))
        exported = export_campaign_files(latest_file, self.folder / "campaign_files")
        self.install_campaign_file(next(iter(exported.values()), None))
        return self


class SingleBatchReplay(_BaseReplay):
    """Replays the recording in place as a single batch. No data is late, and all closed windows are emitted."""

    def __init__(self, spark: SparkSession, data_dir: str, **overrides):
        super().__init__(spark, data_dir)
        self.settings = self._settings(
            source="recording",
            source_path=self._recording,
            run_once=True,
            flush_when_idle=True,
            **overrides,
        )

    def run(self, job: StreamJob) -> str:
        """Run the job to completion and return its output directory."""
        run(self.spark, job, self.settings)
        return self.settings.output_dir


class IncrementalReplay(_BaseReplay):
    """Replays the recording incrementally, with one delivery per arrival slot in chronological order.

    Use as a context manager. The topic is a temporary copy of the recording that is deleted on exit;
    job output is retained. ``also`` names additional recordings of the same topic to include.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, also: Sequence[str] = (), **overrides
    ):
        super().__init__(spark, data_dir)
        self._also = also
        self._copy = self.folder.new_subfolder("records")
        self.settings = self._settings(
            source="folder", source_path=f"{self._copy}/topic", **overrides
        )
        self._topic = FolderTopic(spark, self.settings)
        self._waiting = self._copy / "waiting"
        self._slots: list[datetime] = []
        self._delivered = 0

    def __enter__(self) -> Self:
        (
            read_messages(self.spark, self._data_dir, self._also)
            .withColumn("slot", F.unix_seconds(arrival_slot()))
            .write.option("parquet.block.size", _DELIVERY_ROW_GROUP_BYTES)
            .parquet(str(self._waiting), partitionBy="slot")
        )
        self._slots = [
            datetime.fromtimestamp(slot, UTC) for slot in self._waiting.numbers("slot")
        ]
        return self

    def __exit__(self, *_exc_info) -> None:
        self._copy.remove()

    def slots(self, before: datetime | None = None) -> list[datetime]:
        """Return the start times of the undelivered slots."""
        return [
            slot
            for slot in self._slots[self._delivered :]
            if before is None or slot < before
        ]

    def deliver_next(self) -> None:
        """Publish the next slot's records to the topic, if any slots remain."""
        for slot in self.slots()[:1]:
            self._topic.add_delivery(self._waiting / f"slot={slot.timestamp():.0f}")
            self._delivered += 1

    def deliver(self, before: datetime | None = None) -> None:
        """Publish pending slots to the topic without running a job."""
        for _ in self.slots(before):
            self.deliver_next()

    def expire(self, before: datetime) -> None:
        """Simulate retention by deleting old deliveries from this replay's copy of the topic."""
        for step, slot in enumerate(self._slots[: self._delivered]):
            if slot < before:
                self._copy.remove(self._topic.deliveries.step_folder(step))

    def run(
        self,
        job: StreamJob,
        before: datetime | None = None,
        prepare: Callable[[datetime], None] | None = None,
    ) -> str:
        """Start or resume the job, process each delivery in order, then stop it and return its output directory.

        ``prepare`` is called with each slot's start time just before its delivery. Moves are not atomic on
        object stores, so there the job is paused during each delivery to prevent partial reads.
        """
        with running(self.spark, job, self.settings) as running_job:
            running_job.drain()
            for slot in self.slots(before):
                with (
                    nullcontext()
                    if self._copy.moves_atomically()
                    else running_job.paused()
                ):
                    if prepare:
                        prepare(slot)
                    self.deliver_next()
                running_job.drain()
        return self.settings.output_dir
