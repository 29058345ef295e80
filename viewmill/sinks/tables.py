"""Parquet tables updated through atomic, numbered commits called steps.

Each step is written to a hidden staging directory, renamed to ``step=<number>`` and given a commit marker.
Readers never see a partial step, a failed job leaves the table unchanged, and a job that derives step numbers
from its input is idempotent. Published steps are never modified or deleted. A table supports one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from viewmill.paths import SharedPath
from viewmill.sinks.files import read_folders

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"
_MANIFEST = "_parts.json"


def _is_complete(table_dir: SharedPath, step: int) -> bool:
    return (table_dir / f"step={step}/{_COMMIT_MARKER}").exists()


def _latest_complete_step(table_dir: SharedPath) -> int | None:
    return next(
        (
            step
            for step in reversed(table_dir.numbers("step"))
            if _is_complete(table_dir, step)
        ),
        None,
    )


def _commit_step(staging_dir: SharedPath, target_dir: SharedPath) -> None:
    """Commit staged files. Object stores move files one at a time, so there the marker must be written last."""
    if target_dir.moves_atomically():
        (staging_dir / _COMMIT_MARKER).write_text("")
        staging_dir.move_to(target_dir)
    else:
        staging_dir.move_to(target_dir)
        (target_dir / _COMMIT_MARKER).write_text("")


class _SteppedTable:
    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        compression: str = "snappy",
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._compression = compression

    def has_step(self, step: int) -> bool:
        return _is_complete(self.folder, step)

    def steps(self) -> list[int]:
        """Return the published step numbers in ascending order."""
        return [step for step in self.folder.numbers("step") if self.has_step(step)]

    def next_step(self) -> int:
        """Return the step number following all existing steps, including incomplete ones."""
        return max(self.folder.numbers("step"), default=-1) + 1

    def step_folder(self, step: int) -> SharedPath:
        return self.folder / f"step={step}"

    def publish(
        self,
        df: DataFrame,
        step: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
        annotate: Callable[[SharedPath], None] | None = None,
    ) -> None:
        """Commit a DataFrame as the given step, defaulting to the next one.

        ``check`` receives the staged rows before they become visible, and can raise to abort the commit.
        ``annotate`` receives their directory, and can add files to be committed with them.
        """
        target_dir = self.step_folder(self.next_step() if step is None else step)
        staging_dir = self.folder.new_subfolder("_draft")
        try:
            df.select(*self.schema.names).write.parquet(
                f"{staging_dir}/rows",
                partitionBy=self._partition_by,
                compression=self._compression,
            )
            if check:
                check(
                    read_folders(
                        self.folder.spark, [f"{staging_dir}/rows"], self.schema
                    )
                )
            if annotate:
                annotate(staging_dir / "rows")
            _commit_step(staging_dir / "rows", target_dir)
        finally:
            staging_dir.remove()
        logger.info("published %s", target_dir)

    def read_steps(self, steps: Sequence[int]) -> DataFrame:
        return read_folders(
            self.folder.spark,
            [f"{self.folder}/step={step}" for step in steps],
            self.schema,
        )

    def read_previous(self, step: int) -> DataFrame:
        """Read step ``step - 1`` without listing other steps. Return an empty DataFrame for step 0."""
        return self.read_steps([step - 1] if step else [])


class SnapshotTable(_SteppedTable):
    """A table in which each step is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        latest_step = _latest_complete_step(self.folder)
        return self.read_steps([] if latest_step is None else [latest_step])


class AppendTable(_SteppedTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def __init__(self, folder: SharedPath, schema: StructType | str):
        super().__init__(folder, schema)

    def read(self) -> DataFrame:
        """Read all currently published steps. Steps published later do not appear in the result."""
        return self.read_steps(self.steps())


class BatchTable(_SteppedTable):
    """A table with one step per micro-batch, and therefore many consecutively numbered steps."""

    def newest_step(self) -> int | None:
        """Find the latest step by binary search. List the directory only if retention has removed step 0."""
        if not self.has_step(0):
            return _latest_complete_step(self.folder)
        upper_bound = 1
        while self.has_step(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2,
                key=lambda step: not self.has_step(step),
            )
            - 1
        )

    def read(self) -> DataFrame:
        """Read the latest step."""
        latest_step = self.newest_step()
        return self.read_steps([] if latest_step is None else [latest_step])


class PartitionedTable(_SteppedTable):
    """A table in which each step overwrites selected partitions, such as a few days.

    Published rows are partitioned by the integer column ``part``. Each step includes a manifest that maps
    every partition to the step containing its data.
    """

    def __init__(self, folder: SharedPath, schema: str):
        self._row_schema = StructType.fromDDL(schema)
        super().__init__(
            folder, StructType(list(self._row_schema)).add("part", LongType()), ["part"]
        )

    def _holders(self) -> dict[int, int]:
        latest_step = _latest_complete_step(self.folder)
        return (
            {}
            if latest_step is None
            else dict(
                json.loads((self.step_folder(latest_step) / _MANIFEST).read_text())
            )
        )

    def parts(self) -> set[int]:
        return set(self._holders())

    def replace(self, partitions: Container[int], df: DataFrame, step: int) -> None:
        """Overwrite the given partitions with ``df``, dropping any that receive no rows."""

        def write_manifest(staging_dir: SharedPath) -> None:
            retained = {
                part: source_step
                for part, source_step in self._holders().items()
                if part not in partitions
            }
            manifest = retained | dict.fromkeys(staging_dir.numbers("part"), step)
            (staging_dir / _MANIFEST).write_text(json.dumps(sorted(manifest.items())))

        self.publish(df, step, annotate=write_manifest)

    def superseded(self) -> list[SharedPath]:
        """Return the directories of overwritten or dropped partitions, which new readers no longer need."""
        manifest = self._holders()
        stored = (
            (step, part)
            for step in self.steps()
            for part in self.step_folder(step).numbers("part")
        )
        return [
            self.step_folder(step) / f"part={part}"
            for step, part in stored
            if manifest.get(part) != step
        ]

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        entries = [
            (part, step)
            for part, step in self._holders().items()
            if partitions is None or part in partitions
        ]
        paths = [f"{self.folder}/step={step}/part={part}" for part, step in entries]
        return read_folders(self.folder.spark, paths, self._row_schema)


def write_snapshot(df: DataFrame, folder: SharedPath, **layout) -> DataFrame:
    """Publish ``df`` as the latest snapshot of the table in ``folder`` and read it back."""
    table = SnapshotTable(folder, df.schema, **layout)
    table.publish(df)
    return table.read()


def has_snapshot(folder: SharedPath) -> bool:
    """Return whether ``folder`` contains a committed snapshot."""
    return _latest_complete_step(folder) is not None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at ``path``, inferring its schema."""
    latest_step = _latest_complete_step(SharedPath(spark, path))
    if latest_step is None:
        raise FileNotFoundError(f"no table has been published in {path}")
    return spark.read.parquet(f"{path}/step={latest_step}")
