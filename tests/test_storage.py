"""Tests for atomic table commits and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import get_query_plan, collect_sorted_rows
from viewmill.paths import SharedPath
from viewmill.scratch import materialize_with_metrics, new_folder
from viewmill.sinks.tables import AppendTable, BatchTable, SnapshotTable, read_snapshot


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))


def test_snapshot_table_overwrites_and_append_table_appends(spark, folder):
    snapshot_table = SnapshotTable(folder / "snapshots", "id long")
    append_table = AppendTable(folder / "appends", "id long")
    for table in (snapshot_table, append_table):
        assert table.read().isEmpty()
        table.publish(spark.range(2))
        table.publish(spark.range(2, 3))
    assert (
        collect_sorted_rows(snapshot_table.read())
        == collect_sorted_rows(read_snapshot(spark, f"{folder}/snapshots"))
        == [(2,)]
    )
    assert collect_sorted_rows(append_table.read()) == [(0,), (1,), (2,)]


def test_failed_write_or_validation_leaves_table_unchanged(spark, folder):
    def fail_validation(_df):
        raise ValueError("refused")

    table = SnapshotTable(folder, "id long")
    table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(spark.range(9).filter(F.isnull(F.assert_true(F.col("id") < 8))))
    with pytest.raises(ValueError, match="refused"):
        table.publish(spark.range(9), check=fail_validation)
    assert table.steps() == [0]
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_partial_commit_on_object_store_is_not_visible(spark, folder, monkeypatch):
    original_move = SharedPath.move_to

    def move_one_file_then_fail(source, target):
        file_name = source.names("part-")[0]
        original_move(source / file_name, target / file_name)
        raise OSError("lost the connection")

    monkeypatch.setattr(SharedPath, "moves_atomically", lambda path: False)
    table = SnapshotTable(folder, "id long")
    table.publish(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", move_one_file_then_fail)
        table.publish(spark.range(10, 20, numPartitions=2))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_snapshot(spark, str(folder)))
        == [(0,)]
    )
    table.publish(spark.range(5, 6))
    assert (table.steps(), collect_sorted_rows(table.read())) == ([0, 2], [(5,)])


def test_published_step_cannot_be_overwritten(spark, folder):
    table = AppendTable(folder, "id long")
    table.publish(spark.range(1), step=4)
    with pytest.raises(FileExistsError):
        table.publish(spark.range(9), step=4)
    assert folder.names() == ["step=4"]
    assert collect_sorted_rows(table.read()) == [(0,)]


@pytest.mark.parametrize("batches", [1, 2, 3, 64, 65, 1_000_000])
def test_newest_step_uses_logarithmic_number_of_lookups(folder, monkeypatch, batches):
    table, lookups = BatchTable(folder, "id long"), []
    monkeypatch.setattr(
        table, "has_step", lambda step: lookups.append(step) or step < batches
    )
    assert table.newest_step() == batches - 1
    assert len(lookups) <= 45


def test_read_snapshot_raises_for_unpublished_table(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(folder))


def test_remove_rejects_paths_outside_work_directory(folder):
    work_dir = folder.new_subfolder("work")
    for outside_path in (
        folder,
        SharedPath(folder.spark, f"{work_dir}-other"),
        work_dir / "..",
    ):
        with pytest.raises(ValueError, match="outside"):
            work_dir.remove(outside_path)
    assert folder.exists()


def test_materialized_results_are_read_from_checkpoint_directory(spark):
    materialized, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert metrics == {"total": 10}
    assert "Range" not in get_query_plan(materialized)
    assert all(
        f"/{Path(checkpoint_dir).name}/" in file for file in materialized.inputFiles()
    )


def test_new_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "work")
