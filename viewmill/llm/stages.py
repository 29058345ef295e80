"""Resumable document pipeline that checkpoints each stage, so a failure only loses the stage in progress."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewmill.llm.tables import publish, read_documents, checkpoint
from viewmill.paths import SharedPath
from viewmill.sinks.tables import has_snapshot, read_snapshot
from viewmill.sources.tables import table_path

_LOG = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _claim_work_dir(
    folder: SharedPath, documents_path: SharedPath, stage_names: list[str]
) -> None:
    """Write a run manifest to the work directory, or raise if it already contains a different one."""
    manifest = json.dumps(
        {
            "documents": documents_path.uri(),
            "bytes": documents_path.size(),
            "stages": stage_names,
        }
    )
    manifest_path = folder.make_folder() / "_run.json"
    if not manifest_path.exists():
        manifest_path.write_text(manifest)
    elif manifest_path.read_text() != manifest:
        raise ValueError(
            f"{folder} belongs to a run with other documents or stages: {manifest_path.read_text()}"
        )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[Stage],
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages in order on the documents table. Each stage reads the previous stage's Parquet output.

    Without ``work_dir``, stage outputs last for the lifetime of the application. With it, each output is published
    to a subdirectory named after its stage, and a rerun resumes from the first missing stage. Raises ``ValueError``
    if the documents' path or size, or the stage names, differ from the first run in that directory.
    """
    stage_names = [name for name, _ in stages]
    if len(set(stage_names)) < len(stage_names):
        raise ValueError("the stages' names must differ")
    docs = read_documents(spark, data_dir)
    work_path = SharedPath(spark, work_dir) if work_dir else None
    if work_path:
        _claim_work_dir(
            work_path, SharedPath(spark, table_path(data_dir, "documents")), stage_names
        )
    for name, stage in stages:
        if not work_path:
            docs = checkpoint(stage(spark, docs, data_dir))
        elif has_snapshot(work_path / name):
            _LOG.info("%s was finished by an earlier run", name)
            docs = read_snapshot(spark, str(work_path / name))
        else:
            docs = publish(stage(spark, docs, data_dir), work_path / name)
            _LOG.info("%s leaves %d rows", name, docs.count())
    return docs
