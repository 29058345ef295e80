"""I/O helpers for corpus tables, tokenizer files, fitted arrays and intermediate tables in the shared work directory."""

import os
from io import BytesIO

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from viewmill.paths import SharedPath
from viewmill.scratch import materialize, materialize_with_metrics
from viewmill.session import session_options, tune_shuffle_partitions
from viewmill.sinks.tables import write_snapshot as store_snapshot
from viewmill.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

_SMALL_TABLE_BYTES = 64 * 2**20

# A materialized table no longer needs its upstream shuffle files, which would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and tune the shuffle partition count to its size, unless the user has set the count."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    tune_shuffle_partitions(spark, lambda: SharedPath(spark, path).size())
    return df


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is small and has fewer files than cores."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        SharedPath(spark, table_path(data_dir, name)).size() <= _SMALL_TABLE_BYTES
    )
    return (
        df.repartition(num_cores, partition_key)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents", "doc_id")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def write_arrays(file: SharedPath, /, **arrays: np.typing.ArrayLike) -> None:
    """Write fitted arrays to a new NPZ file. Nothing is pickled, so loading it cannot execute code."""
    buffer = BytesIO()
    np.savez(buffer, **arrays)
    file.write_bytes(buffer.getvalue())


def read_arrays(file: SharedPath) -> dict[str, np.ndarray]:
    if not file.exists():
        raise FileNotFoundError(f"{file} is missing")
    return dict(np.load(BytesIO(file.read_bytes())))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing the count explicitly prevents AQE from coalescing partitions that are small but expensive to compute.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def checkpoint_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute the named aggregates over all rows in the same pass."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_with_metrics(df, **aggregates)


def publish(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Atomically write a snapshot table to ``folder``. Like ``checkpoint``, but persists after the application exits."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return store_snapshot(df, folder)
