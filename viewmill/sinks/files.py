"""Helpers for partitioning and reading plain Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MAX_WRITE_TASKS = 256


def repartition_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by the given columns before writing aggregates with few rows per key.

    Opening files dominates the cost of these writes, so the task count scales with cores rather than data size.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, _MAX_WRITE_TASKS
    )
    return df.repartition(num_partitions, *columns)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet directories with columns in schema order. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*schema.names)
    )
