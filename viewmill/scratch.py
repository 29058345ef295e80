"""Working folders below ``spark.checkpoint.dir``, which every executor reaches and none takes with it."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from viewmill.paths import OwnedFolder, SharedPath
from viewmill.session import is_local_mode


def _shared_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewmill-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def new_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new scratch directory."""
    return _shared_root(spark).new_subfolder(prefix)


def output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> SharedPath:
    """Return the directory for a job's tables: ``output_dir`` if given, otherwise a new scratch directory."""
    return SharedPath(spark, output_dir) if output_dir else new_folder(spark, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    folder = new_folder(df.sparkSession, "interim")
    df.write.parquet(str(folder))
    folder.remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get
