"""Spark session setup for the CLI, and temporary configuration overrides for any session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_INPUT_BYTES_PER_SHUFFLE_PARTITION = 64 * 2**20

# Above this limit, tracking shuffle blocks costs more than spilling larger partitions.
_MAX_SHUFFLE_PARTITIONS = 100_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Distinguishes an auto-tuned partition count from a user-configured one.
_FITTED_PARTITIONS_KEY = "spark.viewmill.fittedShufflePartitions"

_OPTIONS_LOCK = RLock()


def build_session(
    name: str, log_level: str = "INFO", packages: Sequence[str] = ()
) -> SparkSession:
    """Build a UTC session. ``spark-submit`` controls cluster and memory settings and, when used, ``packages``."""
    spark = (
        SparkSession.builder.appName(f"viewmill {name}")
        .config(map={"spark.jars.packages": ",".join(packages)} if packages else {})
        .config("spark.sql.session.timeZone", "UTC")
        # Spark's default Parquet timestamp type (INT96) has no statistics for row group pruning.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN" if log_level == "INFO" else log_level)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    return max(
        cores,
        min(input_bytes // _INPUT_BYTES_PER_SHUFFLE_PARTITION, _MAX_SHUFFLE_PARTITIONS),
    )


def tune_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Size the shuffle partition count for the largest input so far, unless the user has configured it.

    Adaptive query execution coalesces partitions for smaller shuffles. The input size is computed only when needed.
    """
    with _OPTIONS_LOCK:
        current = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        if current is None or current == spark.conf.get(_FITTED_PARTITIONS_KEY, None):
            num_partitions = shuffle_partitions_for(
                get_input_bytes(), spark.sparkContext.defaultParallelism
            )
            for key in (_SHUFFLE_PARTITIONS_KEY, _FITTED_PARTITIONS_KEY):
                spark.conf.set(key, max(num_partitions, int(current or 0)))


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set SQL options and restore their previous values on exit.

    A lock is held throughout so that concurrent jobs don't pick up each other's options. Keep the block short.
    """
    with _OPTIONS_LOCK:
        previous_values = {key: spark.conf.get(key, None) for key in options}
        try:
            for key, value in options.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
