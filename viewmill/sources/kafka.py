"""Kafka-backed view topic. Requires the ``spark-sql-kafka-0-10`` package matching the running Spark version."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyspark
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.settings import Settings

CONNECTOR = "kafka"

# The connector must match the running Spark version. All Spark releases since 4.0 are built for Scala 2.13.
CONNECTOR_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

# Maps the connector's column names to those of the library's message schema.
_MESSAGE_COLUMN_MAPPING = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


def consumer_options(settings: Settings) -> dict[str, str]:
    """Build the connector options for reading from the topic."""
    options = {
        "kafka.bootstrap.servers": settings.kafka_server,
        "subscribe": settings.topic,
        "startingOffsets": settings.starting_offsets,
        "failOnDataLoss": str(settings.fail_on_data_loss).lower(),
    }
    if settings.max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(settings.max_offsets_per_trigger)
    if settings.state_partitions:
        # Split the offset range of a hot topic partition across multiple tasks.
        options["minPartitions"] = str(settings.state_partitions)
    return options


def producer_options(settings: Settings) -> dict[str, str]:
    """Build the connector options for writing to the topic."""
    retry_delay_ms = str(1_000 * settings.retry_delay_seconds)
    return {
        "kafka.bootstrap.servers": settings.kafka_server,
        "topic": settings.topic,
        "kafka.acks": "all",
        "kafka.linger.ms": "5",
        "kafka.retries": str(settings.send_retries),
        "kafka.retry.backoff.ms": retry_delay_ms,
        "kafka.retry.backoff.max.ms": retry_delay_ms,
    }


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the library's message schema."""
    return records.withColumnsRenamed(_MESSAGE_COLUMN_MAPPING).select(
        *schemas.MESSAGE.names
    )


@contextmanager
def _require_connector() -> Iterator[None]:
    try:
        yield
    except AnalysisException as exc:
        if "Failed to find data source" not in str(exc):
            raise
        raise RuntimeError(
            f"Spark has no Kafka connector; start it with --packages {CONNECTOR_PACKAGE}"
        ) from exc


class KafkaTopic:
    """A Kafka topic source and sink. The connector stores the starting offsets in the checkpoint."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings

    def read_stream(self) -> DataFrame:
        reader = self._spark.readStream.format(CONNECTOR).options(
            **consumer_options(self._settings)
        )
        with _require_connector():
            return as_messages(reader.load())

    def check_for_loss(self, batches: Sequence[dict] = ()) -> None:
        """No-op: the connector detects expired offsets while reading."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``msg_value`` as a keyless record. Fail unless all in-sync replicas acknowledge each one."""
        values = messages.select(F.col("msg_value").alias("value"))
        with _require_connector():
            values.write.format(CONNECTOR).options(
                **producer_options(self._settings)
            ).mode("append").save()
