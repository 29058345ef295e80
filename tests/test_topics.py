"""Tests for the three topic backends. No broker is started, so Kafka is only tested up to the connector boundary."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.fake_connector import CONNECTOR_COLUMNS, FakeConnector
from tests.support import timestamp_at, create_df, make_message, collect_sorted_rows
from viewmill import schemas
from viewmill.settings import Settings
from viewmill.sinks.topic import publish_views
from viewmill.sources import kafka
from viewmill.sources.generator import generate_views
from viewmill.sources.kafka import as_messages, consumer_options, producer_options
from viewmill.sources.position import StartPosition


def test_consumer_options_include_starting_offsets_and_data_loss_policy():
    assert consumer_options(Settings()) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "view_log",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    options = consumer_options(
        Settings(
            fail_on_data_loss=True, max_offsets_per_trigger=500, state_partitions=30
        )
    )
    assert (
        options["failOnDataLoss"],
        options["maxOffsetsPerTrigger"],
        options["minPartitions"],
    ) == ("true", "500", "30")


def test_producer_requires_acks_from_all_replicas():
    options = producer_options(
        Settings(topic="views", send_retries=2, retry_delay_seconds=4)
    )
    assert (options["topic"], options["kafka.acks"]) == ("views", "all")
    assert (options["kafka.retries"], options["kafka.retry.backoff.ms"]) == (
        "2",
        "4000",
    )


def test_connector_rows_are_converted_to_message_schema(spark):
    messages = as_messages(
        create_df(
            spark,
            [(None, b"{}", "view_log", 3, 2**32, timestamp_at(5), 0)],
            CONNECTOR_COLUMNS,
        )
    )
    assert messages.schema == schemas.MESSAGE
    assert collect_sorted_rows(messages) == [make_message(2**32, 5, b"{}", partition=3)]


def test_publish_views_raises_on_delivery_failure(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeConnector)
    monkeypatch.setattr(kafka, "CONNECTOR", FakeConnector.name())
    with pytest.raises(PySparkException, match="unreachable"):
        publish_views(
            generate_views(spark, 1, timestamp_at(0)),
            Settings(kafka_server=str(tmp_path / "unreachable")),
        )


def test_starting_offsets_apply_per_partition(spark):
    records = [
        make_message(offset, 0, None, partition)
        for partition in range(4)
        for offset in (1, 2**32 + 5)
    ]
    position = StartPosition.parse(
        '{"view_log": {"0": 4294967296, "1": -2, "2": -1}}', "view_log"
    )
    consumed = create_df(spark, records, schemas.MESSAGE).filter(
        position.admits(is_new=F.lit(False))
    )
    assert collect_sorted_rows(consumed.groupBy("msg_partition").count()) == [
        (0, 1),
        (1, 2),
        (3, 2),
    ]
