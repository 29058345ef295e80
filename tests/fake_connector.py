"""Fake data source with the options and schema of Spark's Kafka connector. A local directory acts as the broker."""

import sys
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

CONNECTOR_COLUMNS = """
    key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int
"""

# Pickle this module by value because Spark's Python workers cannot import the tests package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FakeKafkaWriter(DataSourceWriter):
    def __init__(self, log_path: Path):
        self.log = log_path

    def write(self, rows):
        with self.log.open("a") as log_file:
            log_file.writelines(f"{row.value.hex()}\n" for row in rows)
        return WriterCommitMessage()


class _FakeKafkaStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, log_path: Path):
        self.log = log_path

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        lines = self.log.read_text().splitlines()
        now = datetime.now(UTC)
        records = [
            (None, bytes.fromhex(line), self.log.name, 0, offset, now, 0)
            for offset, line in enumerate(lines)
        ]
        return iter(records[start["next"] :]), {"next": len(records)}


class FakeConnector(DataSource):
    def schema(self):
        return CONNECTOR_COLUMNS

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<value:binary>"
        return _FakeKafkaWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def simpleStreamReader(self, schema):
        return _FakeKafkaStreamReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )
