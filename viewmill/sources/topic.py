"""Factory for the topic source configured in the settings."""

from pyspark.sql import SparkSession

from viewmill.settings import Settings
from viewmill.sources.folder_topic import FolderTopic, RecordedTopic
from viewmill.sources.kafka import KafkaTopic


def open_topic(
    spark: SparkSession, settings: Settings
) -> KafkaTopic | FolderTopic | RecordedTopic:
    """Return the configured topic, exposing ``read_stream()``, ``check_for_loss()`` and ``publish()``."""
    topic_classes = {
        "kafka": KafkaTopic,
        "folder": FolderTopic,
        "recording": RecordedTopic,
    }
    return topic_classes[settings.source](spark, settings)
