"""Publish views to the topic."""

from pyspark.sql import DataFrame

from viewmill.operators.codec import encode_views
from viewmill.settings import Settings
from viewmill.sources.topic import open_topic


def publish_views(views: DataFrame, settings: Settings) -> None:
    """Publish one keyless message per row to the configured topic. Raise if any message is not persisted."""
    open_topic(views.sparkSession, settings).publish(encode_views(views))
