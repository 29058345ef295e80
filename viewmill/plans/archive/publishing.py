"""Jobs that generate view records and publish them to the topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.scratch import output_folder
from viewmill.settings import Settings
from viewmill.sinks.topic import publish_views
from viewmill.sources.folder_topic import FolderTopic
from viewmill.sources.generator import generate_views
from viewmill.sources.tables import read_view_log

_RAW_PAYLOAD_SCHEMA = "view_id string, start_timestamp string, end_timestamp string, banner_id int, campaign_id int"


def generate_view_records(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate reproducible, valid views matching the archive's row count, as of its latest ``received_at``."""
    row_count, max_ts = (
        read_view_log(spark, data_dir)
        .agg(F.count("*"), F.unix_seconds(F.max("received_at")))
        .first()
    )
    return generate_views(
        spark, row_count, datetime.fromtimestamp(max_ts or 0, UTC), seed
    )


def publish_view_messages(
    spark: SparkSession, data_dir: str, topic_dir: str | None = None
) -> DataFrame:
    """Publish all archived records to a folder topic and return the stored messages with their parsed payloads."""
    settings = Settings(
        source="folder", source_path=str(output_folder(spark, topic_dir, "topic"))
    )
    publish_views(read_view_log(spark, data_dir), settings)
    deliveries = FolderTopic(spark, settings).deliveries
    payload = F.col("msg_value").cast("string")
    payload_fields = F.inline(F.array(F.from_json(payload, _RAW_PAYLOAD_SCHEMA)))
    return (
        deliveries.read_steps(deliveries.steps()[-1:])
        .select("topic", "msg_key", payload.alias("payload"), payload_fields)
        .withColumnsRenamed(
            {"start_timestamp": "start_text", "end_timestamp": "end_text"}
        )
    )
