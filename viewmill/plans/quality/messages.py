"""Data quality checks on raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.functions.measures import view_duration
from viewmill.functions.payload import field_types, is_json_object, decode_payload
from viewmill.operators.campaign_list import listed_campaigns
from viewmill.operators.codec import decode_messages
from viewmill.operators.joins import broadcast_if_small
from viewmill.scratch import output_folder
from viewmill.sinks.tables import write_snapshot
from viewmill.sources.tables import read_current_campaigns, read_messages


def validate_messages(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Decode each message and add a ``reason`` column with the first failed check, or null if it is valid."""
    payload = F.col("msg_value").cast("string")
    # Skip JSON validation for messages that have a parsed view ID and end at their only closing brace.
    ends_at_first_brace = (
        F.octet_length(F.substring_index(payload, "}", 1))
        == F.octet_length(payload) - 1
    )
    needs_json_check = F.isnull("view_id") | ~ends_at_first_brace
    reason = (
        F.when(
            needs_json_check & (F.isnull(payload) | payload.rlike(r"\A[ \t\r\n]*+\z")),
            "empty",
        )
        .when(
            needs_json_check & ~is_json_object(decode_payload(F.col("msg_value"))),
            "not_object",
        )
        .when(F.isnull("view_id"), "no_view_id")
        .when(F.isnull("end_timestamp"), "no_end")
        .when(F.isnull("start_timestamp"), "no_start")
        .when(F.isnull("campaign_id"), "no_campaign")
        .when(F.isnull("listed"), "unknown_campaign")
        .when(view_duration() < 0, "negative_duration")
    )
    records = decode_messages(
        messages, ["msg_partition", "msg_offset", "msg_timestamp", "msg_value"]
    )
    joined = records.join(
        broadcast_if_small(listed_campaigns(campaigns)), "campaign_id", "left"
    )
    return joined.select(*records.columns, reason.alias("reason"))


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that the report would drop or miscount, with their rejection reason and raw bytes.

    Invalid messages go to the ``verdict=rejected`` partition and valid ones, decoded, to ``verdict=accepted``.
    Both partitions are written in one pass and published atomically, so every record is in exactly one of them.
    """
    validated = validate_messages(
        read_messages(spark, data_dir), read_current_campaigns(spark, data_dir)
    )
    is_rejected = F.col("reason").isNotNull()
    classified = validated.withColumns(
        {
            "msg_value": F.when(is_rejected, F.col("msg_value")),
            "verdict": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    snapshot = write_snapshot(
        classified,
        output_folder(spark, table_dir, "quarantine"),
        partition_by=["verdict"],
    )
    return snapshot.filter(F.col("verdict") == "rejected").select(
        "msg_partition", "msg_offset", "reason", "msg_value"
    )


def count_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field name and JSON type. Duplicate keys within an object count once."""
    fields = field_types(decode_payload(F.col("msg_value")))
    return (
        messages.select("msg_timestamp", F.inline(fields))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(schemas.VIEW.names))
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the fields and JSON types that producers send, and when each first appeared."""
    return count_payload_fields(read_messages(spark, data_dir))
