"""Explicit schemas for the inputs and the report. All fields are nullable."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# A single banner view event, as published to the topic by producers.
VIEW = (
    StructType()
    .add("view_id", StringType())
    .add("start_timestamp", TimestampType())
    .add("end_timestamp", TimestampType())
    .add("banner_id", IntegerType())
    .add("campaign_id", IntegerType())
)

# A decoded view in the archive, with its broker arrival time.
ARCHIVED_VIEW = StructType(list(VIEW)).add("received_at", TimestampType())

# A raw broker record, as read by a consumer.
MESSAGE = (
    StructType()
    .add("msg_offset", LongType())
    .add("msg_partition", IntegerType())
    .add("topic", StringType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("msg_timestamp", TimestampType())
    .add("timestamp_type", IntegerType())
)

# A row of the campaign list, in CSV column order.
CAMPAIGN = (
    StructType()
    .add("network_id", IntegerType())
    .add("campaign_id", IntegerType())
    .add("campaign_name", StringType())
)

# One line of a campaign file snapshot.
CAMPAIGN_LINE = (
    StructType()
    .add("saved_at", TimestampType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

REPORT = (
    StructType()
    .add("campaign_id", IntegerType())
    .add("network_id", IntegerType())
    .add("minute_timestamp", StringType())
    .add("avg_duration", DoubleType())
    .add("total_count", LongType())
)

# Range of valid banner IDs; producers use other values as placeholders.
FIRST_BANNER_ID = 1
LAST_BANNER_ID = 100_000
