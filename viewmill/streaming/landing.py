"""Ingestion streams that persist individual records so reports can be rebuilt after topic retention expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmill import schemas
from viewmill.functions.clock import utc_date
from viewmill.functions.measures import all_not_null, is_countable
from viewmill.operators.dedup import deduplicate_within_batches
from viewmill.settings import Settings
from viewmill.sources.topic import open_topic
from viewmill.streaming.inputs import (
    EventTimeShift,
    read_decoded_stream,
    read_clock_checked_stream,
)
from viewmill.streaming.replay import IncrementalReplay
from viewmill.streaming.runtime import append_to_files

_LANDING_SCHEMA = """
    msg_partition int, msg_offset bigint, view_id string, start_timestamp timestamp, end_timestamp timestamp,
    banner_id int, campaign_id int, received_at timestamp, msg_value binary,
    destination string, arrival_date date
"""


def start_recording(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Append every raw broker record to a recording that replays and checks can read."""
    return append_to_files(open_topic(spark, settings).read_stream(), settings)


def start_landing(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Route each record to ``destination=views`` or ``destination=quarantine``, partitioned by arrival date.

    Records missing a view_id, end_timestamp or campaign_id are quarantined with their raw payload. Both
    destinations share one commit, so a failure cannot leave a record in both or in neither.
    """
    records = read_decoded_stream(
        spark, settings, ["msg_partition", "msg_offset", "msg_timestamp", "msg_value"]
    )
    is_valid = is_countable()
    landed = records.select(
        "msg_partition",
        "msg_offset",
        *schemas.VIEW.names,
        F.col("msg_timestamp").alias("received_at"),
        F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
        F.when(is_valid, "views").otherwise("quarantine").alias("destination"),
        utc_date("msg_timestamp").alias("arrival_date"),
    )
    return append_to_files(
        landed, settings, partition_by=["destination", "arrival_date"]
    )


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read committed records from both destinations. Filtering on destination prunes the other partition."""
    return spark.read.schema(_LANDING_SCHEMA).parquet(path)


def stream_land_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every topic record exactly once into views or quarantine, restarting the query halfway through."""
    with IncrementalReplay(spark, data_dir) as replay:
        if slots := replay.slots():
            replay.run(start_landing, before=slots[len(slots) // 2])
        landed = read_landed_records(spark, replay.run(start_landing))
    return landed.select(
        "msg_partition", "msg_offset", "destination", *schemas.ARCHIVED_VIEW.names
    )


def start_bounded_dedup(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Append deduplicated views, keeping state only for views that ended after the watermark.

    Older records are dropped as late, so their state can be evicted safely. Records with the same
    view_id but different end timestamps count as distinct views.
    """
    dedup_keys = ["view_id", "end_timestamp"]
    views = deduplicate_within_batches(
        read_clock_checked_stream(spark, settings).filter(all_not_null(*dedup_keys)),
        dedup_keys,
    )
    deduplicated = (
        EventTimeShift()
        .watermarked(views, settings)
        .dropDuplicates(["view_id", "event_time"])
    )
    return append_to_files(deduplicated.drop("event_time"), settings)


def stream_dedup_bounded_memory(
    spark: SparkSession, data_dir: str, watermark_delay: str = "10 minutes"
) -> DataFrame:
    """Deduplicate the view stream, using a watermark to bound the state size."""
    with IncrementalReplay(spark, data_dir, watermark_delay=watermark_delay) as replay:
        return spark.read.schema(schemas.VIEW).parquet(replay.run(start_bounded_dedup))
