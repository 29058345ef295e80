"""Tables with one row per view record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from viewmill import schemas
from viewmill.functions.clock import MINUTE, period_start, window_label
from viewmill.functions.measures import all_not_null, view_duration
from viewmill.operators.codec import decode_messages
from viewmill.operators.dedup import (
    TOPIC_ORDER,
    deduplicate_topic_records,
    deduplicate_archive,
    filter_new_views,
)
from viewmill.operators.joins import broadcast_if_small
from viewmill.paths import SharedPath
from viewmill.scratch import output_folder
from viewmill.sinks.tables import AppendTable, write_snapshot
from viewmill.sources.tables import (
    read_campaigns,
    read_messages,
    read_view_log,
    read_views,
    table_path,
)

NUM_BUCKETS = 30

_BUCKET_FILE_BYTES = 64 * 2**20


def decode_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw message bytes into typed view records without failing on malformed messages."""
    return decode_messages(
        read_messages(spark, data_dir), keep=["msg_partition", "msg_offset"]
    )


def dedup_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping the earliest received record for each view."""
    return deduplicate_archive(read_view_log(spark, data_dir))


def enrich(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join views to campaigns and derive the report columns, giving one row per view and matching campaign row."""
    return views.join(broadcast_if_small(campaigns), "campaign_id").select(
        "view_id",
        "banner_id",
        "campaign_id",
        "network_id",
        "campaign_name",
        view_duration().alias("view_duration"),
        window_label(period_start("end_timestamp", MINUTE)).alias("minute_timestamp"),
    )


def enriched_view_facts(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write the report's fact table: each view with its duration, minute, network and campaign name."""
    facts = enrich(read_views(spark, data_dir), read_campaigns(spark, data_dir))
    return write_snapshot(facts, output_folder(spark, table_dir, "facts"))


def campaign_bucket(campaign_id: Column) -> Column:
    """Return a campaign's hash bucket, which depends only on its ID."""
    return F.pmod(F.hash(campaign_id.cast("int")), NUM_BUCKETS)


def store_in_buckets(
    view_log: DataFrame, folder: SharedPath, num_tasks: int
) -> DataFrame:
    """Write the view log partitioned by campaign bucket and return the stored table.

    There is no shuffle: each task sorts its input partition and writes one file per bucket, so a hot campaign
    is spread across all tasks. Sorting lets readers skip the other campaigns in a bucket.
    """
    bucketed = view_log.coalesce(num_tasks).withColumn(
        "bucket_no", campaign_bucket(F.col("campaign_id"))
    )
    return write_snapshot(
        bucketed.sortWithinPartitions("bucket_no", "campaign_id"),
        folder,
        partition_by=["bucket_no"],
    )


def filter_to_campaign(bucketed: DataFrame, campaign_id: int | None) -> DataFrame:
    """Filter the bucketed table to one campaign, using partition pruning to read only its bucket."""
    target = F.lit(campaign_id)
    return bucketed.filter(
        (F.col("bucket_no") == campaign_bucket(target))
        & target.eqNullSafe(F.col("campaign_id"))
    )


def views_clustered_by_campaign(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Bucket the archive by campaign and return each campaign's bucket, row count and ``received_at`` range."""
    archive_bytes = SharedPath(spark, table_path(data_dir, "view_log")).size()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        archive_bytes // (NUM_BUCKETS * _BUCKET_FILE_BYTES),
    )
    bucketed = store_in_buckets(
        read_view_log(spark, data_dir),
        output_folder(spark, table_dir, "buckets"),
        num_tasks,
    )
    return bucketed.groupBy("campaign_id", "bucket_no").agg(
        F.count("*").alias("row_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def view_table(folder: SharedPath) -> AppendTable:
    """Return the append-only table with one row per view and an ``origin`` column (archive or topic)."""
    return AppendTable(
        folder, StructType(list(schemas.ARCHIVED_VIEW)).add("origin", StringType())
    )


def merge_messages(table: AppendTable, messages: DataFrame) -> None:
    """Atomically append views whose IDs are not yet in the table. Existing rows are never rewritten."""
    records = decode_messages(messages, TOPIC_ORDER).filter(all_not_null("view_id"))
    views = deduplicate_topic_records(records).withColumnRenamed(
        "msg_timestamp", "received_at"
    )
    table.publish(
        filter_new_views(views, table.read()).withColumn("origin", F.lit("topic"))
    )


def archive_merge_new_views(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge the topic's views into the view table, initializing it from the archive on the first run."""
    table = view_table(output_folder(spark, table_dir, "views"))
    if not table.steps():
        table.publish(
            read_views(spark, data_dir).withColumn("origin", F.lit("archive"))
        )
    merge_messages(table, read_messages(spark, data_dir))
    return table.read()
