"""Running totals per campaign, updated incrementally from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmill.functions.measures import all_not_null, view_duration
from viewmill.operators.dedup import deduplicate_views
from viewmill.operators.deliveries import arrival_slot
from viewmill.paths import SharedPath
from viewmill.settings import Settings
from viewmill.sinks.tables import BatchTable
from viewmill.streaming.inputs import read_decoded_stream
from viewmill.streaming.replay import IncrementalReplay
from viewmill.streaming.runtime import publish_batches

_TOTALS_SCHEMA = "campaign_id int, total_count bigint, total_seconds bigint, last_end timestamp, updated_slot timestamp"


def totals_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the totals table at ``path``, which has one step per micro-batch."""
    return BatchTable(SharedPath(spark, path), _TOTALS_SCHEMA)


def add_to_totals(totals: DataFrame, views: DataFrame) -> DataFrame:
    """Merge new, already deduplicated views into the running totals."""
    increments = views.select(
        "campaign_id",
        F.lit(1).cast("long").alias("total_count"),
        F.coalesce(view_duration(), F.lit(0)).alias("total_seconds"),
        F.col("end_timestamp").alias("last_end"),
        arrival_slot().alias("updated_slot"),
    )
    return (
        increments.unionByName(totals)
        .groupBy("campaign_id")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("total_seconds").alias("total_seconds"),
            F.max("last_end").alias("last_end"),
            F.max("updated_slot").alias("updated_slot"),
        )
    )


def start_campaign_totals(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Update the totals after every micro-batch. There is no watermark, so late views are included."""
    records = read_decoded_stream(
        spark, settings, ["msg_timestamp"], skip=["banner_id"]
    ).filter(all_not_null("view_id"))
    views = deduplicate_views(records).filter(all_not_null("campaign_id"))
    table = totals_table(spark, settings.output_dir)
    return publish_batches(
        views,
        table,
        settings,
        lambda batch, batch_id: add_to_totals(table.read_previous(batch_id), batch),
    )


def stream_campaign_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each campaign's running totals after every micro-batch and return the final table."""
    with IncrementalReplay(spark, data_dir) as replay:
        return totals_table(spark, replay.run(start_campaign_totals)).read()
