"""Streaming event-time window aggregations that append results once the watermark passes the window end."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewmill.functions.measures import (
    SKETCH_PRECISION,
    all_not_null,
    estimate_distinct_count,
    is_countable,
    mean_duration,
    partial_aggregates,
)
from viewmill.operators.campaign_list import campaign_networks
from viewmill.paths import SharedPath
from viewmill.settings import Settings
from viewmill.sinks.files import repartition_for_write
from viewmill.sinks.tables import AppendTable
from viewmill.sources.campaign_csv import disable_broadcast, read_campaign_csv
from viewmill.streaming.inputs import (
    EventTimeShift,
    read_valid_view_stream,
    read_clock_checked_stream,
)
from viewmill.streaming.replay import SingleBatchReplay
from viewmill.streaming.runtime import append_to_files, publish_batches

_SLIDING_WINDOW_SCHEMA = (
    "campaign_id int, window_start timestamp, total_count bigint, avg_duration double"
)
_ROLLUP_SCHEMA = "network_id int, window_start timestamp, campaign_minutes bigint, total_count bigint, peak_count bigint"
_TOP_CAMPAIGNS_SCHEMA = "window_start timestamp, campaign_rank int, campaign_id int, view_count bigint, view_share double"
_SESSION_WINDOW_SCHEMA = "campaign_id int, banner_id int, first_end timestamp, last_end timestamp, view_count bigint"
_ESTIMATES_SCHEMA = "campaign_id int, window_start timestamp, record_count bigint, estimated_views bigint"

_FIELDS_UNUSED_IN_COUNTS = ("start_timestamp", "banner_id")


def _append_windows(
    windowed_df: DataFrame, time_shift: EventTimeShift, schema: str, settings: Settings
) -> StreamingQuery:
    """Append one file per finalized window instead of one per state store partition."""
    output_df = windowed_df.withColumn(
        "window_start", time_shift.window_start()
    ).select(StructType.fromDDL(schema).names)
    return append_to_files(repartition_for_write(output_df, "window_start"), settings)


def start_sliding_report(
    spark: SparkSession,
    settings: Settings,
    length: str = "5 minutes",
    every: str = "1 minute",
) -> StreamingQuery:
    """Append each campaign's view count and mean duration over sliding windows."""
    time_shift = EventTimeShift(every)
    views_df = time_shift.watermarked(
        read_valid_view_stream(spark, settings, skip=["banner_id"]), settings
    )
    windowed_df = views_df.groupBy(
        "campaign_id", F.window("event_time", length, every)
    ).agg(*partial_aggregates())
    return _append_windows(
        windowed_df.withColumn("avg_duration", mean_duration()),
        time_shift,
        _SLIDING_WINDOW_SCHEMA,
        settings,
    )


def stream_sliding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's view count and mean duration over five-minute windows sliding every minute."""
    return spark.read.schema(_SLIDING_WINDOW_SCHEMA).parquet(
        SingleBatchReplay(spark, data_dir).run(start_sliding_report)
    )


def start_network_rollup(
    spark: SparkSession, settings: Settings, length: str = "10 minutes"
) -> StreamingQuery:
    """Count views per campaign and minute, then roll up the finalized counts by network in a chained aggregation."""
    networks_df = disable_broadcast(
        campaign_networks(read_campaign_csv(spark, settings.campaign_file))
    )
    time_shift = EventTimeShift("1 minute", length)
    views_df = time_shift.watermarked(
        read_valid_view_stream(spark, settings, skip=_FIELDS_UNUSED_IN_COUNTS), settings
    )
    minute_counts_df = views_df.groupBy(
        "campaign_id", F.window("event_time", "1 minute")
    ).count()
    rollup_df = (
        minute_counts_df.join(networks_df, "campaign_id")
        .groupBy("network_id", F.window("window", length))
        .agg(
            F.count("*").alias("campaign_minutes"),
            F.sum("count").alias("total_count"),
            F.max("count").alias("peak_count"),
        )
    )
    return _append_windows(rollup_df, time_shift, _ROLLUP_SCHEMA, settings)


def stream_network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finalized per-minute campaign counts into ten-minute network metrics in a single streaming query."""
    output_path = (
        SingleBatchReplay(spark, data_dir)
        .with_current_campaigns()
        .run(start_network_rollup)
    )
    return spark.read.schema(_ROLLUP_SCHEMA).parquet(output_path)


def start_top_campaigns(
    spark: SparkSession, settings: Settings, length: str = "5 minutes", places: int = 10
) -> StreamingQuery:
    """Append the most viewed campaigns of each window.

    All counts for a window are emitted in the same micro-batch, so ranking within that batch is sufficient.
    """
    time_shift = EventTimeShift(length)
    counts_df = (
        time_shift.watermarked(
            read_valid_view_stream(spark, settings, skip=_FIELDS_UNUSED_IN_COUNTS),
            settings,
        )
        .groupBy("campaign_id", F.window("event_time", length))
        .agg(F.count("*").alias("view_count"))
        .select(time_shift.window_start(), "campaign_id", "view_count")
    )

    def rank_campaigns(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        window_spec = Window.partitionBy("window_start")
        rank_spec = window_spec.orderBy(F.desc("view_count"), "campaign_id")
        return batch_df.select(
            "*",
            F.row_number().over(rank_spec).alias("campaign_rank"),
            (F.col("view_count") / F.sum("view_count").over(window_spec)).alias(
                "view_share"
            ),
        ).filter(F.col("campaign_rank") <= places)

    return publish_batches(
        counts_df,
        AppendTable(SharedPath(spark, settings.output_dir), _TOP_CAMPAIGNS_SCHEMA),
        settings,
        rank_campaigns,
    )


def stream_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most viewed campaigns of each five-minute window when it closes."""
    output_path = SingleBatchReplay(spark, data_dir).run(start_top_campaigns)
    return AppendTable(SharedPath(spark, output_path), _TOP_CAMPAIGNS_SCHEMA).read()


def start_banner_runs(
    spark: SparkSession, settings: Settings, gap: str = "60 seconds"
) -> StreamingQuery:
    """Append one row per banner run: a session of views whose consecutive end times are at most ``gap`` apart."""
    views_df = read_valid_view_stream(spark, settings, skip=["start_timestamp"]).filter(
        all_not_null("banner_id")
    )
    sessions_df = (
        EventTimeShift()
        .watermarked(views_df, settings)
        .groupBy("campaign_id", "banner_id", F.session_window("event_time", gap))
        .agg(
            F.min("end_timestamp").alias("first_end"),
            F.max("end_timestamp").alias("last_end"),
            F.count("*").alias("view_count"),
        )
        .drop("session_window")
    )
    # Merge sessions locally before the shuffle to avoid skew: a hot banner's views would otherwise all go to one task.
    local_merge_options = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True
    }
    return append_to_files(sessions_df, settings, options=local_merge_options)


def stream_banner_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each banner's views to identify when it was actually in rotation."""
    return spark.read.schema(_SESSION_WINDOW_SCHEMA).parquet(
        SingleBatchReplay(spark, data_dir).run(start_banner_runs)
    )


def start_approx_view_counts(
    spark: SparkSession, settings: Settings, length: str = "10 minutes"
) -> StreamingQuery:
    """Append record and approximate distinct view counts per window. State is one HLL sketch per open window."""
    records_df = read_clock_checked_stream(
        spark, settings, skip=_FIELDS_UNUSED_IN_COUNTS
    ).filter(is_countable())
    # Hash the IDs first because the HLL sketch ignores the empty string, which is a valid ID.
    sketch = F.hll_sketch_agg(F.xxhash64("view_id"), SKETCH_PRECISION)
    time_shift = EventTimeShift(length)
    windowed_df = (
        time_shift.watermarked(records_df, settings)
        .groupBy("campaign_id", F.window("event_time", length))
        .agg(
            F.count("*").alias("record_count"),
            estimate_distinct_count(sketch).alias("estimated_views"),
        )
    )
    return _append_windows(windowed_df, time_shift, _ESTIMATES_SCHEMA, settings)


def stream_approx_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct views per campaign and ten-minute window without keeping every view ID in state."""
    return spark.read.schema(_ESTIMATES_SCHEMA).parquet(
        SingleBatchReplay(spark, data_dir).run(start_approx_view_counts)
    )
