"""Campaign list history, built from every saved version of the campaign file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import DAY, period_index, utc_date
from viewmill.functions.measures import all_not_null
from viewmill.operators.campaign_list import (
    file_sequence,
    get_last_entries_per_file,
    get_latest_file,
    parse_campaign_lines,
)
from viewmill.operators.joins import broadcast_if_small
from viewmill.scratch import output_folder
from viewmill.sinks.tables import write_snapshot
from viewmill.sources.tables import read_campaign_files, read_views


def audit_campaign_files(files: DataFrame) -> DataFrame:
    """Count rows, invalid rows, and duplicate, conflicting and removed campaigns per file version."""
    per_campaign = (
        parse_campaign_lines(files)
        .groupBy("saved_at", "campaign_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~all_not_null("network_id", "campaign_id")).alias("bad_rows"),
            (F.min("network_id") != F.max("network_id")).alias("conflicts"),
        )
        .withColumn(
            "listed_before_at",
            F.lag("saved_at").over(
                Window.partitionBy("campaign_id").orderBy("saved_at")
            ),
        )
    )
    has_campaign_id = F.col("campaign_id").isNotNull()
    per_file = (
        file_sequence(files)
        .join(per_campaign, "saved_at", "left")
        .groupBy("saved_at")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("data_rows"),
            F.zeroifnull(F.sum("bad_rows")).alias("bad_rows"),
            F.count("campaign_id").alias("campaign_count"),
            F.count_if(has_campaign_id & (F.col("rows") > 1)).alias(
                "repeated_campaigns"
            ),
            F.count_if(has_campaign_id & F.col("conflicts")).alias(
                "conflicting_campaigns"
            ),
            F.count_if(
                has_campaign_id & (F.col("listed_before_at") == F.col("previous_at"))
            ).alias("carried_over"),
        )
    )
    previous_count = F.lag("campaign_count", default=0).over(Window.orderBy("saved_at"))
    return per_file.withColumn(
        "lost_campaigns", previous_count - F.col("carried_over")
    ).drop("carried_over")


def campaign_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each campaign file for invalid rows, duplicates and missing campaigns, e.g. after a partial write."""
    return audit_campaign_files(read_campaign_files(spark, data_dir))


def validity_periods(files: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per run of consecutive files in which a campaign has the same network and name."""
    entries = get_last_entries_per_file(files).join(file_sequence(files), "saved_at")
    campaign_window = Window.partitionBy("campaign_id").orderBy("saved_at")
    # An entry extends a period only if the immediately preceding file has an identical entry for the campaign.
    expected = F.struct(
        F.col("previous_at").alias("saved_at"), "network_id", "campaign_name"
    )
    is_unchanged = (
        F.lag(F.struct("saved_at", "network_id", "campaign_name"))
        .over(campaign_window)
        .eqNullSafe(expected)
    )
    return (
        entries.withColumn("begins", (~is_unchanged).cast("int"))
        .withColumn("period", F.sum("begins").over(campaign_window))
        .groupBy("campaign_id", "period", "network_id", "campaign_name")
        .agg(
            F.min("saved_at").alias("valid_from"),
            F.max_by("next_at", "saved_at").alias("valid_to"),
        )
        .select("campaign_id", "valid_from", "valid_to", "network_id", "campaign_name")
    )


def campaign_history(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each campaign's network and name."""
    periods = validity_periods(read_campaign_files(spark, data_dir))
    return write_snapshot(periods, output_folder(spark, table_dir, "history"))


def with_effective_file(views: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``saved_at`` of the latest file saved at or before each view's end, or null if there is none.

    Each file is exploded to one row per day it was in effect, which turns the as-of join into an equi-join
    with few candidates per view. Views after the latest file's save date use that date as their join key.
    """
    last_day = files.agg(F.max(period_index("saved_at", DAY))).first()[0]
    effective_days = F.sequence(
        period_index("saved_at", DAY),
        period_index(F.coalesce("next_at", "saved_at"), DAY),
    )
    files_by_day = file_sequence(files).select(
        "saved_at", "next_at", F.explode(effective_days).alias("day")
    )
    view_end = F.col("end_timestamp")
    join_condition = (
        (F.least(period_index(view_end, DAY), F.lit(last_day)) == F.col("day"))
        & (F.col("saved_at") <= view_end)
        & (F.isnull("next_at") | (view_end < F.col("next_at")))
    )
    return views.join(broadcast_if_small(files_by_day), join_condition, "left").drop(
        "next_at", "day"
    )


def attribute_networks_as_of(views: DataFrame, files: DataFrame) -> DataFrame:
    """Count daily views by network as of view time, and how many the latest file attributes differently."""
    daily_counts = (
        with_effective_file(
            views.filter(all_not_null("campaign_id", "end_timestamp")), files
        )
        .groupBy("campaign_id", "saved_at", utc_date("end_timestamp").alias("view_day"))
        .count()
    )
    historical_networks = get_last_entries_per_file(files).select(
        "saved_at", "campaign_id", "network_id"
    )
    current_networks = get_last_entries_per_file(get_latest_file(files)).select(
        "campaign_id", F.col("network_id").alias("network_now")
    )
    is_same_network = F.col("network_id").eqNullSafe(F.col("network_now"))
    return (
        daily_counts.join(historical_networks, ["saved_at", "campaign_id"], "left")
        .join(current_networks, "campaign_id", "left")
        .groupBy("network_id", "view_day")
        .agg(
            F.sum("count").alias("view_count"),
            F.sum(F.when(is_same_network, 0).otherwise(F.col("count"))).alias(
                "moved_views"
            ),
        )
    )


def network_daily_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute views to their campaign's point-in-time network and count those the current list would reassign."""
    return attribute_networks_as_of(
        read_views(spark, data_dir), read_campaign_files(spark, data_dir)
    )


def explain_unlisted(views: DataFrame, files: DataFrame) -> DataFrame:
    """Count views whose campaign was missing from the file in effect when they ended, by campaign and cause."""
    view_stats = (
        with_effective_file(
            views.filter(all_not_null("campaign_id", "end_timestamp")), files
        )
        .groupBy("campaign_id", "saved_at")
        .agg(
            F.count("*").alias("view_count"),
            F.min("end_timestamp").alias("first_end"),
            F.max("end_timestamp").alias("last_end"),
        )
    )
    entries = get_last_entries_per_file(files).select("saved_at", "campaign_id")
    listing_ranges = entries.groupBy("campaign_id").agg(
        F.min("saved_at").alias("first_listed"), F.max("saved_at").alias("last_listed")
    )
    cause = (
        F.when(F.isnull("first_listed"), "never_listed")
        .when(F.col("last_end") < F.col("first_listed"), "not_yet_listed")
        .when(F.col("last_end") < F.col("last_listed"), "dropped_for_a_time")
        .otherwise("no_longer_listed")
    )
    return (
        view_stats.join(entries, ["saved_at", "campaign_id"], "left_anti")
        .join(listing_ranges, "campaign_id", "left")
        .groupBy("campaign_id", cause.alias("cause"))
        .agg(
            F.sum("view_count").alias("view_count"),
            F.min("first_end").alias("first_end"),
            F.max("last_end").alias("last_end"),
        )
    )


def unlisted_campaign_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that the live report dropped because the campaign file was stale, truncated or pruned."""
    return explain_unlisted(
        read_views(spark, data_dir), read_campaign_files(spark, data_dir)
    )
