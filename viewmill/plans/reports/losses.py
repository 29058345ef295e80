"""Count the records that the live report omits, and correct it for late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import parse_window_label, window_label
from viewmill.functions.measures import (
    PARTIAL_AGGREGATE_COLUMNS,
    merge_partial_aggregates,
    mean_duration,
)
from viewmill.operators.campaign_list import listed_campaigns
from viewmill.operators.deliveries import (
    aggregate_delivered_minutes,
    count_records_per_slot,
)
from viewmill.operators.report import join_campaigns
from viewmill.scratch import output_folder
from viewmill.sinks.report_store import read_report
from viewmill.sinks.tables import write_snapshot
from viewmill.sources.tables import read_current_campaigns, read_messages


def count_record_outcomes(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count records by delivery slot and outcome. Each record gets the first outcome that applies."""
    outcome = (
        F.when(F.isnull("campaign_id"), "no_campaign")
        .when(F.isnull("window_start"), "no_end")
        .when(F.col("is_late"), "late")
        .when(~F.col("is_written"), "pending")
        .when(F.isnull("listed"), "unknown_campaign")
        .otherwise("reported")
    )
    # Count every record as a duplicate first, then move those retained by deduplication to their actual outcome.
    received_counts = count_records_per_slot(messages).withColumn(
        "fate", F.lit("duplicate")
    )
    adjustments = F.array(
        F.struct(outcome.alias("fate"), "record_count"),
        F.struct(
            F.lit("duplicate").alias("fate"),
            (-F.col("record_count")).alias("record_count"),
        ),
    )
    deduplicated_counts = aggregate_delivered_minutes(messages).join(
        listed_campaigns(campaigns), "campaign_id", "left"
    )
    return (
        deduplicated_counts.select("slot_start", F.inline(adjustments))
        .unionByName(received_counts)
        .groupBy("slot_start", "fate")
        .agg(F.sum("record_count").alias("record_count"))
        .filter(F.col("record_count") > 0)
    )


def message_fate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all messages of a live run by outcome: reported, pending, or the reason they were dropped."""
    return count_record_outcomes(
        read_messages(spark, data_dir), read_current_campaigns(spark, data_dir)
    )


def find_corrections(minute_aggregates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the live and full metrics for minutes with late records, for listed campaigns only.

    ``minute_aggregates`` is the output of ``aggregate_delivered_minutes``.
    """
    on_time_sums = [
        F.sum(F.when(~F.col("is_late"), F.col(name))).alias(f"live_{name}")
        for name in PARTIAL_AGGREGATE_COLUMNS
    ]
    return (
        minute_aggregates.groupBy("campaign_id", "window_start")
        .agg(
            *merge_partial_aggregates(),
            *on_time_sums,
            F.bool_or("is_late").alias("has_late"),
        )
        .filter("has_late")
        .join(campaigns, "campaign_id", "left_semi")
        .select(
            "campaign_id",
            window_label("window_start").alias("minute_timestamp"),
            F.zeroifnull("live_total_count").alias("live_count"),
            mean_duration("live_total_seconds", "live_timed_count").alias("live_avg"),
            F.col("total_count").alias("full_count"),
            mean_duration().alias("full_avg"),
        )
    )


def compare_with_stored_report(
    minute_aggregates: DataFrame, report: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Like ``find_corrections``, but for minutes that a stored report omits, undercounts or averages differently.

    This does not depend on the live run's batch boundaries. All minutes up to the latest stored one are treated as
    closed. A minute with more stored views than recorded ones is skipped, since the recording must be incomplete.
    """
    live_metrics = report.groupBy("campaign_id", "minute_timestamp").agg(
        F.max("total_count").alias("live_count"),
        F.max("avg_duration").alias("live_avg"),
    )
    full_metrics = (
        minute_aggregates.filter(
            F.col("window_start")
            <= report.agg(F.max(parse_window_label("minute_timestamp"))).scalar()
        )
        .groupBy("campaign_id", window_label("window_start").alias("minute_timestamp"))
        .agg(*merge_partial_aggregates())
        .join(campaigns, "campaign_id", "left_semi")
    )
    mean_differs = (
        F.col("total_count") == F.col("live_count")
    ) & ~mean_duration().eqNullSafe(F.col("live_avg"))
    return (
        full_metrics.join(live_metrics, ["campaign_id", "minute_timestamp"], "left")
        .filter(
            F.isnull("live_count")
            | (F.col("total_count") > F.col("live_count"))
            | mean_differs
        )
        .select(
            "campaign_id",
            "minute_timestamp",
            F.zeroifnull("live_count").alias("live_count"),
            "live_avg",
            F.col("total_count").alias("full_count"),
            mean_duration().alias("full_avg"),
        )
    )


def apply_corrections(
    report: DataFrame, corrections: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the report with the corrected minutes upserted. This operation is idempotent."""
    corrected = corrections.join(campaigns, "campaign_id").withColumnsRenamed(
        {"full_avg": "avg_duration", "full_count": "total_count"}
    )
    unchanged = report.join(
        corrections, ["campaign_id", "minute_timestamp"], "left_anti"
    )
    return corrected.select(*report.columns).unionByName(unchanged)


def report_late_corrections(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Write a copy of the live report that includes the views dropped as late, and return the corrected minutes.

    ``report_dir`` is the location of the live report. If omitted, the live rows are derived from the recorded
    messages, assuming delivery in ten-minute slots.
    """
    output_dir = output_folder(spark, table_dir, "repair")
    campaigns = read_current_campaigns(spark, data_dir)
    minute_aggregates = aggregate_delivered_minutes(read_messages(spark, data_dir))
    if report_dir:
        live_report = read_report(spark, report_dir)
        corrections = compare_with_stored_report(
            minute_aggregates, live_report, campaigns
        )
    else:
        reported = minute_aggregates.filter(F.col("is_written") & ~F.col("is_late"))
        live_report = join_campaigns(
            reported.groupBy("campaign_id", "window_start").agg(
                *merge_partial_aggregates()
            ),
            campaigns,
        )
        corrections = find_corrections(minute_aggregates, campaigns)
    corrections = write_snapshot(corrections, output_dir / "corrections")
    write_snapshot(
        apply_corrections(live_report, corrections, campaigns),
        output_dir / "report",
        compression="gzip",
    )
    return corrections
