"""Data quality checks on archived records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.functions.clock import MINUTE, period_index, utc_date
from viewmill.functions.measures import all_not_null, has_valid_banner_id, view_duration
from viewmill.operators.campaign_list import listed_campaigns
from viewmill.operators.joins import bloom_filter_by_keys
from viewmill.scratch import materialize
from viewmill.sources.tables import read_campaigns, read_view_log


def check_rules(view_log: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count the records that fail each validation rule, per day received. A null fails any rule that tests it."""
    rules = {
        "view_id_is_uuid": F.replace("view_id", F.lit("-")).rlike(
            r"\A[0-9a-fA-F]{32}\z"
        ),
        "start_not_after_end": F.col("start_timestamp") <= F.col("end_timestamp"),
        "end_not_after_receipt": F.col("end_timestamp") <= F.col("received_at"),
        "banner_in_range": has_valid_banner_id(),
    }
    # Aggregate before the join, so the campaign lookup runs once per campaign and day rather than per record.
    campaign_counts = view_log.groupBy(
        utc_date("received_at").alias("received_day"), "campaign_id"
    ).agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(condition).alias(name) for name, condition in rules.items())
    )
    rule_counts = (
        campaign_counts.join(listed_campaigns(campaigns), "campaign_id", "left")
        .withColumn(
            "campaign_listed",
            F.when(F.col("listed"), F.col("checked_rows")).otherwise(0),
        )
        .groupBy("received_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("checked_rows", *rules, "campaign_listed")
            )
        )
        .unpivot(["received_day", "checked_rows"], None, "rule_name", "passed_rows")
    )
    failed_rows = F.col("checked_rows") - F.col("passed_rows")
    return rule_counts.select(
        "received_day", "rule_name", "checked_rows", failed_rows.alias("failed_rows")
    )


def view_log_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every archived record against the rules that senders must follow, and report results per day."""
    return check_rules(read_view_log(spark, data_dir), read_campaigns(spark, data_dir))


def _has_multiple_values(value: Column) -> Column:
    """Return an aggregate that is true if the group has multiple distinct values, counting null as a value."""
    return (F.count(value) > 0) & (
        (F.count(value) < F.count("*")) | (F.min(value) != F.max(value))
    )


def _any_has_multiple_values(*values: Column) -> Column:
    return reduce(or_, map(_has_multiple_values, values))


def audit_duplicates(view_log: DataFrame) -> DataFrame:
    """Summarize each duplicated view id. Only ids with conflicting records are shuffled a second time."""
    id_stats = (
        view_log.filter(all_not_null("view_id"))
        .groupBy("view_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            _any_has_multiple_values(*map(F.col, schemas.VIEW.names[1:])).alias(
                "differs"
            ),
        )
    )
    duplicates = materialize(id_stats.filter(F.col("copy_count") > 1))
    affects_report = _any_has_multiple_values(
        F.col("campaign_id"), view_duration(), period_index("end_timestamp", MINUTE)
    )
    variants = (
        bloom_filter_by_keys(
            view_log.select(*schemas.VIEW.names),
            duplicates.filter("differs"),
            "view_id",
        )
        .distinct()
        .groupBy("view_id")
        .agg(
            F.count("*").alias("variant_count"), affects_report.alias("affects_report")
        )
    )
    audited = duplicates.join(variants, "view_id", "left").fillna(
        {"variant_count": 1, "affects_report": False}
    )
    return audited.select(
        "view_id",
        "copy_count",
        "variant_count",
        "first_received",
        "last_received",
        "affects_report",
    )


def duplicate_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated view ids and flag those where the choice of record to keep affects the report."""
    return audit_duplicates(read_view_log(spark, data_dir))
