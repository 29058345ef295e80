"""Load the current campaign list, upsert it into a table and reconcile it with the views."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from viewmill import schemas
from viewmill.functions.measures import all_not_null
from viewmill.operators.campaign_list import get_last_entries_per_file, get_latest_file
from viewmill.paths import SharedPath
from viewmill.scratch import new_folder, output_folder
from viewmill.sinks.tables import SnapshotTable
from viewmill.sources.campaign_csv import export_campaign_files, read_campaign_csv
from viewmill.sources.tables import read_campaign_files, read_campaigns, read_views


def load_campaign_csv(
    spark: SparkSession, data_dir: str, infer_types: bool = False
) -> DataFrame:
    """Export the latest campaign file to CSV and load it as the typed lookup table used by the report."""
    latest_file = get_latest_file(read_campaign_files(spark, data_dir))
    for path in export_campaign_files(latest_file, new_folder(spark, "input")).values():
        return read_campaign_csv(spark, str(path), infer_types)
    raise FileNotFoundError(f"no campaign file has been saved in {data_dir}")


def campaign_table(folder: SharedPath) -> SnapshotTable:
    """Return the snapshot table that holds one row per campaign with its last merge outcome."""
    return SnapshotTable(
        folder, StructType(list(schemas.CAMPAIGN)).add("outcome", StringType())
    )


def deduplicate_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep the first row per non-null campaign ID, ordered by network and name with nulls last."""
    dedup_window = Window.partitionBy("campaign_id").orderBy(
        *map(F.asc_nulls_last, ("network_id", "campaign_name"))
    )
    ranked = campaigns.filter(all_not_null("campaign_id")).withColumn(
        "entry_no", F.row_number().over(dedup_window)
    )
    return ranked.filter(F.col("entry_no") == 1).drop("entry_no")


def merge_campaigns(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` by campaign ID. Both must have one row per campaign."""
    attributes = F.struct("network_id", "campaign_name")
    joined = target.select("campaign_id", attributes.alias("old")).join(
        source.select("campaign_id", attributes.alias("new")), "campaign_id", "full"
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "retained")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        "campaign_id", F.coalesce("new", "old").alias("entry"), outcome.alias("outcome")
    )
    return merged.select("campaign_id", "entry.*", "outcome")


def campaign_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert the latest campaign file into the campaign table, seeding it from the archive's list on the first run."""
    table = campaign_table(output_folder(spark, table_dir, "campaigns"))
    if not table.steps():
        table.publish(
            deduplicate_campaigns(read_campaigns(spark, data_dir)).withColumn(
                "outcome", F.lit("inserted")
            )
        )
    merged = merge_campaigns(
        table.read(),
        get_last_entries_per_file(
            get_latest_file(read_campaign_files(spark, data_dir))
        ),
    )
    table.publish(merged)
    return table.read().select(*merged.columns)


def reconcile(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join per-campaign view counts to the campaign list and assign each campaign a coverage status."""
    view_stats = (
        views.filter(all_not_null("campaign_id"))
        .groupBy("campaign_id")
        .agg(F.count("*").alias("view_count"), F.max("end_timestamp").alias("last_end"))
    )
    list_stats = (
        campaigns.filter(all_not_null("campaign_id"))
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("list_rows"),
            F.count_distinct("network_id").alias("network_count"),
        )
    )
    coverage = (
        F.when(F.col("list_rows") == 0, "unlisted")
        .when(F.col("list_rows") > 1, "repeated")
        .when(F.col("view_count") == 0, "idle")
        .otherwise("ok")
    )
    count_columns = ["view_count", "list_rows", "network_count"]
    joined = view_stats.join(list_stats, "campaign_id", "full").fillna(0, count_columns)
    return joined.select(
        "campaign_id", *count_columns, "last_end", coverage.alias("coverage")
    )


def campaign_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile views with the campaign list to find campaigns the report drops, double-counts or has no views for."""
    return reconcile(read_views(spark, data_dir), read_campaigns(spark, data_dir))
