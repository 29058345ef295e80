"""Drain a stopped streaming report by recovering its open windows from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.operators.report import join_campaigns
from viewmill.paths import SharedPath
from viewmill.settings import Settings
from viewmill.sinks.files import repartition_for_write
from viewmill.sinks.report_store import FOLDER_COLUMNS, read_report
from viewmill.sinks.tables import SnapshotTable
from viewmill.sources.campaign_csv import read_campaign_csv
from viewmill.streaming.replay import IncrementalReplay
from viewmill.streaming.report import start_report

# Aggregation buffer fields. The order must match the layout in the state store.
_AGGREGATION_STATE_SCHEMA = (
    "struct<total_count: bigint, timed_count: bigint, total_seconds: double>"
)


def read_open_windows(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the report's partial aggregates as of its last committed batch, using Spark's state data source."""
    operators = spark.read.format("state-metadata").load(checkpoint_dir)
    agg_operator = operators.filter(F.col("operatorName") == "stateStoreSave").first()
    if agg_operator is None:
        raise ValueError(f"{checkpoint_dir} holds no open windows of a report")
    state = (
        spark.read.format("statestore")
        .option("operatorId", agg_operator["operatorId"])
        .load(checkpoint_dir)
    )
    agg_columns = F.inline(F.array(F.col("value").cast(_AGGREGATION_STATE_SCHEMA)))
    return state.select(
        "key.campaign_id", F.col("key.window.start").alias("window_start"), agg_columns
    )


def drain_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write a stopped report's open windows to ``<output>_drained`` and return them.

    Does not read the topic or modify the checkpoint. Idempotent: later calls return the stored result.
    """
    table = SnapshotTable(
        SharedPath(spark, f"{settings.output_dir}_drained"),
        schemas.REPORT,
        FOLDER_COLUMNS,
        "gzip",
    )
    has_state = (SharedPath(spark, settings.checkpoint_dir) / "state").exists()
    if has_state and not table.steps():
        campaigns = read_campaign_csv(spark, settings.campaign_file)
        report = join_campaigns(
            read_open_windows(spark, settings.checkpoint_dir),
            campaigns,
            settings.sender_zone,
        )
        # A batch interrupted just before its commit may have written windows that are still in the state store.
        emitted = (
            read_report(spark, settings.output_dir)
            .select("minute_timestamp")
            .distinct()
        )
        table.publish(
            repartition_for_write(
                report.join(emitted, "minute_timestamp", "left_anti"), *FOLDER_COLUMNS
            )
        )
    return table.read()


def drain_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and stop the streaming report, then recover the unemitted windows from its checkpoint."""
    with IncrementalReplay(spark, data_dir) as replay:
        replay.with_current_campaigns().run(start_report)
    return drain_report(spark, replay.settings)
