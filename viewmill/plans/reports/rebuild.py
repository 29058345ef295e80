"""Rebuild the report from landed views once the topic's retention period has passed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.operators.dedup import keep_first
from viewmill.operators.report import build_campaign_report
from viewmill.scratch import output_folder
from viewmill.sinks.tables import write_snapshot
from viewmill.sources.tables import read_current_campaigns
from viewmill.streaming.landing import read_landed_records, start_landing
from viewmill.streaming.replay import SingleBatchReplay

_ARRIVAL_ORDER = ("received_at", "msg_partition", "msg_offset")


def rebuild_report(landed_records: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build the minute report from the first landed record of each view, excluding quarantined records."""
    records = landed_records.filter(F.col("destination") == "views").select(
        "view_id", "start_timestamp", "end_timestamp", "campaign_id", *_ARRIVAL_ORDER
    )
    return build_campaign_report(
        keep_first(records, "view_id", _ARRIVAL_ORDER), campaigns
    )


def report_from_landed_views(
    spark: SparkSession,
    data_dir: str,
    landed_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Rebuild the minute report from landed views, including the late views and open minutes the live report omits.

    ``landed_dir`` is the output of the landing stream. If omitted, the recorded messages are landed first.
    """
    landed_records = read_landed_records(
        spark, landed_dir or SingleBatchReplay(spark, data_dir).run(start_landing)
    )
    report = rebuild_report(landed_records, read_current_campaigns(spark, data_dir))
    return write_snapshot(
        report, output_folder(spark, table_dir, "rebuilt"), compression="gzip"
    )
