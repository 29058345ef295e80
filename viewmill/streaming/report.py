"""Main streaming job: view count and mean duration per campaign and minute."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewmill.durations import window_seconds
from viewmill.functions.measures import all_not_null
from viewmill.operators.dedup import deduplicate_views
from viewmill.operators.report import build_campaign_report
from viewmill.settings import Settings
from viewmill.sinks.report_store import report_writer
from viewmill.sources.campaign_csv import disable_broadcast, read_campaign_csv
from viewmill.streaming.inputs import read_clock_checked_stream, watermarked
from viewmill.streaming.runtime import observe_row_count, start


def start_report(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Append each window to the report once the watermark has passed its end.

    Deduplication runs before the watermark is applied, so duplicates never advance event time, IDs stay
    in state for the lifetime of the checkpoint, and a view dropped as late still marks its ID as seen.
    The watermark starts at the Unix epoch, so views that end before 1970 are always late.
    """
    campaigns = disable_broadcast(read_campaign_csv(spark, settings.campaign_file))
    views = deduplicate_views(
        read_clock_checked_stream(spark, settings, skip=["banner_id"])
    ).filter(all_not_null("campaign_id"))
    report = build_campaign_report(
        watermarked(views, settings),
        campaigns,
        window_seconds(settings.window),
        settings.sender_zone,
    )
    return start(
        spark,
        report_writer(observe_row_count(report)).option("path", settings.output_dir),
        settings,
    )
