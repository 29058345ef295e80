"""Input view streams shared by the streaming jobs."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.durations import parse_duration, to_spark_interval
from viewmill.functions.measures import all_not_null
from viewmill.operators.codec import decode_messages
from viewmill.operators.dedup import deduplicate_views
from viewmill.settings import Settings
from viewmill.sources.topic import open_topic
from viewmill.streaming.progress import SHIFTED_OBSERVATION

# No decoded timestamp is more than this many seconds before the Unix epoch.
_MIN_EVENT_TIME_SHIFT_SECONDS = 10**12


def read_decoded_stream(
    spark: SparkSession,
    settings: Settings,
    message_columns: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> DataFrame:
    """Decode every topic record as a view, retaining ``message_columns`` and omitting the fields in ``skip``."""
    return decode_messages(
        open_topic(spark, settings).read_stream(),
        message_columns,
        settings.sender_zone,
        skip,
    )


def read_clock_checked_stream(
    spark: SparkSession, settings: Settings, skip: Sequence[str] = ()
) -> DataFrame:
    """Read the decoded stream, filtering out clock-skewed records if ``max_clock_lead`` is set.

    A single far-future timestamp would advance the watermark and make all other views late. A record
    is dropped if its end_timestamp exceeds its broker timestamp by more than ``max_clock_lead``.
    """
    if settings.max_clock_lead is None:
        return read_decoded_stream(spark, settings, skip=skip)
    max_lead_micros = parse_duration(settings.max_clock_lead) // timedelta(
        microseconds=1
    )
    within_tolerance = (
        F.unix_micros("end_timestamp")
        <= F.unix_micros("msg_timestamp") + max_lead_micros
    )
    records = read_decoded_stream(spark, settings, ["msg_timestamp"], skip)
    return records.filter(F.isnull("end_timestamp") | within_tolerance).drop(
        "msg_timestamp"
    )


def watermarked(views: DataFrame, settings: Settings) -> DataFrame:
    """Apply a watermark on end_timestamp with the configured delay."""
    return views.withWatermark(
        "end_timestamp", to_spark_interval(settings.watermark_delay)
    )


class EventTimeShift:
    """Shifts event time forward from end_timestamp by a whole number of windows.

    Spark's watermark starts at the Unix epoch, so earlier views would be late. Shifted times are always after it.
    """

    def __init__(self, *window_lengths: str):
        period_ms = math.lcm(
            1_000,
            *(
                parse_duration(length) // timedelta(milliseconds=1)
                for length in window_lengths
            ),
        )
        self._seconds = (
            (1_000 * _MIN_EVENT_TIME_SHIFT_SECONDS // period_ms + 1)
            * period_ms
            // 1_000
        )

    def watermarked(self, views: DataFrame, settings: Settings) -> DataFrame:
        """Add the shifted event_time column and apply a watermark on it."""
        shifted = F.timestamp_micros(
            F.unix_micros("end_timestamp") + self._seconds * 1_000_000
        )
        views = views.withColumn("event_time", shifted).observe(
            SHIFTED_OBSERVATION, F.lit(self._seconds).alias("seconds")
        )
        return views.withWatermark(
            "event_time", to_spark_interval(settings.watermark_delay)
        )

    def window_start(self) -> Column:
        """Return the start of the event-time window with the shift removed."""
        return F.timestamp_micros(
            F.unix_micros("window.start") - self._seconds * 1_000_000
        ).alias("window_start")


def read_valid_view_stream(
    spark: SparkSession, settings: Settings, skip: Sequence[str] = ()
) -> DataFrame:
    """Read deduplicated views with a non-null view_id, campaign_id and end_timestamp."""
    views = deduplicate_views(
        read_clock_checked_stream(spark, settings, skip).filter(all_not_null("view_id"))
    )
    return views.filter(all_not_null("campaign_id", "end_timestamp"))
