from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, create_df, collect_sorted_rows
from viewmill.functions import clock
from viewmill.functions.measures import mean_duration, view_duration
from viewmill.session import session_options


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_datetime_functions_ignore_session_time_zone(spark, session_zone):
    # As a local time in New York, this falls in the daylight saving time gap.
    timestamp = F.lit(datetime(2025, 3, 9, 2, 30, 59, 500, UTC))
    minute_start = clock.period_start(timestamp, clock.MINUTE)
    expected = {
        "2025-03-09_02-30-00": clock.window_label(minute_start),
        "2025-03-09_08-00-00": clock.window_label(minute_start, "Asia/Kolkata"),
        "2025-03-09T02:30:59.000500": clock.format_iso_timestamp(timestamp),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC): clock.parse_window_label(
            clock.window_label(minute_start)
        ),
        date(2025, 3, 9): clock.utc_date(timestamp),
        2: clock.utc_hour(timestamp),
    }
    with session_options(spark, {"spark.sql.session.timeZone": session_zone}):
        assert collect_sorted_rows(spark.range(1).select(*expected.values())) == [
            tuple(expected)
        ]


def test_periods_before_epoch_round_down(spark):
    timestamp = F.timestamp_micros(F.lit(-1))
    actual_df = spark.range(1).select(
        clock.period_index(timestamp, 60),
        clock.period_end(timestamp, 60),
        clock.format_iso_timestamp(timestamp),
    )
    assert collect_sorted_rows(actual_df) == [(-1, 0, "1969-12-31T23:59:59.999999")]


def test_duration_floors_both_timestamps_and_may_be_negative(spark):
    intervals = [
        (timestamp_at(0.9), timestamp_at(30.1)),
        (timestamp_at(30), timestamp_at(0)),
        (None, timestamp_at(5)),
    ]
    views_df = create_df(
        spark, intervals, "start_timestamp timestamp, end_timestamp timestamp"
    )
    assert collect_sorted_rows(views_df.select(view_duration())) == [
        (-30,),
        (30,),
        (None,),
    ]


def test_mean_duration_rounds_half_away_from_zero(spark):
    aggregates = [(-1.0, 8), (1.0, 8), (201.0, 200), (107.0, 40), (None, 0)]
    means_df = create_df(
        spark, aggregates, "total_seconds double, timed_count long"
    ).select(mean_duration())
    assert collect_sorted_rows(means_df) == [
        (-0.13,),
        (0.13,),
        (1.01,),
        (2.68,),
        (None,),
    ]


def test_session_options_are_restored_after_exception(spark):
    options = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_options(spark, options):
        raise KeyError
    assert spark.conf.getAll == original_conf
