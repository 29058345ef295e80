"""Test jobs on a small synthetic dataset against manually calculated results."""

import math
from datetime import date

import pytest

from tests.support import (
    timestamp_at,
    campaign_file,
    make_message,
    make_payload,
    make_archive_record,
    collect_sorted_rows,
    write_tables,
)
from viewmill import jobs

HOUR, DAY = 3_600, 86_400
MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)
UUID = "01234567-89ab-cdef-0123-456789ABCDEF"

# Campaign 10 has four views on Monday (10s and 30s on banner 1, 4s and 6s on banner 2) and one 0s view on
# Tuesday. Campaign 20 has one 5s view, and the unlisted campaign 99 has one view with a duration of -2s.
VIEW_LOG = [
    make_archive_record(UUID, 0, 10, 10),
    make_archive_record(UUID, 0, 10, 10, received=50),
    make_archive_record("b", 50, 80, 10, received=91),
    make_archive_record("b", 50, 80, 20, received=95),
    make_archive_record("c", 90, 94, 10, 2, received=96),
    make_archive_record("c", 90, 94, 10, 0, received=97),
    make_archive_record("d", HOUR, HOUR + 6, 10, 2),
    make_archive_record("e", 0, 5, 20),
    make_archive_record("f", DAY, DAY, 10, None, received=DAY + 100),
    make_archive_record("g", DAY + 9, DAY + 7, 99, received=DAY + 4),
]
CAMPAIGNS = [(1, 10, "Spring"), (1, 20, "Summer"), (2, 20, "Summer"), (3, 30, "Idle")]

# Campaign 10 moves to network 2 after one minute, while campaign 20 is temporarily missing.
CAMPAIGN_FILES = [
    *campaign_file(0, "1,10,Spring", "1,20,Summer"),
    *campaign_file(60, "1,10,Spring", "2,10,Spring", "x,,Bad"),
    *campaign_file(120, "2,10,Spring", "1,20,Summer"),
]

# Four micro-batches, with watermarks of none, 90, 640 and 640.
ARRIVALS = [
    (10, 0, make_payload("a", 0, 10, 10)),
    (11, 1, make_payload("a", 0, 10, 10)),
    (12, 0, None),
    (100, 0, make_payload("b", 90, 100, 99)),
    (650, 0, make_payload("c", 630, 650, 20)),
    (1_200, 0, make_payload("d", 0, 30, 10)),
    (1_800, 0, make_payload("e", 0, None, 10)),
]
SIZE = len(ARRIVALS[0][2])
SIZE_WITHOUT_END = len(ARRIVALS[-1][2])


def make_window_label(time: str, day: int = 17) -> str:
    return f"2025-03-{day}_{time}"


def make_retention_rows(
    campaign_id: int, view_count: int, *retained_counts: int
) -> list[tuple]:
    thresholds = [1, 2, 5, 10, 30, 60, 300, 1_800]
    return [
        (campaign_id, seconds, view_count, n, n / view_count)
        for seconds, n in zip(thresholds, retained_counts, strict=True)
    ]


EXPECTED = {
    "report_in_sender_zone": [
        (10, 2, make_window_label("23-30-00", 16), 20.0, 2),
        (20, 1, make_window_label("23-30-00", 16), 20.0, 1),
    ],
    "report_from_landed_views": [
        (10, 2, make_window_label("00-00-00"), 20.0, 2),
        (20, 1, make_window_label("00-10-00"), 20.0, 1),
    ],
    # Seven-minute windows aligned to the Unix epoch start at 23:54 on Sunday and at 23:56 on Monday.
    "report_configured_windows": [
        (90, 10, 1, make_window_label("00-00-00"), 20.0, 2),
        (90, 10, 1, make_window_label("00-01-30"), 4.0, 1),
        (90, 10, 1, make_window_label("01-00-00"), 6.0, 1),
        (90, 10, 1, make_window_label("00-00-00", 18), 0.0, 1),
        *(
            (90, 20, network_id, make_window_label("00-00-00"), 5.0, 1)
            for network_id in (1, 2)
        ),
        (420, 10, 1, make_window_label("23-54-00", 16), 10.0, 1),
        (420, 10, 1, make_window_label("00-01-00"), 17.0, 2),
        (420, 10, 1, make_window_label("00-57-00"), 6.0, 1),
        (420, 10, 1, make_window_label("23-56-00"), 0.0, 1),
        *(
            (420, 20, network_id, make_window_label("23-54-00", 16), 5.0, 1)
            for network_id in (1, 2)
        ),
        (DAY, 10, 1, make_window_label("00-00-00"), 12.5, 4),
        (DAY, 10, 1, make_window_label("00-00-00", 18), 0.0, 1),
        *(
            (DAY, 20, network_id, make_window_label("00-00-00"), 5.0, 1)
            for network_id in (1, 2)
        ),
    ],
    "report_hourly_rollup": [
        (10, 1, timestamp_at(0), 2, 3, 2, pytest.approx(44 / 3)),
        (10, 1, timestamp_at(HOUR), 1, 1, 1, 6.0),
        (10, 1, timestamp_at(DAY), 1, 1, 1, 0.0),
        (20, 1, timestamp_at(0), 1, 1, 1, 5.0),
        (20, 2, timestamp_at(0), 1, 1, 1, 5.0),
    ],
    "message_fate_ledger": [
        *(
            (timestamp_at(0), outcome, 1)
            for outcome in ("duplicate", "no_campaign", "reported", "unknown_campaign")
        ),
        (timestamp_at(600), "pending", 1),
        (timestamp_at(1_200), "late", 1),
        (timestamp_at(1_800), "no_end", 1),
    ],
    "topic_partition_load": [
        (0, timestamp_at(0), 2, SIZE, SIZE, pytest.approx(4 / 3)),
        *((0, timestamp_at(minute), 1, SIZE, SIZE, 2.0) for minute in (60, 600, 1_200)),
        (0, timestamp_at(1_800), 1, SIZE_WITHOUT_END, SIZE_WITHOUT_END, 2.0),
        (1, timestamp_at(0), 1, SIZE, SIZE, pytest.approx(2 / 3)),
    ],
    # View d's window ends at 60 and the max event time seen is 650, so a delay of up to 590 seconds drops it.
    "watermark_delay_tradeoff": [
        *((delay, 4, 1, 1) for delay in (0, 10, 30, 60, 300)),
        *((delay, 4, 0, 0) for delay in (900, 1_800)),
    ],
    "view_log_rule_check": [
        (MONDAY, "banner_in_range", 8, 1),
        (MONDAY, "campaign_listed", 8, 0),
        (MONDAY, "end_not_after_receipt", 8, 0),
        (MONDAY, "start_not_after_end", 8, 0),
        (MONDAY, "view_id_is_uuid", 8, 6),
        (TUESDAY, "banner_in_range", 2, 1),
        (TUESDAY, "campaign_listed", 2, 1),
        (TUESDAY, "end_not_after_receipt", 2, 1),
        (TUESDAY, "start_not_after_end", 2, 1),
        (TUESDAY, "view_id_is_uuid", 2, 2),
    ],
    "duplicate_view_audit": [
        (UUID, 2, 1, timestamp_at(10), timestamp_at(50), False),
        ("b", 2, 2, timestamp_at(91), timestamp_at(95), True),
        ("c", 2, 2, timestamp_at(96), timestamp_at(97), False),
    ],
    "campaign_coverage": [
        (10, 5, 1, 1, timestamp_at(DAY), "ok"),
        (20, 1, 2, 2, timestamp_at(5), "repeated"),
        (30, 0, 1, 1, None, "idle"),
        (99, 1, 0, 0, timestamp_at(DAY + 7), "unlisted"),
    ],
    "campaign_file_check": [
        (timestamp_at(0), 2, 0, 2, 0, 0, 0),
        (timestamp_at(60), 3, 1, 1, 1, 1, 1),
        (timestamp_at(120), 2, 0, 2, 0, 0, 0),
    ],
    "campaign_history": [
        (10, timestamp_at(0), timestamp_at(60), 1, "Spring"),
        (10, timestamp_at(60), None, 2, "Spring"),
        (20, timestamp_at(0), timestamp_at(60), 1, "Summer"),
        (20, timestamp_at(120), None, 1, "Summer"),
    ],
    "network_daily_as_of": [
        (1, MONDAY, 2, 1),
        (2, MONDAY, 3, 0),
        (2, TUESDAY, 1, 0),
        (None, TUESDAY, 1, 0),
    ],
    # The arrival lags for campaign 10 are 0, 0, 2, 11 and 100 seconds.
    "arrival_lag_percentiles": [
        (10, 5, 2, 100, 100, 100, 2),
        (20, 1, 0, 0, 0, 0, 0),
        (99, 1, -3, -3, -3, -3, 0),
    ],
    "view_totals_by_level": [
        ("campaign", 1, 10, None, 5, 2, 10.0),
        ("campaign", 1, 20, None, 1, 1, 5.0),
        ("day", 1, 10, MONDAY, 4, 2, 12.5),
        ("day", 1, 10, TUESDAY, 1, 0, 0.0),
        ("day", 1, 20, MONDAY, 1, 1, 5.0),
        ("network", 1, None, None, 6, 2, 9.17),
        ("overall", None, None, None, 6, 2, 9.17),
    ],
    "top_banners_per_campaign": [
        (10, 1, 1, 2, 0.5, 20.0),
        (10, 2, 2, 2, 0.5, 5.0),
        (20, 1, 1, 1, 1.0, 5.0),
        (99, 1, 1, 1, 1.0, -2.0),
    ],
    "campaign_daily_standing": [
        (10, MONDAY, 1, 4, 0.8, 1, 0, 4),
        (10, TUESDAY, 1, 1, 1.0, 1, 4, 5),
        (20, MONDAY, 1, 1, 0.2, 2, 0, 1),
    ],
    "duration_retention_curve": [
        *make_retention_rows(10, 5, 4, 4, 3, 2, 1, 0, 0, 0),
        *make_retention_rows(20, 1, 1, 1, 1, 0, 0, 0, 0, 0),
    ],
    "watch_seconds_per_minute": [
        (1, timestamp_at(0), 3, 25),
        (1, timestamp_at(60), 2, 24),
        (1, timestamp_at(HOUR), 1, 6),
    ],
    "campaign_hourly_trend": [
        (10, timestamp_at(0), 3, 3, 14.67),
        *(
            (10, timestamp_at(hour * HOUR), int(hour == 1), 4, 12.5)
            for hour in range(1, 24)
        ),
        (10, timestamp_at(DAY), 1, 2, 3.0),
        *((10, timestamp_at(DAY + hour * HOUR), 0, 1, 0.0) for hour in range(1, 24)),
        *(
            (20, timestamp_at(hour * HOUR), int(hour == 0), 1, 5.0)
            for hour in range(24)
        ),
        *(
            (99, timestamp_at(DAY + hour * HOUR), int(hour == 0), 1, -2.0)
            for hour in range(24)
        ),
    ],
    # Midnight UTC is 20:00 on the previous day in New York.
    "network_daypart_profile": [
        (1, 1, 20, 1, 1 / 6, 0.0),
        (1, 7, 20, 4, 4 / 6, 7.5),
        (1, 7, 21, 1, 1 / 6, 6.0),
    ],
    # The sample variances are 200 and 2.
    "banner_duration_lift": [
        (10, 1, 2, 2, 20.0, 5.0, 4.0, pytest.approx(math.sqrt(101))),
        (10, 2, 2, 2, 5.0, 20.0, 0.25, pytest.approx(math.sqrt(101))),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    messages = [
        make_message(offset, time, value, partition)
        for offset, (time, partition, value) in enumerate(ARRIVALS)
    ]
    tables = {
        "view_log": VIEW_LOG,
        "campaigns": CAMPAIGNS,
        "campaign_files": CAMPAIGN_FILES,
    }
    return write_tables(
        tmp_path_factory.mktemp("small"), view_messages=messages, **tables
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, small_dir, name):
    assert collect_sorted_rows(getattr(jobs, name)(spark, small_dir)) == EXPECTED[name]


def test_flags_hourly_anomalies_only_beyond_four_standard_deviations(spark, tmp_path):
    # With a median of 24, the squared deviation must exceed 16 * 25, so a deviation of 20 is not flagged.
    daily_counts = {10: [24, 45, 4], 20: [44, 24, 0]}
    records = [
        make_archive_record(f"{campaign_id}-{day}-{i}", 0, day * DAY, campaign_id)
        for campaign_id, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for i in range(count)
    ]
    anomalies_df = jobs.campaign_traffic_anomalies(
        spark, write_tables(tmp_path, view_log=records)
    )
    assert collect_sorted_rows(anomalies_df) == [
        (10, timestamp_at(DAY), 45, 24.0, "spike"),
        (20, timestamp_at(2 * DAY), 0, 24.0, "drop"),
    ]
