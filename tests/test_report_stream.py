"""Tests for the streaming report, run batch by batch on synthetic messages."""

import shutil
import time

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    campaign_file,
    make_message,
    make_payload,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from viewmill import jobs
from viewmill.paths import SharedPath
from viewmill.sql import load_job_sql
from viewmill.streaming.replay import estimate_state_partitions

INPUT_BATCHES = [
    [
        make_payload("a", 0, 30, 10),
        make_payload("b", 0, 40, 10),
        make_payload("b", 0, 40, 10),
        b"not json",
    ],
    [make_payload("c", 60, 80, 10)],
    [make_payload("d", 120, 160, 20)],
    [
        make_payload("late", 0, 50, 10),
        make_payload("just in time", 0, 119, 10),
        make_payload("z", 180, 210, 20),
    ],
    [make_payload("late", 180, 220, 20)],
]
EXPECTED_REPORT = [
    (10, 1, "00-00-00", 35.0, 2),
    (10, 1, "00-01-00", 69.5, 2),
    (20, 2, "00-02-00", 40.0, 1),
]


def make_watermark_payload(end_seconds: float) -> bytes:
    """Build a view payload for an unknown campaign, which advances the watermark without producing a report row."""
    return make_payload(f"closer-{end_seconds}", end_seconds, end_seconds, 99)


def test_replay_on_object_store_matches_reference_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(SharedPath, "moves_atomically", lambda path: False)
    job = jobs.report_stream_campaign_reload
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, load_job_sql(job)))


def test_state_partitions_scale_with_recording_size():
    sizes = [0, 2**30, 2**37, 2**47]
    assert [estimate_state_partitions(size, cores=400) for size in sizes] == [
        2,
        400,
        1_024,
        1_600,
    ]


def test_clock_skewed_view_is_counted_when_resent_with_valid_timestamps(
    spark, tmp_path
):
    normal_messages = [
        make_message(
            offset,
            600 * offset + 20,
            make_payload(offset, 600 * offset, 600 * offset + 20, 10),
        )
        for offset in range(3)
    ]
    skew_cases = [
        ("next year", 10, 4e7),
        ("corrected", 10, 3_600),
        ("corrected", 11, 10),
        ("edge", 10, 15),
        ("no", 9, 15),
    ]
    skewed_messages = [
        make_message(offset, arrival, make_payload(view_id, 0, end, 10), 7)
        for offset, (view_id, arrival, end) in enumerate(skew_cases)
    ]
    files = campaign_file(0, "1,10,Spring")
    data_dir = write_tables(
        tmp_path,
        view_messages=normal_messages,
        fast_clock_messages=skewed_messages,
        campaign_files=files,
    )
    assert collect_sorted_rows(jobs.report_stream_clock_guard(spark, data_dir)) == [
        (10, 1, "2025-03-17_00-00-00", 15.0, 3)
    ]
