"""Tests for the persisted output and idempotency of batch jobs."""

import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    timestamp_at,
    campaign_file,
    list_parquet_files,
    create_df,
    make_archive_record,
    collect_sorted_rows,
)
from viewmill import jobs, schemas
from viewmill.paths import SharedPath
from viewmill.plans.archive.views import NUM_BUCKETS, filter_to_campaign
from viewmill.plans.reports.incremental import HourlyReport
from viewmill.plans.reports.losses import apply_corrections
from viewmill.sinks.tables import read_snapshot
from viewmill.sources.tables import read_current_campaigns, read_messages, read_view_log

MINUTES = [
    "2025-03-16_23-59-00",
    "2025-03-17_00-15-00",
    "2025-03-17_00-44-00",
    "2025-03-17_00-45-00",
]


def corrupt_data_files(folder, keep) -> None:
    """Corrupt every Parquet file whose parent directory is not listed in ``keep``."""
    for file in list_parquet_files(folder):
        if file.parent.as_posix() not in keep:
            (folder / file).write_text("deliberately not Parquet")


def anti_join_reuses_dedup_partitioning(plan: str) -> bool:
    """Return whether deduplication feeds the anti join without an exchange in between."""
    match = re.search(r"LeftAnti(.*?)functions=\[max\(", plan, re.DOTALL)
    return bool(match) and "Exchange" not in match[1]


def test_backfill_writes_gzip_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    first_run = jobs.report_backfill(spark, odd_dir, str(tmp_path))
    assert_same_rows(jobs.report_backfill(spark, odd_dir, str(tmp_path)), first_run)
    assert_same_rows(read_snapshot(spark, str(tmp_path)), first_run)
    assert all(
        file.name.endswith(".gz.parquet") for file in list_parquet_files(tmp_path)
    )


def test_hourly_rollup_requires_only_stored_report(spark, odd_dir, empty_dir, tmp_path):
    jobs.report_backfill(spark, odd_dir, str(tmp_path))
    rollup_from_backfill = jobs.report_hourly_rollup(
        spark, empty_dir, backfill_dir=str(tmp_path)
    )
    assert_same_rows(rollup_from_backfill, jobs.report_hourly_rollup(spark, odd_dir))


@pytest.mark.parametrize("windows", [[], ["0 minutes"], ["1 minute", "minute"]])
def test_window_must_be_positive_duration(spark, odd_dir, windows):
    with pytest.raises(ValueError):
        jobs.report_configured_windows(spark, odd_dir, windows)


def test_bucketing_preserves_all_rows_and_enables_partition_pruning(
    spark, data_dir, tmp_path
):
    view_log = read_view_log(spark, data_dir)
    summary = jobs.views_clustered_by_campaign(spark, data_dir, str(tmp_path))
    expected = view_log.groupBy("campaign_id").agg(
        F.count("*"), F.min("received_at"), F.max("received_at")
    )
    assert_same_rows(summary.drop("bucket_no"), expected)
    bucket_by_campaign = dict(
        collect_sorted_rows(summary.select("campaign_id", "bucket_no"))
    )
    assert set(bucket_by_campaign.values()) <= set(range(NUM_BUCKETS))
    assert (
        max(Counter(bucket_by_campaign.values()).values())
        <= len(bucket_by_campaign) / 5
    )

    stored = read_snapshot(spark, str(tmp_path))
    assert_same_rows(stored.drop("bucket_no"), view_log)
    campaign_ids = [next(iter(bucket_by_campaign)), None]
    corrupt_data_files(
        tmp_path,
        keep=[
            f"step=0/bucket_no={bucket_by_campaign[campaign_id]}"
            for campaign_id in campaign_ids
        ],
    )
    for campaign_id in campaign_ids:
        campaign_views = view_log.filter(F.col("campaign_id").eqNullSafe(campaign_id))
        assert_same_rows(
            filter_to_campaign(stored, campaign_id).drop("bucket_no"), campaign_views
        )


def test_every_message_is_either_accepted_or_rejected(spark, odd_dir, tmp_path):
    jobs.quarantine_bad_messages(spark, odd_dir, str(tmp_path))
    stored = read_snapshot(spark, str(tmp_path))
    key_columns = ["msg_partition", "msg_offset"]
    assert_same_rows(
        stored.select(*key_columns), read_messages(spark, odd_dir).select(*key_columns)
    )
    accepted = stored.filter("verdict = 'accepted'").select(
        "view_id", "start_timestamp", "end_timestamp", "campaign_id"
    )
    assert accepted.count() == accepted.dropna().count() > 0


def test_archive_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = jobs.archive_merge_new_views(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        jobs.archive_merge_new_views(spark, odd_dir, str(tmp_path)), first_run
    )


def test_campaign_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run = jobs.campaign_upsert(spark, odd_dir, str(tmp_path))
    second_run = jobs.campaign_upsert(spark, odd_dir, str(tmp_path))
    assert_same_rows(second_run.drop("outcome"), first_run.drop("outcome"))
    assert set(collect_sorted_rows(second_run.select("outcome"))) == {
        ("retained",),
        ("unchanged",),
    }


def test_load_is_applied_exactly_once_despite_partial_failure_and_retries(
    spark, tmp_path, monkeypatch
):
    def raise_io_error(*_args):
        raise OSError("lost the connection")

    report = HourlyReport(SharedPath(spark, str(tmp_path)))
    report.apply(
        1,
        create_df(spark, [make_archive_record("a", 0, 10, 10)], schemas.ARCHIVED_VIEW),
    )
    late_records = [
        make_archive_record("a", 0, 99, 20, received=9_000),
        make_archive_record("b", 0, 5, 10, received=9_000),
    ]
    second_load = create_df(spark, late_records, schemas.ARCHIVED_VIEW)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(report.hours, "replace", raise_io_error)
        report.apply(2, second_load)
    with pytest.raises(ValueError, match="in order"):
        report.apply(3, second_load)
    for _ in range(2):
        report.apply(2, second_load)
    assert collect_sorted_rows(report.read()) == [(10, timestamp_at(0), 2, 7.5, 1, 2)]


def test_load_rewrites_only_affected_day_partitions(spark, tmp_path):
    report = HourlyReport(SharedPath(spark, str(tmp_path)))
    loads = [
        [
            make_archive_record("a", 0, 10, 10),
            make_archive_record("b", 86_400, 86_404, 10),
        ],
        [make_archive_record("c", 86_400, 86_402, 10)],
        [],
    ]
    for load_no, load in enumerate(loads, start=1):
        report.apply(load_no, create_df(spark, load, schemas.ARCHIVED_VIEW))
    written_partitions = {
        file.parent.as_posix() for file in list_parquet_files(tmp_path / "hours")
    }
    assert written_partitions == {
        "step=1/part=20164",
        "step=1/part=20165",
        "step=2/part=20165",
    }
    assert collect_sorted_rows(report.read()) == [
        (10, timestamp_at(0), 1, 10.0, 1, 1),
        (10, timestamp_at(86_400), 2, 3.0, 1, 2),
    ]


def test_initial_load_writes_views_once(spark, tmp_path, writes):
    report = HourlyReport(SharedPath(spark, str(tmp_path)))
    report.apply(
        1,
        create_df(
            spark,
            [make_archive_record(str(number), 0, 10, 10) for number in range(500)],
            schemas.ARCHIVED_VIEW,
        ),
    )
    assert [write.row_count for write in writes].count(500) == 1
    assert collect_sorted_rows(report.read()) == [
        (10, timestamp_at(0), 500, 10.0, 1, 1)
    ]


def test_incremental_load_shuffles_and_writes_views_once(spark, tmp_path, writes):
    report = HourlyReport(SharedPath(spark, str(tmp_path)))
    for load_no, ids in enumerate([range(10), range(510)], start=1):
        writes.clear()
        report.apply(
            load_no,
            create_df(
                spark,
                [make_archive_record(str(number), 0, 10, 10) for number in ids],
                schemas.ARCHIVED_VIEW,
            ),
        )
    assert [write.row_count for write in writes] == [500, 1, 1]
    assert anti_join_reuses_dedup_partitioning(writes[0].plan)
    assert collect_sorted_rows(report.read()) == [
        (10, timestamp_at(0), 510, 10.0, 1, 2)
    ]


def test_seen_ids_are_retained_when_later_duplicates_have_null_fields(spark, tmp_path):
    id_only_records = [
        (view_id, None, None, None, None, None) for view_id in ("a", "", None, "b")
    ] * 2
    complete_records = [
        make_archive_record(view_id, 0, 10, 10) for view_id in ("a", "", None, "b")
    ]
    report = HourlyReport(SharedPath(spark, str(tmp_path)))
    for load_no, load in enumerate(
        [complete_records[:2], id_only_records, [], complete_records], start=1
    ):
        report.apply(load_no, create_df(spark, load, schemas.ARCHIVED_VIEW))
    assert collect_sorted_rows(report.read()) == [(10, timestamp_at(0), 2, 10.0, 1, 1)]
    assert collect_sorted_rows(report.seen.read().select("view_id")) == [
        ("",),
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize("empty_loads", [0, 1])
def test_loads_skip_null_ids_and_mark_incomplete_views_as_seen(
    spark, tmp_path, empty_loads
):
    first_load = [
        make_archive_record("a", 0, 10, 10),
        make_archive_record("", None, 10, 10),
        make_archive_record(None, 0, 10, 10),
        make_archive_record("b", 0, 10, None),
    ] * 2
    second_load = [
        make_archive_record(view_id, 0, 20, 10)
        for view_id in ("a", "", None, "b", "c", "c")
    ] + [make_archive_record("c", 0, 99, 20)]
    report = HourlyReport(SharedPath(spark, str(tmp_path)))
    for load_no, load in enumerate(
        [[]] * empty_loads + [first_load, second_load], start=1
    ):
        report.apply(load_no, create_df(spark, load, schemas.ARCHIVED_VIEW))
    assert collect_sorted_rows(report.read()) == [
        (10, timestamp_at(0), 3, 15.0, 1 + empty_loads, 2 + empty_loads)
    ]
    assert collect_sorted_rows(report.seen.read().select("view_id")) == [
        ("",),
        ("a",),
        ("b",),
        ("c",),
    ]


def test_load_boundaries_do_not_affect_report_metrics(spark, odd_dir):
    two_load_report = jobs.report_incremental_upsert(
        spark, odd_dir, cuts=[datetime(2025, 3, 9, tzinfo=UTC)]
    )
    single_load_report = jobs.report_incremental_upsert(spark, odd_dir, cuts=[])
    assert_same_rows(
        two_load_report.drop("first_load", "last_load"),
        single_load_report.drop("first_load", "last_load"),
    )


def test_late_corrections_replace_only_affected_minutes_and_are_idempotent(
    spark, odd_dir, tmp_path
):
    live_report = jobs.report_stream_live(spark, odd_dir)
    live_report.write.parquet(str(tmp_path / "live"))
    corrections = jobs.report_late_corrections(
        spark, odd_dir, str(tmp_path / "live"), str(tmp_path / "of_store")
    )
    corrected_report = read_snapshot(spark, str(tmp_path / "of_store/report"))

    corrected_metrics = {
        (campaign, minute): (mean, count)
        for campaign, minute, _, _, count, mean in collect_sorted_rows(corrections)
    }
    before = collect_sorted_rows(live_report)
    after = collect_sorted_rows(corrected_report)
    assert {
        (row[0], row[2]): row[3:]
        for row in after
        if (row[0], row[2]) in corrected_metrics
    } == corrected_metrics
    assert [row for row in after if (row[0], row[2]) not in corrected_metrics] == [
        row for row in before if (row[0], row[2]) not in corrected_metrics
    ]
    assert_same_rows(
        apply_corrections(
            corrected_report, corrections, read_current_campaigns(spark, odd_dir)
        ),
        corrected_report,
    )

    jobs.report_late_corrections(
        spark, odd_dir, table_dir=str(tmp_path / "of_recording")
    )
    assert_same_rows(
        read_snapshot(spark, str(tmp_path / "of_recording/report")), corrected_report
    )
