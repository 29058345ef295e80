"""Test diagnostic jobs on small datasets with known expected results."""

from collections import Counter
from datetime import date
from random import Random

import pytest

from tests.support import (
    timestamp_at,
    campaign_file,
    create_df,
    make_message,
    make_archive_record,
    collect_sorted_rows,
)
from viewmill import schemas
from viewmill.functions.clock import DAY
from viewmill.plans.audience.drift import compare_periods, compute_wearout_curve
from viewmill.plans.campaigns.history import explain_unlisted
from viewmill.plans.topic.backlog import backlog_by_capacity
from viewmill.plans.topic.horizons import weigh_horizons
from viewmill.plans.topic.lateness import compute_completeness_curve


def create_views_df(spark, *rows):
    return create_df(spark, rows, schemas.ARCHIVED_VIEW)


def make_view_with_duration(
    seconds: int, day: int, campaign_id: int, banner_id: int = 1
) -> tuple:
    return make_archive_record(
        "a", day * DAY, day * DAY + seconds, campaign_id, banner_id
    )


def test_backlog_matches_per_second_queue_simulation(spark):
    rng = Random(0)
    arrivals = Counter(
        {rng.randrange(8_000): rng.choice([1, 5, 900]) for _ in range(60)}
    )
    messages_df = create_df(
        spark,
        [make_message(0, second, None) for second in arrivals.elements()],
        schemas.MESSAGE,
    )
    actual = collect_sorted_rows(
        backlog_by_capacity(messages_df, [50, 100, 300, 100_000])
    )
    assert [row[0] for row in actual] == [50, 100, 300, 100_000]
    for _, rate, *metrics in actual:
        backlog, peak, peak_at = 0, 0, None
        for second in range(8_000):
            backlog = max(0, backlog + arrivals[second] - rate)
            if backlog > peak:
                peak, peak_at = backlog, timestamp_at(second)
        assert metrics == [peak, peak_at, -(-peak // rate)]


def test_peak_deduplication_state_size_matches_brute_force_count(spark):
    rng = Random(1)
    arrival_times = [rng.randrange(-800, 800) / 4 for _ in range(300)]
    view_log_df = create_views_df(
        spark,
        *(
            make_archive_record(f"view-{n}", 0, 1, 10, received=second)
            for n, second in enumerate(arrival_times)
        ),
    )
    horizons = [1, 7, 36, 1_000]
    expected = [
        (
            horizon,
            max(
                sum(now - horizon < second <= now for second in arrival_times)
                for now in arrival_times
            ),
        )
        for horizon in horizons
    ]
    assert (
        collect_sorted_rows(
            weigh_horizons(view_log_df, horizons).select("horizon_seconds", "peak_ids")
        )
        == expected
    )


def test_minute_window_is_complete_after_last_view_arrives(spark):
    views_df = create_views_df(
        spark,
        make_archive_record("a", 0, 5, 10),
        make_archive_record("b", 0, 5, 10, received=70),
        make_archive_record("c", 0, 5, 20),
    )
    day = date(2025, 3, 17)
    assert collect_sorted_rows(compute_completeness_curve(views_df, [10, 11])) == [
        (day, 10, 3, 2, 2, 1),
        (day, 11, 3, 3, 2, 2),
    ]


def test_drift_requires_distribution_shift_and_sufficient_sample_size(spark):
    stable_rows = [
        make_view_with_duration(seconds, day, 10)
        for day in (-1, 0)
        for seconds in range(1, 101)
    ]
    shifted_rows = [
        make_view_with_duration(seconds + 50 * (day + 1), day, 20)
        for day in (-1, 0)
        for seconds in range(1, 101)
    ]
    low_volume_rows = [
        make_view_with_duration(90, -1, 30),
        make_view_with_duration(5, 0, 30),
    ]
    drift_df = compare_periods(
        create_views_df(
            spark,
            *stable_rows,
            *shifted_rows,
            *low_volume_rows,
            make_view_with_duration(5, 0, 40),
        ),
        date(2025, 3, 17),
    )
    assert collect_sorted_rows(drift_df) == [
        (10, 100, 100, 0.0, 1, False),
        (20, 100, 100, 0.5, 50, True),
        (30, 1, 1, -1.0, 5, False),
    ]


def test_wearout_curve_controls_for_banner_mix(spark):
    first_day_rows = [
        make_view_with_duration(100, 0, 10, banner_id=1),
        make_view_with_duration(10, 3, 10, banner_id=2),
    ]
    later_rows = [
        make_view_with_duration(10, 4, 10, banner_id=2),
        make_view_with_duration(50, 2, 10, banner_id=1),
    ]
    wearout_df = compute_wearout_curve(
        create_views_df(spark, *first_day_rows, *later_rows)
    ).select("age_days", "avg_duration", "relative_duration")
    assert collect_sorted_rows(wearout_df) == [
        (0, 55.0, 1.0),
        (1, 10.0, 1.0),
        (2, 50.0, 0.5),
    ]


def test_classifies_unlisted_views_by_cause(spark):
    versions = [
        campaign_file(100, "1,10,"),
        campaign_file(200),
        campaign_file(300, "1,10,"),
        campaign_file(400),
    ]
    campaign_lines_df = create_df(
        spark, [line for version in versions for line in version], schemas.CAMPAIGN_LINE
    )
    views_df = create_views_df(
        spark,
        *(make_archive_record("a", 0, end, 10) for end in (99, 100, 200, 300, 400)),
        make_archive_record("b", 0, 100, 20),
    )
    assert collect_sorted_rows(
        explain_unlisted(views_df, campaign_lines_df).select(
            "campaign_id", "first_end", "cause", "view_count"
        )
    ) == [
        (10, timestamp_at(99), "not_yet_listed", 1),
        (10, timestamp_at(200), "dropped_for_a_time", 1),
        (10, timestamp_at(400), "no_longer_listed", 1),
        (20, timestamp_at(100), "never_listed", 1),
    ]


@pytest.mark.parametrize("weigh", [backlog_by_capacity, weigh_horizons])
@pytest.mark.parametrize("candidates", [[], [10, 0]])
def test_candidates_must_be_positive(spark, weigh, candidates):
    with pytest.raises(ValueError, match="positive"):
        weigh(create_views_df(spark), candidates)
