"""Tests for skew-handling operators against plain Python references, using small blocks to exercise block boundaries."""

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    create_df,
    make_message,
    get_query_plan,
    make_archive_record,
    collect_sorted_rows,
)
from viewmill import schemas
from viewmill.functions.clock import floor_div
from viewmill.operators.components import connected_components
from viewmill.operators.dedup import deduplicate_archive, deduplicate_within_batches
from viewmill.operators.joins import broadcast_if_small
from viewmill.operators.quantiles import cumulative_counts, median, percentile
from viewmill.operators.running import (
    compute_interval_concurrency,
    with_preceding_aggregate,
)
from viewmill.plans.audience.sharing import measure_overlap
from viewmill.plans.quality import suspects
from viewmill.plans.quality.suspects import find_replays
from viewmill.plans.topic.health import find_offset_gaps
from viewmill.session import session_options
from viewmill.sources.tables import read_view_log


def test_deduplicate_archive_keeps_first_record_with_nulls_last(spark):
    first = make_archive_record("a", 5, None, 20, received=10)
    duplicates = [
        make_archive_record("a", None, 6, 10, received=10),
        make_archive_record("a", 6, 7, 10, received=10),
        make_archive_record("a", 1, 11, 10),
    ]
    others = [
        make_archive_record("A", 1, 2, 10),
        make_archive_record("", 1, 2, 10),
        make_archive_record(None, 1, 2, 10),
    ]
    view_log = create_df(
        spark,
        [*duplicates, first, *others, make_archive_record(None, 1, 3, 10)],
        schemas.ARCHIVED_VIEW,
    )
    assert set(collect_sorted_rows(deduplicate_archive(view_log))) == {first, *others}


def test_deduplicate_archive_is_order_independent_and_idempotent(spark, odd_dir):
    view_log = read_view_log(spark, odd_dir)
    assert_same_rows(
        deduplicate_archive(
            deduplicate_archive(view_log.union(view_log).repartition(5))
        ),
        deduplicate_archive(view_log),
    )


def test_deduplicate_within_batches_keeps_one_row_per_id_per_task(spark):
    view_id = F.when(F.col("id") % 3 == 0, "stuck").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    deduplicated = deduplicate_within_batches(
        spark.range(3_000, numPartitions=2).select(view_id.alias("view_id")),
        ["view_id"],
    )
    assert Counter(row[0] for row in collect_sorted_rows(deduplicated)) == {
        "stuck": 2,
        None: 2,
        **{str(number): 1 for number in range(1, 3_000, 3)},
    }
    assert "Exchange" not in get_query_plan(deduplicated)


def test_broadcast_if_small_respects_size_limit(spark):
    lookup = create_df(
        spark, [(1, 10, "x" * 1_000), (None, None, None)], schemas.CAMPAIGN
    )
    assert "broadcast" in get_query_plan(
        broadcast_if_small(lookup, limit_bytes=2_000), "extended"
    )
    assert "broadcast" not in get_query_plan(
        broadcast_if_small(lookup, limit_bytes=1_000), "extended"
    )


@pytest.mark.parametrize("block_length", [7, None])
@pytest.mark.parametrize("aggregate, plain", [(F.sum, sum), (F.max, max)])
def test_running_aggregates_span_block_boundaries(
    spark, aggregate, plain, block_length
):
    rng = Random(1)
    rows = [
        (key, position, rng.randint(-9, 9))
        for key in (1, None)
        for position in rng.sample(range(-50, 50), 40)
    ]
    series = create_df(spark, rows, "key int, at long, value long")
    block = block_length and floor_div(F.col("at"), block_length)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        results = collect_sorted_rows(
            with_preceding_aggregate(
                series,
                "before",
                aggregate,
                "value",
                keys=["key"],
                order=["at"],
                block=block,
            )
        )
    assert len(results) == len(rows)
    for key, position, _, actual in results:
        preceding_values = [
            value
            for other_key, other_position, value in rows
            if other_key == key and other_position < position
        ]
        assert actual == (plain(preceding_values) if preceding_values else None)


@pytest.mark.parametrize("block_length", [1, 16, 10_000])
def test_interval_concurrency_matches_brute_force(spark, block_length):
    rng = Random(2)
    starts = [
        (key, rng.randint(-200, 200)) for key in range(12) for _ in range(1 + 4 * key)
    ]
    intervals = [
        (key, start, start + rng.choice([1, 1, 3, 16, 50])) for key, start in starts
    ]
    expected = []
    for key in range(12):
        concurrency = Counter(
            point
            for other_key, start, end in intervals
            if other_key == key
            for point in range(start, end)
        )
        peak = max(concurrency.values())
        expected.append(
            (
                key,
                peak,
                min(point for point in concurrency if concurrency[point] == peak),
                len(concurrency),
            )
        )
    result = compute_interval_concurrency(
        create_df(spark, intervals, "key int, opens long, closes long"),
        "key",
        block_length,
    )
    assert collect_sorted_rows(result) == expected


def test_quantiles_are_exact_and_skip_nulls(spark):
    rows = [(1, value) for value in range(1, 11)] + [
        (2, 7),
        (2, None),
        (2, -1),
        (2, 7),
        (3, None),
    ]
    counts = cumulative_counts(
        create_df(spark, rows, "key int, number long"), ["key"], F.col("number")
    )
    result = counts.groupBy("key").agg(
        percentile(50), percentile(90), percentile(99), median()
    )
    assert collect_sorted_rows(result) == [
        (1, 5, 9, 10, 5.5),
        (2, 7, 7, 7, 7.0),
        (3, None, None, None, None),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1_000, spoke) for spoke in range(1_001, 1_100)),
        (-1, -2),
        (-2, -1),
        (5_000, 5_000),
    ]
    nodes_by_component = defaultdict(set)
    for row in connected_components(create_df(spark, edges, "a int, b int")).collect():
        nodes_by_component[row.component].add(row.node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-2, -1},
        set(chain),
        set(range(1_000, 1_100)),
    ]


def test_offset_gaps_are_found_within_and_across_blocks(spark):
    offsets = sorted(Random(4).sample(range(2**32 - 60, 2**32 + 60), 70))
    messages = create_df(
        spark, [make_message(offset, 0, None) for offset in offsets], schemas.MESSAGE
    )
    gaps = find_offset_gaps(messages, block_size=4).select(
        "first_missing", "last_missing"
    )
    assert collect_sorted_rows(gaps) == [
        (low + 1, high - 1) for low, high in pairwise(offsets) if high - low > 1
    ]


def test_overlap_is_exact_when_banner_spans_multiple_slices(spark):
    rng = Random(5)
    banners_by_campaign = {
        campaign: {1, *rng.sample(range(2, 200), 12)} for campaign in range(25)
    }
    rows = [
        make_archive_record("a", 0, 1, campaign, banner)
        for campaign, banners in banners_by_campaign.items()
        for banner in banners
    ]
    overlap = measure_overlap(
        create_df(spark, rows, schemas.ARCHIVED_VIEW), slice_size=3
    )
    expected = [
        (a, b, len(banners_by_campaign[a] & banners_by_campaign[b]))
        for a, b in combinations(banners_by_campaign, 2)
    ]
    assert (
        collect_sorted_rows(
            overlap.select("campaign_a", "campaign_b", "shared_banners")
        )
        == expected
    )


@pytest.mark.parametrize(
    "crowd, block_rows", [(0, 10_000), (0, 25), (12, 70), (10_000, 1)]
)
def test_replay_counts_are_exact_across_skew_thresholds(spark, crowd, block_rows):
    rng = Random(6)

    def random_seconds() -> float:
        return rng.randint(0, 20) + rng.choice([0, 0, 0, 0.000001, 0.5])

    views = [
        make_archive_record(
            f"view-{n}",
            random_seconds(),
            random_seconds(),
            10,
            rng.choice([1, 1, 1, 2]),
            n % 7,
        )
        for n in range(400)
    ]
    views += [
        make_archive_record(f"replay-{n}", 8, 8, 10, 1, n % 3) for n in range(200)
    ]
    expected = []
    for view_id, start, end, banner_id, campaign_id, received_at in views:
        earlier_matches = [
            (other_received, other_id)
            for other_id, other_start, other_end, other_banner, _, other_received in views
            if other_banner == banner_id
            and max(abs(other_start - start), abs(other_end - end)).total_seconds() <= 2
            and (other_received, other_id) < (received_at, view_id)
        ]
        if earlier_matches:
            expected.append(
                (
                    view_id,
                    campaign_id,
                    banner_id,
                    len(earlier_matches),
                    min(earlier_matches)[1],
                )
            )
    assert collect_sorted_rows(
        find_replays(create_df(spark, views, schemas.ARCHIVED_VIEW), crowd, block_rows)
    ) == sorted(expected)


@pytest.mark.parametrize("pairs, id_length", [(1_000, 36), (4_000, 36), (200, 2_000)])
def test_find_replays_scales_shuffle_partitions_with_input_size(
    spark, monkeypatch, pairs, id_length
):
    bytes_per_partition = 2**16
    monkeypatch.setattr(
        "viewmill.session._INPUT_BYTES_PER_SHUFFLE_PARTITION", bytes_per_partition
    )
    ids = [str(n).zfill(id_length) for n in range(2 * pairs)]
    views = [
        make_archive_record(view_id, n // 2 * 7, n // 2 * 7 + n % 2, 10)
        for n, view_id in enumerate(ids)
    ]
    with session_options(
        spark,
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        replays = find_replays(create_df(spark, views, schemas.ARCHIVED_VIEW))
        (num_partitions,) = set(
            re.findall(
                r"Exchange hashpartitioning\(start_tile.*, (\d+)\)",
                get_query_plan(replays),
            )
        )
        assert collect_sorted_rows(replays) == [
            (replay, 10, 1, 1, original)
            for original, replay in zip(ids[::2], ids[1::2])
        ]
    self_join_id_bytes = 2 * len(ids) * id_length
    assert self_join_id_bytes / int(num_partitions) <= bytes_per_partition


def test_hotspot_at_tile_corner_does_not_skew_adjacent_tiles(spark, monkeypatch):
    original_compare = suspects._compare_directly
    max_tile_counts = []

    def compare_spy(probe_views, *args):
        max_tile_counts.append(
            probe_views.groupBy("start_tile", "end_tile")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_compare(probe_views, *args)

    monkeypatch.setattr(suspects, "_compare_directly", compare_spy)
    boundary = -int(BASE_TIMESTAMP.timestamp()) * 10**6 % suspects._TILE_MICROS / 10**6
    views = [
        make_archive_record(f"replay-{n:02}", boundary, boundary, 10, received=1)
        for n in range(60)
    ]
    views += [
        make_archive_record("before", boundary - 1, boundary - 1, 10, received=0),
        make_archive_record("after", boundary - 1, boundary, 10, received=2),
    ]
    views += [
        make_archive_record("far", 500, 510, 10),
        make_archive_record("far again", 501, 511, 10),
    ]
    assert collect_sorted_rows(
        find_replays(create_df(spark, views, schemas.ARCHIVED_VIEW), crowd=10)
    ) == [
        ("after", 10, 1, 61, "before"),
        ("far again", 10, 1, 1, "far"),
        *((f"replay-{n:02}", 10, 1, n + 1, "before") for n in range(60)),
    ]
    assert max_tile_counts == [2]
