"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from tests.support import get_query_plan, collect_sorted_rows
from viewmill import jobs
from viewmill.operators.dedup import deduplicate_archive, filter_new_views
from viewmill.operators.joins import bloom_filter_by_keys
from viewmill.operators.report import build_campaign_report
from viewmill.plans.archive.views import enrich
from viewmill.session import (
    session_options,
    shuffle_partitions_for,
    tune_shuffle_partitions,
)
from viewmill.sources.tables import read_campaigns, read_view_log, read_views

# Jobs that build a single lazy plan, mapped to the columns each should scan from the large table.
EXPECTED_SCAN_COLUMNS = {
    "approx_heavy_banners": {"banner_id"},
    "decode_view_messages": {"msg_partition", "msg_offset", "msg_value"},
    "payload_field_census": {"msg_timestamp", "msg_value"},
    "topic_partition_load": {"msg_partition", "msg_timestamp", "msg_value"},
}


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("name", EXPECTED_SCAN_COLUMNS)
def test_scan_prunes_unused_columns(spark, sample_dir, name):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_query_plan(getattr(jobs, name)(spark, sample_dir), "formatted"),
    )
    assert (
        set(re.findall(r"(\w+):", " ".join(read_schemas)))
        == EXPECTED_SCAN_COLUMNS[name]
    )


def test_report_partially_aggregates_before_shuffles_and_joins_last(spark, sample_dir):
    views = deduplicate_archive(read_view_log(spark, sample_dir))
    plan = get_query_plan(
        build_campaign_report(views, read_campaigns(spark, sample_dir))
    )
    top_down_patterns = [
        "Join",
        r"Exchange hashpartitioning\(campaign_id#\d+, window",
        "partial_count",
        r"Exchange hashpartitioning\(view_id",
        "partial_max",
    ]
    assert re.search(".*".join(top_down_patterns), plan, re.DOTALL)


def test_enrich_does_not_shuffle_views_by_campaign(spark, sample_dir):
    plan = get_query_plan(
        enrich(read_views(spark, sample_dir), read_campaigns(spark, sample_dir))
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["view_id"]
    assert "PushedFilters: [IsNotNull(view_id)]" in plan


@pytest.mark.parametrize("name", ["campaign_view_sample", "top_banners_per_campaign"])
def test_ranking_applies_window_group_limit_before_shuffle(spark, odd_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(getattr(jobs, name)(spark, odd_dir)),
    )


def test_filter_on_decoded_fields_does_not_reparse_json(spark, sample_dir):
    views = jobs.decode_view_messages(spark, sample_dir).filter(
        "view_id is not null and campaign_id > 0"
    )
    assert get_query_plan(views).count("from_json") == 1


def test_shuffle_partitions_scale_with_input_unless_set_by_user(spark, sample_dir):
    assert [
        shuffle_partitions_for(size, cores=400) for size in (0, 2**40, 2**47)
    ] == [400, 16_384, 100_000]
    conf_key = "spark.sql.shuffle.partitions"
    with session_options(spark, {conf_key: 5}):
        tune_shuffle_partitions(spark, lambda: 2**40)
        assert spark.conf.get(conf_key) == "5"
        spark.conf.unset(conf_key)
        jobs.dedup_views(spark, sample_dir)
        assert spark.conf.get(conf_key) == str(spark.sparkContext.defaultParallelism)
        for size in (2**40, 0):
            tune_shuffle_partitions(spark, lambda: size)
            assert spark.conf.get(conf_key) == "16384"


def test_small_load_does_not_shuffle_stored_ids(spark):
    stored, incoming = (
        spark.range(*bounds).selectExpr("string(id) AS view_id")
        for bounds in [(200_000,), (199_500, 200_500)]
    )
    assert bloom_filter_by_keys(stored, incoming, "view_id").count() == 500
    new_views = filter_new_views(incoming, stored)
    assert collect_sorted_rows(new_views) == [
        (str(number),) for number in range(200_000, 200_500)
    ]
    semi_join_subplan = re.search(
        r"BroadcastHashJoin .*LeftSemi(.*)Range", get_query_plan(new_views), re.DOTALL
    )[1]
    assert "Exchange" not in semi_join_subplan
