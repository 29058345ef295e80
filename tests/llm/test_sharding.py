import zlib
from collections import Counter

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import list_parquet_files, collect_sorted_rows
from viewmill.llm.queries import shard_documents
from viewmill.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from viewmill.session import session_options

NUM_KEYS = 60_000


def count_shard_moves(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> dict[tuple[int, int], int]:
    assignments_df = spark.range(NUM_KEYS).select(
        shard_for_key(F.col("id"), old_layout).alias("a"),
        shard_for_key(F.col("id"), new_layout).alias("b"),
    )
    return {
        (old, new): count
        for old, new, count in collect_sorted_rows(
            assignments_df.groupBy("a", "b").count()
        )
        if old != new
    }


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard("a", "x", 7, 1),
        Shard("a", "x", 3, 2),
        Shard("a", "y", 5, 3),
        Shard("b", "x", 0, 4),
    ]
    assignments_df = spark.range(NUM_KEYS).select(
        shard_for_key(F.col("id"), [*layout, Shard("c", "x", 9, 0)]).alias("shard")
    )
    expected = {shard.number: NUM_KEYS * shard.weight / 10 for shard in layout}
    assert dict(
        collect_sorted_rows(assignments_df.groupBy("shard").count())
    ) == pytest.approx(expected, rel=0.04)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    move_counts = count_shard_moves(
        spark, build_uniform_layout(24), build_uniform_layout(25)
    )
    assert set(move_counts) == {(old, 24) for old in range(24)}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 25, rel=0.06)


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    old_layout = build_uniform_layout(24)
    new_layout = [old_layout[0]._replace(weight=3), *old_layout[1:]]
    move_counts = count_shard_moves(spark, old_layout, new_layout[::-1])
    # The reweighted shard's rack holds shards 0-3, and its region holds shards 0-7.
    assert move_counts and all(
        new < (8 if old >= 8 else 4 if old >= 4 else 1) for old, new in move_counts
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard("a", "x", 0, 0)],
        [Shard("a", "x", 0, -1)],
        build_uniform_layout(2) * 2,
    ],
)
def test_layout_requires_unique_shards_and_valid_weights(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)


def test_hot_key_is_split_across_tasks_with_contiguous_slots(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows(), *[(None, "same")] * 2_000])
    ).withColumn("SLOT", F.lit(-1))
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sharded_df = assign_shards(docs_df, build_uniform_layout(3))
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("slot")
    )
    assert_contiguous_slots(collect_sorted_rows(sharded_df.select("shard", "slot")))

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    slots_per_file = [
        pyarrow.parquet.read_table(tmp_path / file)["slot"].to_pylist()
        for file in list_parquet_files(tmp_path)
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    assert (
        sum(map(len, slots_per_file)) == docs_df.count()
        and max(map(len, slots_per_file)) < 1_000
    )


def test_input_is_evaluated_once_to_keep_order_stable_across_shuffle(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    input_df = (
        spark.range(1_000)
        .select((F.col("id") % 2).alias("doc_id"))
        .mapInArrow(count_rows, "doc_id long")
    )
    assert_contiguous_slots(
        collect_sorted_rows(
            assign_shards(input_df, build_uniform_layout(3)).select("shard", "slot")
        )
    )
    assert rows_evaluated.value == 1_000


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(create_documents_df(spark, []), build_uniform_layout(3)).count()
        == 0
    )


def test_shard_assignment_depends_only_on_doc_id(spark, sample_dir, tmp_path):
    shard_by_doc_id = {}
    for data_dir in (sample_dir, write_table(tmp_path, "documents", edge_case_rows())):
        actual = collect_sorted_rows(shard_documents(spark, data_dir))
        rows = read_table_rows(data_dir, "documents", "doc_id", "text")
        encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
        assert [row[:4] for row in actual] == sort_rows(
            (doc_id, len(text) + 8, zlib.crc32(text), "key")
            for doc_id, text in encoded_docs
        )
        assert_contiguous_slots([row[4:6] for row in actual])
        for doc_id, *_, shard, _, shard_after_scale_out in actual:
            assert shard_by_doc_id.setdefault(
                doc_id, shard
            ) == shard and shard_after_scale_out in (shard, 24)
    assert set(shard_by_doc_id.values()) == set(range(24))
