"""Dominance counting: for each query row, count earlier candidates with lower x and y, without a pairwise join.

Each group's rows are split into equal-sized blocks along each axis. A dominated candidate is in the query's x block,
or else in its y block, or in lower blocks on both axes. The first two cases are handled by one task per block. The
third compares only block indices, so row fan-out grows with the logarithm of the block count, not the row count.

All three rely on one property: an integer is less than another if it has a 0 at their highest differing bit. On each
axis, a candidate maps to a tree *node* for each 0 bit and a query to one for each 1 bit, keyed by the bit position and
the higher bits. The two share exactly one pair of nodes if the query dominates the candidate, and none otherwise.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.clock import floor_div
from viewmill.operators.joins import broadcast_if_small
from viewmill.operators.running import with_preceding_aggregate
from viewmill.scratch import materialize, materialize_with_metrics

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2**16


def _iter_tree_levels(
    ranks: np.ndarray, is_candidate: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """For each bit, yield the row indices that map to a node at that level and the shift that gives the node id."""
    for bit in range(int(ranks.max()).bit_length()):
        yield indices[(ranks[indices] >> bit) & 1 != is_candidate[indices]], bit + 1


def _count_in_block(block: pa.Table, x_col: str, y_col: str) -> pa.Table:
    sort_keys = pa.Table.from_struct_array(block["arrival"]).append_column(
        "is_candidate", block["is_candidate"]
    )
    block = block.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    x_ranks, y_ranks = (
        np.unique(block[name].to_numpy(), return_inverse=True)[1]
        for name in (x_col, y_col)
    )
    is_candidate = block["is_candidate"].to_numpy()
    match_counts = np.zeros(len(block), np.int64)
    first_match = np.arange(len(block))
    for x_indices, x_shift in _iter_tree_levels(
        x_ranks, is_candidate, np.arange(len(block))
    ):
        for indices, y_shift in _iter_tree_levels(y_ranks, is_candidate, x_indices):
            node_ids = (x_ranks[indices] >> x_shift) * len(block) + (
                y_ranks[indices] >> y_shift
            )
            node_ids, indices = np.divmod(
                np.sort(node_ids * len(block) + indices), len(block)
            )
            prefix_counts = np.cumsum(is_candidate[indices]) - is_candidate[indices]
            node_offsets = np.maximum.accumulate(
                prefix_counts * (np.diff(node_ids, prepend=-1) > 0)
            )
            has_match = (prefix_counts > node_offsets) & (is_candidate[indices] == 0)
            match_counts[indices[has_match]] += (prefix_counts - node_offsets)[
                has_match
            ]
            np.minimum.at(
                first_match,
                indices[has_match],
                indices[is_candidate[indices] == 1][node_offsets[has_match]],
            )
    matched_queries = np.flatnonzero(match_counts)
    result = (
        block.select(["group", "arrival"])
        .take(matched_queries)
        .append_column("matches", [match_counts[matched_queries]])
    )
    return result.append_column(
        "first", block["arrival"].take(first_match[matched_queries])
    )


def _repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition before CPU-heavy work. An explicit partition count stops AQE from coalescing small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def _count_within_blocks(
    df: DataFrame, block_col: str, x_col: str, y_col: str
) -> DataFrame:
    output_template = df.select(
        "group",
        "arrival",
        F.col("is_candidate").alias("matches"),
        F.col("arrival").alias("first"),
    )
    blocks = _repartition_for_compute(df, "group", block_col).groupBy(
        "group", block_col
    )
    return blocks.applyInArrow(
        lambda block: _count_in_block(block, x_col, y_col), output_template.schema
    )


def _count_across_blocks(df: DataFrame) -> DataFrame:
    last_blocks = materialize(
        df.filter(F.col("x_block") > 0)
        .groupBy("group")
        .agg(F.max("x_block").alias("last_block"))
    )
    df = _repartition_for_compute(
        df.join(broadcast_if_small(last_blocks), "group"), "arrival"
    )
    for axis in "xy":
        upper_bits = F.call_function("shiftright", F.col(f"{axis}_block"), F.col("bit"))
        df = (
            df.withColumn(
                "bit",
                F.explode(F.sequence(F.lit(0), F.length(F.bin("last_block")) - 1)),
            )
            .filter(upper_bits.bitwiseAND(1) != F.col("is_candidate"))
            .withColumn(f"{axis}_node", upper_bits.bitwiseOR(1) * 64 + F.col("bit"))
        )
    node_keys = ["x_node", "y_node", "group"]
    node_rows = materialize(df.select(*node_keys, "arrival", "is_candidate"))
    first_arrivals = materialize(
        node_rows.filter(F.col("is_candidate") == 1)
        .groupBy(*node_keys)
        .agg(F.min("arrival").alias("first"))
    )
    running_counts = with_preceding_aggregate(
        node_rows,
        "matches",
        F.sum,
        "is_candidate",
        keys=node_keys,
        order=["arrival", "is_candidate"],
    )
    matched_queries = running_counts.filter(
        (F.col("is_candidate") == 0) & (F.col("matches") > 0)
    )
    return matched_queries.join(broadcast_if_small(first_arrivals), node_keys).select(
        "group", "arrival", "matches", "first"
    )


def count_dominated(
    df: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return partial counts that sum, per query, to the candidates in its group with a lower x, y and arrival.

    The input has the ``keys``; ``is_candidate``, 1 or 0 (a query); ``arrival``, a struct of numbers or strings; and
    integers ``x`` and ``y``, on which no candidate may tie with a query. The result has the keys as the struct
    ``group``, the query's ``arrival``, the partial count ``matches``, and their earliest arrival as ``first``.
    """
    df = df.select(
        F.struct(*keys).alias("group"),
        "x",
        "y",
        "arrival",
        F.col("is_candidate").cast("long"),
    )
    df = materialize(df.withColumn("one", F.lit(1).cast("long")))
    for axis in "xy":
        ranked = with_preceding_aggregate(
            df, "rank", F.sum, "one", keys=["group"], order=[axis, "arrival"]
        )
        df = ranked.withColumn(
            f"{axis}_block", floor_div(F.zeroifnull("rank"), block_rows)
        ).drop("rank")
        df, metrics = materialize_with_metrics(df, last_block=F.max(f"{axis}_block"))
    counts = _count_within_blocks(df, "x_block", "x", "y")
    if metrics["last_block"]:
        counts = counts.unionByName(
            _count_within_blocks(df, "y_block", "x_block", "y")
        ).unionByName(_count_across_blocks(df))
    return counts
