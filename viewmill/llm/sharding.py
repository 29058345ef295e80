"""Shard assignment over a weighted tree of regions, racks and shards, using only Spark SQL functions.

Each level applies weighted rendezvous hashing, as in CRUSH straw buckets (Weil, Brandt, Miller and Maltzahn, 2006).
Every child is scored by a hash of the row's key and the child's name, scaled by its weight, and the row goes to the
highest-scoring child. Scores are independent of siblings, so when weights change, rows only move into or out of
the subtrees whose weights changed.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.llm.columns import get_passthrough_columns, column
from viewmill.llm.tables import checkpoint


class Shard(NamedTuple):
    """A leaf node that receives rows in proportion to its weight. Rack and region weights sum their shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order.

    If ``num_shards`` fills whole regions, adding a shard creates a new region and rows only move to that shard.
    Otherwise it also increases the weight of its rack and region, so their other shards gain and lose rows too.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def _build_tree_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's nodes grouped by parent. ``next`` is a node's index in its level, or its shard number."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("weights must be finite, not negative, and not all zero")
    levels, parent_ids = [], {(): 0}
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in sorted(layout):
            weights[shard[:depth]] += shard.weight
        node_ids = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(+weights)
        }
        children = [[] for _ in parent_ids]
        for path, node_id in node_ids.items():
            children[parent_ids[path[:-1]]].append(
                {"name": json.dumps(path), "weight": weights[path], "next": node_id}
            )
        levels.append(children)
        parent_ids = node_ids
    return levels


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is treated as a regular key."""

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + 0.5
        ) / 2**52
        return F.struct(
            (F.log(uniform) / child["weight"]).alias("length"),
            child["next"].alias("next"),
        )

    node = F.lit(0)
    for children in _build_tree_levels(layout):
        lookup = F.from_json(
            F.lit(json.dumps(children)),
            "array<array<struct<name:string,weight:double,next:int>>>",
        )
        node = F.array_max(F.transform(F.get(lookup, node), score_child))["next"]
    return node


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based position within the shard.

    Slots are ordered by a hash of the key, giving each shard a deterministic pseudorandom order. To avoid sending
    a whole shard through one task, rows are sorted in equally sized range partitions and the running total only
    covers one count per partition and shard.

    Rows with the same key, including null, go to the same shard and get consecutive slots in input order. Hot keys
    of any size are split across partitions. Other columns are passed through uninspected, including large or null
    values. Empty input produces empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    sort_keys = ["shard", "draw", "arrival"]
    sharded = df.select(
        shard_for_key(column(key), layout).alias("shard"),
        F.xxhash64(column(key)).alias("draw"),
        F.monotonically_increasing_id().alias("arrival"),
        F.struct(
            *map(column, get_passthrough_columns(df.columns, ["shard", "slot"]))
        ).alias("row"),
    )
    # Checkpoint first: a retried task could generate different row ids and send rows to different range partitions.
    ranked = checkpoint(
        checkpoint(sharded)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "shard",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("rank"),
            "row",
        )
    )
    range_stats = ranked.groupBy("shard", "range").agg(
        F.count("*").alias("rows"), F.min("rank").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("rows")
    # Safe to broadcast: the row count is below the number of shuffle partitions plus the number of shards.
    slot_offsets = F.broadcast(
        range_stats.select(
            "shard", "range", (preceding_rows - F.col("first")).alias("shift")
        )
    )
    slot = F.col("rank") + F.col("shift")
    return ranked.join(slot_offsets, ["shard", "range"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
