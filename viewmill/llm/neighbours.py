"""Approximate nearest neighbours by inner product, using an inverted file (IVF) index and adaptive dimension scans.

Each vector is assigned to the inverted list of its nearest centroid. Lists are stored in *tiles* of bounded size, so
a skewed list simply has more tiles, and consecutive tiles form a *cell*. Each query is routed to the cells containing
the lists it probes, and one task scans a cell for one block of queries. The number of lists to probe is calibrated
against brute-force search, since it depends on how well the vectors cluster.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.llm.batches import lengths_to_offsets, slice_by_weight, concat_ranges
from viewmill.llm.dimension_scan import TopKNeighbours, Tile, normalize_vectors
from viewmill.llm.tables import (
    read_arrays,
    get_shuffle_partitions,
    checkpoint,
    write_arrays,
)
from viewmill.operators.joins import broadcast_if_small
from viewmill.paths import SharedPath

_LOG = logging.getLogger(__name__)

_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
_TILE_SCHEMA = "cell long, list int, ids binary, vectors binary, lengths binary, blocks array<binary>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double, list int"

_VECTORS_PER_TILE = 256
_QUERIES_PER_BLOCK = 1024
_SAMPLE_ROWS_PER_LIST = 8
_KMEANS_ITERATIONS = 8
_MAX_SCORES_PER_BATCH = 2**20

# Query-centroid similarity is computed twice, in matrices of different shapes, so rounding can differ.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata shared with every task. Its size is bounded by that of the training sample."""

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    tiles_per_cell: int

    def first_tiles(self) -> np.ndarray:
        return lengths_to_offsets(-(-self.list_sizes // _VECTORS_PER_TILE))

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_vectors(vectors)[0] @ self.centroids.T


@dataclass(frozen=True)
class VectorIndex:
    layout: IndexLayout
    tiles: DataFrame


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(values, lambda value: value != 0)
    )
    return valid_df.select(F.col("vec_id").cast("long"), values.alias("embedding"))


def _deduplicate_vectors(valid_df: DataFrame, dimensions: int) -> DataFrame:
    matching_df = valid_df.filter(F.size("embedding") == dimensions)
    return matching_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> np.ndarray:
    embeddings = rows["embedding"]
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    return embeddings.flatten().to_numpy().reshape(-1, dimensions)


def _sample(df: DataFrame, row_count: int, most: int, seed: int) -> pa.Table:
    """Deterministically sample up to ``most`` of ``row_count`` rows. Tasks send few extra rows to the driver."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / 2**53
    return (
        df.filter(uniform_hash * row_count < most)
        .orderBy(uniform_hash)
        .limit(most)
        .toArrow()
    )


def _slice_for_scoring(row_count: int, scores_per_row: int) -> Iterator[slice]:
    return slice_by_weight(np.full(row_count, scores_per_row), _MAX_SCORES_PER_BATCH)


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(unit_vectors), np.int32)
    for chunk in _slice_for_scoring(len(unit_vectors), len(centroids)):
        nearest[chunk] = (unit_vectors[chunk] @ centroids.T).argmax(axis=1)
    return nearest


def _fit_spherical_kmeans(
    unit_vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit spherical k-means on deduplicated vectors, so a very frequent vector cannot dominate the centroids."""
    unit_vectors = np.unique(unit_vectors, axis=0)
    centroids = rng.permutation(unit_vectors)[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest_centroids(unit_vectors, centroids)
        sums = np.stack(
            [np.bincount(nearest, values, len(centroids)) for values in unit_vectors.T],
            axis=1,
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centroids


def _assign_inverted_lists(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = normalize_vectors(
            _to_embedding_matrix(batch, centroids.shape[1])
        )[0]
        yield batch.append_column(
            "list", pa.array(_nearest_centroids(unit_vectors, centroids))
        )


def _serialize_tile(rows: pa.Table, layout: IndexLayout) -> pa.Table:
    tile = Tile.of(
        rows["vec_id"].to_numpy(),
        _to_embedding_matrix(rows, len(layout.rotation)),
        layout.rotation,
    )
    return pa.table(
        {
            "cell": [rows["tile"][0].as_py() // layout.tiles_per_cell],
            "list": rows["list"][:1],
            "ids": [tile.ids.tobytes()],
            "vectors": [tile.vectors.tobytes()],
            "lengths": [tile.lengths.tobytes()],
            "blocks": [[block.tobytes() for block in tile.blocks]],
        }
    )


def _deserialize_tiles(tiles: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, Tile]]:
    for i in range(tiles.num_rows):
        (row,) = tiles.slice(i, 1).to_pylist()
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in row["blocks"]
        ]
        yield row["list"], Tile(ids, vectors, np.frombuffer(row["lengths"]), blocks)


def build_index(
    vectors: DataFrame,
    *,
    sample_rows: int = 32_768,
    tiles_per_cell: int = 64,
    seed: int = 0,
) -> VectorIndex:
    """Index each row's ``embedding`` by ``vec_id``, using about sqrt(n) inverted lists for n vectors.

    Only centroid fitting uses a sample, with at most ``sample_rows`` vectors and at least 8 per list.

    Both indexing and search drop rows with a null id; vectors that are null, empty, all zero or contain a null or
    non-finite value; and vectors whose dimension differs from the most common one. Duplicate ids keep the
    lexicographically greatest vector. Empty input gives an empty index. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    most_common_size = (
        valid_df.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions, row_count = most_common_size or (1, 0)
    deduped_df = _deduplicate_vectors(valid_df, dimensions)
    rng = np.random.default_rng(seed)
    sample = _to_embedding_matrix(
        _sample(deduped_df, row_count, sample_rows, seed), dimensions
    )
    num_lists = max(1, min(math.isqrt(row_count), len(sample) // _SAMPLE_ROWS_PER_LIST))
    centroids = (
        _fit_spherical_kmeans(normalize_vectors(sample)[0], num_lists, rng)
        if len(sample)
        else np.eye(1, dimensions)
    )

    assigned_df = checkpoint(
        deduped_df.mapInArrow(
            partial(_assign_inverted_lists, centroids=centroids),
            f"{_VECTOR_SCHEMA}, list int",
        )
    )
    sizes = dict(assigned_df.groupBy("list").count().collect())
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    layout = IndexLayout(
        rotation,
        centroids,
        np.array([sizes.get(n, 0) for n in range(len(centroids))]),
        tiles_per_cell,
    )
    start_tile, end_tile = (
        F.get(F.lit(layout.first_tiles()), F.col("list") + offset) for offset in (0, 1)
    )
    tiled_df = assigned_df.withColumn(
        "tile", start_tile + F.pmod(F.xxhash64("vec_id"), end_tile - start_tile)
    )
    return VectorIndex(
        layout,
        checkpoint(
            tiled_df.groupBy("tile").applyInArrow(
                lambda rows: _serialize_tile(rows, layout), _TILE_SCHEMA
            )
        ),
    )


def save_index(index: VectorIndex, path: str) -> None:
    """Write an index to a new folder for reuse across applications. The layout is written last as a commit marker."""
    folder = SharedPath(index.tiles.sparkSession, path)
    index.tiles.write.parquet(str(folder / "tiles"))
    write_arrays(folder / "layout.npz", **vars(index.layout))


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    folder = SharedPath(spark, path)
    arrays = read_arrays(folder / "layout.npz")
    layout = IndexLayout(tiles_per_cell=int(arrays.pop("tiles_per_cell")), **arrays)
    return VectorIndex(
        layout, spark.read.schema(_TILE_SCHEMA).parquet(str(folder / "tiles"))
    )


def _to_result_batch(top_k: TopKNeighbours) -> pa.RecordBatch:
    filled = top_k.scores > -np.inf
    return pa.record_batch(
        {
            "query_id": top_k.queries.ids[np.nonzero(filled)[0]],
            "vec_id": top_k.ids[filled],
            "score": top_k.scores[filled],
            "list": top_k.lists[filled],
        }
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list"
    ).filter(F.col("rank") <= k)


def _sample_ground_truth(
    index: VectorIndex, queries: DataFrame, k: int, most: int
) -> tuple[Tile, DataFrame]:
    """Return up to ``most`` sampled queries and their exact neighbours, found by brute force over all tiles."""
    rotation = index.layout.rotation
    queries = _deduplicate_vectors(_filter_valid_vectors(queries), len(rotation))
    sample = _sample(queries, queries.count(), most, seed=1).sort_by("vec_id")
    query_tile = Tile.of(
        sample["vec_id"].to_numpy(),
        _to_embedding_matrix(sample, len(rotation)),
        rotation,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKNeighbours(query_tile, k)
        for batch in batches:
            for list_id, tile in _deserialize_tiles(batch):
                top_k.scan_exactly(tile, list_id)
        yield _to_result_batch(top_k)

    return query_tile, _select_top_k(
        index.tiles.mapInArrow(scan_partition, _RESULT_SCHEMA), k
    )


def choose_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.97,
    sample_queries: int = 256,
) -> int:
    """Return the minimum number of lists to probe to reach ``recall`` on up to ``sample_queries`` queries."""
    query_tile, ground_truth = _sample_ground_truth(index, queries, k, sample_queries)
    ground_truth = ground_truth.select("query_id", "list").toArrow()
    if not ground_truth.num_rows:
        return 1
    list_ranks = np.argsort(
        np.argsort(-index.layout.closeness(query_tile.vectors), axis=1), axis=1
    )
    required_probes = (
        list_ranks[
            np.searchsorted(query_tile.ids, ground_truth["query_id"].to_numpy()),
            ground_truth["list"].to_numpy(),
        ]
        + 1
    )
    probes = int(np.quantile(required_probes, recall, method="higher"))
    _LOG.info(
        "%d of %d lists hold %.3f of the true neighbours",
        probes,
        list_ranks.shape[1],
        (required_probes <= probes).mean(),
    )
    return probes


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    *,
    sample_queries: int = 1024,
) -> float:
    """Return recall@k of ``results`` on up to ``sample_queries`` queries, or 1 if there are no true neighbours."""
    ground_truth = checkpoint(
        _sample_ground_truth(index, queries, k, sample_queries)[1]
    )
    expected_count = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
        / expected_count
        if expected_count
        else 1.0
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, probes: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Add each query's ``cutoff`` (the minimum centroid similarity to probe) and the ``cells`` of its probed lists."""
    first_tiles = layout.first_tiles()
    first_cells = first_tiles[:-1] // layout.tiles_per_cell
    cells_per_list = np.where(
        layout.list_sizes,
        (first_tiles[1:] - 1) // layout.tiles_per_cell - first_cells + 1,
        0,
    )
    for batch in batches:
        for chunk in _slice_for_scoring(
            batch.num_rows, len(first_cells) + cells_per_list.sum()
        ):
            similarities = layout.closeness(
                _to_embedding_matrix(batch[chunk], len(layout.rotation))
            )
            query_indices = np.arange(len(similarities))
            order = np.argsort(-similarities, axis=1)
            # Probe more lists when the nearest ones contain too few vectors to return k results.
            required_probes = (layout.list_sizes[order].cumsum(axis=1) <= k).sum(
                axis=1
            ) + 1
            last_probed = order[
                query_indices, np.clip(required_probes, probes, order.shape[1]) - 1
            ]
            cutoffs = similarities[query_indices, last_probed] - _ROUNDING_TOLERANCE
            rows, list_ids = np.nonzero(similarities >= cutoffs[:, None])
            cell_counts = cells_per_list[list_ids]
            packed_pairs = np.unique(
                np.repeat(rows, cell_counts) << 40
                | concat_ranges(first_cells[list_ids], cell_counts)
            )
            rows, cells = np.divmod(packed_pairs, 2**40)
            cells = pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(query_indices) + 1)).astype(
                    np.int32
                ),
                cells,
            )
            yield batch[chunk].append_column("cutoff", pa.array(cutoffs)).append_column(
                "cells", cells
            )


def _scan_cell(
    queries: pa.Table, tiles: pa.Table, layout: IndexLayout, k: int, deviations: float
) -> pa.Table:
    vectors = _to_embedding_matrix(queries, len(layout.rotation))
    cutoffs = queries["cutoff"].to_numpy()
    top_k = TopKNeighbours(
        Tile.of(queries["vec_id"].to_numpy(), vectors, layout.rotation), k
    )
    unit_vectors = normalize_vectors(vectors)[0]
    # Sort the tiles so that search radii, and therefore results, are deterministic across task retries.
    for list_id, tile in _deserialize_tiles(tiles.sort_by("ids")):
        top_k.scan(
            np.flatnonzero(unit_vectors @ layout.centroids[list_id] >= cutoffs),
            tile,
            list_id,
            deviations,
        )
    return pa.Table.from_batches([_to_result_batch(top_k)])


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    probes: int | None = None,
    deviations: float = 3.0,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, or all vectors if the index has fewer.

    ``queries`` has ``vec_id`` and ``embedding``, validated and deduplicated as in ``build_index``; the vector with
    the query's own id is excluded. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which is
    computed on the original vectors in double precision. Ties go to the smaller ``vec_id``. The result is empty
    if there are no queries or no vectors.

    ``probes`` is the number of lists to search, chosen by ``choose_probes`` by default. A vector is pruned once its
    partial distance is ``deviations`` standard deviations above the bound set by the query's k-th best score.
    """
    if k < 1 or probes is not None and probes < 1:
        raise ValueError("k and probes must be positive")
    layout = index.layout
    probes = probes or choose_probes(index, queries, k)
    route = partial(_route_queries, layout=layout, probes=probes, k=k)
    queries = _deduplicate_vectors(_filter_valid_vectors(queries), len(layout.rotation))
    routed_df = checkpoint(
        queries.mapInArrow(route, f"{_VECTOR_SCHEMA}, cutoff double, cells array<long>")
    )
    cell_queries = routed_df.withColumn("cell", F.explode("cells")).drop("cells")
    # Salt the queries and replicate each cell once per query block, so a hot cell is scanned by many tasks.
    replica_counts = cell_queries.groupBy("cell").agg(
        F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("copies")
    )
    replica_counts = broadcast_if_small(checkpoint(replica_counts))
    cell_queries = cell_queries.join(replica_counts, "cell").withColumn(
        "copy", F.pmod(F.xxhash64("vec_id"), "copies")
    )
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    tiles = index.tiles.join(replica_counts, "cell").withColumn("copy", salts)
    cell_queries, tiles = (
        df.drop("copies")
        .repartition(get_shuffle_partitions(df), "cell", "copy")
        .groupBy("cell", "copy")
        for df in (cell_queries, tiles)
    )

    def scan_cogroup(query_table: pa.Table, tile_table: pa.Table) -> pa.Table:
        return _scan_cell(query_table, tile_table, layout, k, deviations)

    return _select_top_k(
        cell_queries.cogroup(tiles).applyInArrow(scan_cogroup, _RESULT_SCHEMA), k
    ).drop("list")
