import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SCHEMAS,
    read_table_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import create_df, collect_sorted_rows
from viewmill.llm import neighbours
from viewmill.llm.dimension_scan import (
    split_column_blocks,
    normalize_vectors,
    find_pairs_within_radius,
)
from viewmill.llm.neighbours import build_index, choose_probes, measure_recall, search
from viewmill.llm.queries import find_nearest_embeddings


def create_embeddings_df(spark, vectors: np.ndarray):
    return create_df(spark, enumerate(vectors.tolist()), SCHEMAS["embeddings"])


def validate_and_measure_recall(
    results: list[tuple], vectors: np.ndarray, k: int = 20
) -> float:
    """Validate ranks and scores, and return recall@k with every 20th vector as a query."""
    vectors = vectors.astype(np.float32).astype(float)
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1))
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(results)


def test_prunes_distant_vectors_early_and_keeps_near_neighbours():
    rng = np.random.default_rng(0)
    queries = normalize_vectors(rng.normal(size=(50, 128)))[0]
    near_vectors = np.repeat(queries, 10, axis=0) + rng.normal(0, 0.04, (500, 128))
    vectors = normalize_vectors(np.vstack([near_vectors, rng.normal(size=(500, 128))]))[
        0
    ]
    radii = np.full((50, 1_000), 0.3, np.float32)
    query_indices, vector_indices, dims_scanned = find_pairs_within_radius(
        split_column_blocks(queries), split_column_blocks(vectors), radii, deviations=3
    )
    assert (query_indices == vector_indices // 10).all() and len(query_indices) >= 495
    assert dims_scanned < 0.15 * radii.size * 128


def test_clustered_vectors_with_widely_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(25, 30))[rng.integers(25, size=2_500)] + rng.normal(
        0, 0.2, (2_500, 30)
    )
    vectors = normalize_vectors(vectors)[0] * rng.uniform(0.1, 10, (2_500, 1))
    embeddings_df = create_embeddings_df(spark, vectors)
    index = build_index(embeddings_df, tiles_per_cell=8)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    probes = choose_probes(index, queries_df)
    assert probes <= len(index.layout.centroids) / 4
    result_df = search(index, queries_df, probes=probes)
    recall = validate_and_measure_recall(collect_sorted_rows(result_df), vectors)
    assert recall >= 0.9 and measure_recall(
        index, queries_df, result_df
    ) == pytest.approx(recall)


def test_splits_heavily_duplicated_vector_across_tiles_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 40)
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(3_000, 16)))[0]
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, vectors)
    index = build_index(embeddings_df, sample_rows=500, tiles_per_cell=3)
    tile_sizes = [
        size for (size,) in collect_sorted_rows(index.tiles.select(F.length("ids") / 8))
    ]
    assert sum(tile_sizes) == 3_000 and max(tile_sizes) < 400
    results = collect_sorted_rows(
        search(index, embeddings_df.filter("vec_id % 20 = 0"))
    )
    assert validate_and_measure_recall(results, vectors) >= 0.9
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 0] == list(
        range(3, 63, 3)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [2, -1]),
        (3, [-4, 0]),
        (3, [-3, 0]),
        (-20, [0, 0.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    rows = [*valid_rows, (None, [9, 9]), *zip(range(20, 999, 20), invalid_vectors)]
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["embeddings"])
    )
    assert collect_sorted_rows(
        search(build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"))
    ) == [
        *[(-20, 1, 1, 2.5), (-20, 2, 0, 0.0), (-20, 3, 3, 0.0), (-20, 4, 2, -0.5)],
        *[(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, -20, 0.0), (0, 4, 3, -3.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert (
        find_nearest_embeddings(
            spark, write_table(tmp_path, "embeddings", rows)
        ).count()
        == 0
    )


def test_high_recall_on_sample_embeddings(spark, sample_dir):
    ids, vectors = zip(
        *sorted(read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    assert ids == tuple(range(len(ids)))
    assert (
        validate_and_measure_recall(
            collect_sorted_rows(find_nearest_embeddings(spark, sample_dir)),
            np.array(vectors),
        )
        >= 0.9
    )
