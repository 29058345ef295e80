import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import create_df, collect_sorted_rows
from viewmill.llm.queries import group_near_duplicates
from viewmill.llm.simhash import (
    find_candidate_pairs,
    drop_near_duplicates,
    build_similarity_edges,
    near_duplicate_groups,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance: int):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    unique_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        unique_fingerprints, find_near_duplicate_pairs(unique_fingerprints, 2)
    )
    cluster_ids = {}
    for doc_id, fingerprint in sort_rows(doc_fingerprints):
        cluster_ids.setdefault(components[fingerprint], doc_id)
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", cluster_ids[components[fingerprint]])
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.fixture(scope="module")
def walks() -> list[int]:
    """Generate clusters of signed 64-bit fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < 700:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(
        {fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints}
    )


def test_count_filter_keeps_exactly_the_pairs_with_enough_matching_bytes(walks):
    zeros = np.zeros(len(walks), np.int64)
    actual = [
        pair
        for pair_indices in find_candidate_pairs(np.array(walks), zeros, zeros, 6)
        for pair in zip(*pair_indices)
    ]
    fingerprint_bytes = np.array(walks).view(np.uint8).reshape(-1, 8)
    assert actual == list(
        zip(
            *np.nonzero(
                np.triu(
                    (fingerprint_bytes[:, None] == fingerprint_bytes).sum(axis=2) >= 6,
                    1,
                )
            )
        )
    )


@pytest.mark.parametrize(
    "distance, cell_limit", [(0, 2048), (1, 3), (2, 2048), (2, 5), (3, 2048), (3, 25)]
)
def test_connected_components_match_brute_force_for_any_cell_limit(
    spark, walks, distance, cell_limit
):
    edges = collect_sorted_rows(
        build_similarity_edges(
            create_df(spark, zip(walks), "fingerprint long"), distance, cell_limit
        )
    )
    assert reference_connected_components(
        walks, edges
    ) == reference_connected_components(
        walks, find_near_duplicate_pairs(walks, distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    edges = collect_sorted_rows(
        build_similarity_edges(spark.range(2_000).toDF("fingerprint"))
    )
    assert set(reference_connected_components(range(2_000), edges).values()) == {0}
    assert len(edges) < 6 * 2_000


def test_edge_cases_and_near_duplicates_match_brute_force(spark, tmp_path):
    long_text = generate_text(20, 3_000)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " end",
        "start " + long_text,
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a b c d",
    ]
    rows = [*edge_case_rows(), (None, long_text), *enumerate(texts, 100)]
    actual = collect_sorted_rows(
        group_near_duplicates(spark, write_table(tmp_path, "documents", rows))
    )
    assert actual == brute_force_clusters(rows)
    assert [
        cluster_id for doc_id, _, cluster_id in actual if doc_id in range(100, 108)
    ] == [100] * 4 + [104, 104, 106, 107]


def test_keeps_exactly_one_complete_row_per_group(spark):
    rows = [
        *edge_case_rows(),
        *[(9, generate_text(9))] * 300,
        (None, generate_text(9)),
        (10, generate_text(9).upper()),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(docs_df))
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        -(2**63),
        1,
        4,
        5,
        6,
        6,
        9,
        2**63 - 1,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, []))
        ).count()
        == 0
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(group_near_duplicates(spark, sample_dir)) == expected
