"""Near-duplicate detection using SimHash fingerprints and an inverted index of their bytes.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The index has one
posting list per byte position and value. Pairs that share at least that many lists become candidates and are
verified by Hamming distance.

A single corpus-wide index would have only 2,048 posting lists, so it is partitioned into buckets called *cells*.
Near-duplicate fingerprints match in at least 4 - d of their four 16-bit bands, and a cell holds the fingerprints
that match on one such combination of bands. A cell's fixed bytes count as matches for all of its pairs, so only
the other positions need posting lists. Identical fingerprints are indexed once. Cells that are still too large
for one task fall back to bit-flip probing, which is exact and avoids enumerating pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewmill.llm.batches import (
    annotate,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    rebatch_by_group,
)
from viewmill.llm.columns import column
from viewmill.llm.tables import checkpoint, checkpoint_with_metrics
from viewmill.llm.words import Words
from viewmill.operators.components import connected_components

HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)

_SHINGLES_PER_CHUNK = 2**16
_ENTRIES_PER_BLOCK = 2**16
_COUNTS_PER_CHUNK = 2**20


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    normalized = (
        np.insert(words.data[words.inside], lengths_to_offsets(words.lengths)[1:], 0x20)
        .tobytes()
        .lower()
    )
    word_offsets = lengths_to_offsets(words.lengths + 1)
    word_counts = words.counts()
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_idx = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_offsets[first_word_idx]
    ends = word_offsets[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    hashes = np.empty(len(first_word_idx), "<u8")
    for chunk_start in range(0, len(first_word_idx), _SHINGLES_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_CHUNK)
        shingles = [
            normalized[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)
        )
    return hashes, shingle_counts


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, shingle_counts = _hash_shingles(Words(texts), shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    majority_bits = []
    for byte_values in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T:
        byte_counts = np.bincount(
            bin_offsets + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits.append(
            2 * (byte_counts @ _BYTE_TO_BITS) > shingle_counts[:, None]
        )
    return [
        np.packbits(np.hstack(majority_bits), axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]


def fingerprint_texts(
    docs: DataFrame, shingle_words: int = 3, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and 64-bit SimHash ``fingerprint`` as a long, without a shuffle.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half the space-joined shingles, counting duplicates. A text shorter than ``shingle_words`` words is
    a single shingle. Null text and text with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return annotate(docs, [F.col("text")], lambda: compute, "fingerprint long", keep)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _cell_masks(max_distance: int) -> list[int]:
    """Return the bitmask for each combination of bands that a cell can fix."""
    band_sets = combinations(
        range(_FINGERPRINT_BYTES // 2), _FINGERPRINT_BYTES // 2 - max_distance
    )
    return [
        _to_signed_int64(sum(0xFFFF << 16 * band for band in bands))
        for bands in band_sets
    ]


def find_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, cell_ids: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries in the same cell that match in at least ``min_shared`` byte positions.

    ``cell_ids`` are zero-based, and ``masks`` marks the fixed bytes of each entry's cell. Every cell must fix the
    same number of bytes, which must be less than ``min_shared``.
    """
    num_entries = len(fingerprints)
    byte_values = (
        fingerprints.astype("<i8")
        .view(np.uint8)
        .reshape(num_entries, _FINGERPRINT_BYTES)
    )
    entry_idx, byte_idx = np.nonzero(
        masks.astype("<i8").view(np.uint8).reshape(num_entries, _FINGERPRINT_BYTES) == 0
    )
    num_free_bytes = len(entry_idx) // num_entries
    posting_keys = (
        cell_ids[entry_idx] * _FINGERPRINT_BYTES + byte_idx
    ) * 256 + byte_values[entry_idx, byte_idx]
    order = np.argsort(posting_keys, kind="stable")
    postings = entry_idx[order]
    probe_starts = np.empty(len(order), np.int64)
    probe_starts[order] = np.arange(1, len(order) + 1)
    probe_lengths = (
        np.searchsorted(posting_keys[order], posting_keys, "right") - probe_starts
    ).reshape(num_entries, num_free_bytes)
    probe_starts = probe_starts.reshape(num_entries, num_free_bytes)
    probe_counts = probe_lengths.sum(axis=1)
    for chunk in slice_by_weight(probe_counts, _COUNTS_PER_CHUNK):
        right = postings[
            concat_ranges(probe_starts[chunk].ravel(), probe_lengths[chunk].ravel())
        ]
        left = np.repeat(np.arange(chunk.start, chunk.stop), probe_counts[chunk])
        pairs, match_counts = np.unique(left * num_entries + right, return_counts=True)
        yield np.divmod(
            pairs[match_counts + _FINGERPRINT_BYTES - num_free_bytes >= min_shared],
            num_entries,
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every entry points to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_edges_by_index(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges with the same connected components as the verified pairs, at most one edge per entry."""
    for block in rebatch_by_group(
        batches, "cell", lambda batch: np.ones(batch.num_rows, int), _ENTRIES_PER_BLOCK
    ):
        fingerprints = block["fingerprint"].to_numpy()
        masks = block["mask"].to_numpy()
        cell_ids = np.unique(block["cell"].to_numpy(), return_inverse=True)[1]
        unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_fingerprints))
        for left, right in find_candidate_pairs(
            fingerprints, masks, cell_ids, _FINGERPRINT_BYTES - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            _union_sets(roots, node_ids[left[is_match]], node_ids[right[is_match]])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "a": unique_fingerprints[non_roots],
                "b": unique_fingerprints[roots[non_roots]],
            }
        )


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges by meet-in-the-middle: two fingerprints match if and only if some value is close enough to both.

    Each fingerprint probes all values within ``ceil(max_distance / 2)`` bits. All fingerprints that probe a value
    are connected to the minimum one within ``floor(max_distance / 2)`` bits of it. The number of probes per value
    is bounded by the number of bit-flip masks.
    """
    flip_masks = [
        _to_signed_int64(sum(1 << bit for bit in bits))
        for num_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(8 * _FINGERPRINT_BYTES), num_bits)
    ]
    probes = fingerprints.select(
        "fingerprint", F.explode(F.lit(np.array(flip_masks))).alias("flip")
    )
    distance = F.bit_count(F.col("flip"))
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    min_fingerprint = F.min(
        F.when(distance <= max_distance // 2, F.col("fingerprint"))
    ).over(midpoint_window)
    return probes.select(
        F.col("fingerprint").alias("a"), min_fingerprint.alias("b")
    ).filter(F.col("a") != F.col("b"))


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 2, cell_limit: int = 2048
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs of distinct fingerprints within ``max_distance``.

    Cells with more than ``cell_limit`` fingerprints use bit-flip probing. The limit does not affect the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES // 2:
        raise ValueError("max_distance must be 0 to 3")
    entries = fingerprints.select(
        "fingerprint",
        F.explode(F.lit(np.array(_cell_masks(max_distance)))).alias("mask"),
    )
    entries = entries.withColumn(
        "cell", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    cell_sizes = (
        entries.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates, metrics = checkpoint_with_metrics(
        entries.join(checkpoint(cell_sizes), "cell"), largest=F.max("size")
    )
    small_cells = (
        candidates.filter(F.col("size") <= cell_limit)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges = small_cells.mapInArrow(
        partial(_find_edges_by_index, max_distance=max_distance), "a long, b long"
    )
    if (metrics["largest"] or 0) > cell_limit:
        large_cell_fingerprints = (
            candidates.filter(F.col("size") > cell_limit)
            .select("fingerprint")
            .distinct()
        )
        edges = edges.unionByName(
            _find_edges_by_midpoint(large_cell_fingerprints, max_distance)
        )
    return edges


def _with_representatives(
    df: DataFrame, rank_col: str, max_distance: int, cell_limit: int
) -> DataFrame:
    """Add ``leader``, the minimum ``rank_col`` in each row's connected component, to a checkpointed DataFrame."""
    nodes = checkpoint(
        df.groupBy("fingerprint").agg(
            F.min(rank_col).alias("leader"), F.count("*").alias("copies")
        )
    )
    labels = connected_components(
        build_similarity_edges(nodes, max_distance, cell_limit)
    )
    labelled = nodes.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = checkpoint(
        labelled.filter(F.col("component").isNotNull() | (F.col("copies") > 1))
    )
    connected = labelled.filter(F.col("component").isNotNull())
    # Checkpointed inputs have no partitioning to preserve, so AQE can split the skewed joins of a very large group.
    min_ranks = checkpoint(
        connected.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    representatives = (
        connected.drop("leader")
        .join(min_ranks, "component")
        .unionByName(labelled.filter(F.isnull("component")))
    )
    joined = df.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined.withColumn("leader", F.coalesce("leader", rank_col))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    cell_limit: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, with no false negatives.
    Texts are never truncated. All texts with no words, including null, form one group. Duplicate rows are
    preserved. Rows with a null id join their group but do not determine ``component_id``, which is null only if
    all ids in the group are null. Empty input produces empty output. Other columns are ignored.
    """
    labelled = _with_representatives(
        checkpoint(fingerprint_texts(docs, shingle_words)),
        "doc_id",
        max_distance,
        cell_limit,
    )
    return labelled.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    cell_limit: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash of the full row.
    Fully identical rows are also deduplicated.
    """
    row_struct = F.struct(*map(column, docs.columns))
    # Spark's hash skips nulls, so add a null flag to distinguish a value in text from the same value in another column.
    row_hash = F.xxhash64(row_struct, F.isnull("text"))
    rank = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.zeroifnull("doc_id").alias("id"),
        row_hash.alias("hash"),
    )
    ranked = docs.select("text", rank.alias("rank"), row_struct.alias("row"))
    fingerprints = checkpoint(fingerprint_texts(ranked, shingle_words, keep=["rank"]))
    representatives = _with_representatives(
        fingerprints, "rank", max_distance, cell_limit
    ).filter(F.col("rank") == F.col("leader"))
    representatives, metrics = checkpoint_with_metrics(
        representatives.groupBy("rank").count(), most=F.max("count")
    )
    deduplicated = ranked.join(
        representatives.filter(F.col("count") == 1), "rank", "left_semi"
    )
    if (metrics["most"] or 0) > 1:
        exact_duplicates = ranked.join(
            representatives.filter(F.col("count") > 1), "rank", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["rank"])
        )
    return deduplicated.select("row.*")
