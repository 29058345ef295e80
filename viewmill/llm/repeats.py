"""Exact substring deduplication across a corpus, using one suffix array per block of related text.

A *window* is a substring of ``min_bytes`` bytes. The corpus is too large to index on one machine, so windows are
partitioned by content alone, which colocates identical windows in the same block:

1. Consecutive windows with the same anchor (see ``anchors``) form a *run*. A window whose anchor occurs only once
   in the corpus cannot be a duplicate.
2. All runs of an anchor are assigned to the *group* of one text section containing that anchor. This keeps the
   runs of a copied passage together as one *segment* (a row of ``stretches``). Identical segments are collapsed
   into one row with a count.
3. A group that exceeds the block size is split using progressively longer anchors, up to the full window.
4. Each block gets a suffix array and a Burrows-Wheeler transform. Interval expansion (see ``bwt``) computes the
   longest common prefixes up to ``min_bytes``, which distinguish duplicate windows from unique ones.

Hashes are only used for partitioning. Matching compares bytes, so anchor collisions cost time but never change
the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.llm import bwt
from viewmill.llm.anchors import find_anchor_runs
from viewmill.llm.batches import (
    annotate,
    to_binary_array,
    byte_view,
    flatten_struct_lists,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    split_text_batches,
    rebatch_by_group,
)
from viewmill.llm.columns import column
from viewmill.llm.tables import (
    get_shuffle_partitions,
    checkpoint,
    checkpoint_with_metrics,
)
from viewmill.operators.joins import broadcast_if_small

_ADDED_COLUMNS_SCHEMA = "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"

# Join key that distinguishes rows even with null or duplicate ids. Rows matching on both hashes get the same result.
_ROW_KEY = ["id_hash", "text_hash"]

_RUN_SCHEMA = "id_hash long, text_hash long, start long, end long, anchor long, is_periodic boolean"
_SEGMENT_SCHEMA = (
    "text binary, group long, copies long, id_hash long, text_hash long, start long"
)
_WINDOW_RANGE_SCHEMA = "id_hash long, text_hash long, start long, end long"

_SECTION_BYTES = 4096

# An anchor with more runs than this gets its own group, to avoid skewing a section's group.
_FREQUENT_ANCHOR_THRESHOLD = 64

# Runs shrink by this factor each time an oversized group is split.
_SPLIT_FACTOR = 6


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, from a third of a window (selective, with long runs) to the full window."""
    lengths = [max(1, window // 3)]
    while lengths[-1] < window:
        lengths.append(window - (window - lengths[-1]) // _SPLIT_FACTOR)
    return lengths


def _runs(
    batches: Iterator[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        runs = find_anchor_runs(*byte_view(batch["text"]), window, length)._asdict()
        row_idx = runs.pop("text")
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in _ROW_KEY} | runs
        )


def _find_candidate_runs(texts: DataFrame, window: int, length: int) -> DataFrame:
    """Return each row's sorted ``runs`` whose anchors occur more than once, tagged with their group."""
    runs = checkpoint(
        map_texts(texts, partial(_runs, window=window, length=length), _RUN_SCHEMA)
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum(F.when(F.col("is_periodic"), 2).otherwise(1)).alias("seen"),
        F.min(F.xxhash64(*_ROW_KEY, F.floor(F.col("start") / _SECTION_BYTES))).alias(
            "section"
        ),
    )
    group = F.when(
        F.col("seen") <= _FREQUENT_ANCHOR_THRESHOLD, F.col("section")
    ).otherwise(F.col("anchor"))
    # Checkpointing drops this side's partitioning, so AQE can split the skewed join on a hot anchor.
    anchor_groups = checkpoint(
        anchor_stats.filter(F.col("seen") > 1).select("anchor", group.alias("group"))
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "end", "group")))
    return checkpoint(
        runs.join(anchor_groups, "anchor")
        .groupBy(*_ROW_KEY)
        .agg(sorted_runs.alias("runs"))
    )


def _slice_segments(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    group: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Slice out the segments covering the given window ranges, capping each at about two sections."""
    max_windows = 2 * _SECTION_BYTES
    num_parts = -((start - end) // max_windows)
    start = np.repeat(start, num_parts) + max_windows * concat_ranges(
        np.zeros_like(num_parts), num_parts
    )
    row_idx, end, group = (
        np.repeat(values, num_parts) for values in (row_idx, end, group)
    )
    lengths = np.minimum(end - start, max_windows) + window - 1
    data, offsets = byte_view(batch["text"])
    text = to_binary_array(
        data.take(concat_ranges(offsets[row_idx] + start, lengths)),
        lengths_to_offsets(lengths),
    )
    source_cols = {name: batch[name].take(row_idx) for name in ("copies", *_ROW_KEY)}
    start = batch["start"].to_numpy()[row_idx] + start
    return pa.record_batch(
        {"text": text.cast(pa.binary()), "group": group, **source_cols, "start": start}
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 2**19):
        row_idx, start, end, group = flatten_struct_lists(batch["runs"])
        is_continuation = (
            (row_idx[1:] == row_idx[:-1])
            & (start[1:] == end[:-1])
            & (group[1:] == group[:-1])
        )
        is_first = np.append(True, ~is_continuation)
        is_last = np.append(~is_continuation, True)
        yield _slice_segments(
            batch,
            row_idx[is_first],
            start[is_first],
            end[is_last],
            group[is_first],
            window,
        )


def _regroup_segments(
    batches: Iterator[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 2**16):
        runs = find_anchor_runs(*byte_view(batch["text"]), window, length)
        yield _slice_segments(
            batch, runs.text, runs.start, runs.end, runs.anchor, window
        )


def _deduplicate_segments(stretches: DataFrame) -> DataFrame:
    """Collapse identical segments into one row. The source key and offset are only valid when ``copies`` is 1."""
    source_cols = [F.min(name).alias(name) for name in (*_ROW_KEY, "start")]
    return checkpoint(
        stretches.groupBy("text", "group").agg(
            F.sum("copies").alias("copies"), *source_cols
        )
    )


def _in_small_groups(
    stretches: DataFrame, window: int, lengths: Sequence[int], block_bytes: int
) -> DataFrame:
    """Deduplicate segments and split groups larger than ``block_bytes``, preserving all windows."""
    stretches = _deduplicate_segments(stretches)
    finalized_dfs = []
    for length in lengths:
        sizes = stretches.groupBy("group").agg(F.sum(F.length("text")).alias("bytes"))
        oversized_groups, metrics = checkpoint_with_metrics(
            sizes.filter(F.col("bytes") > block_bytes), groups=F.count("*")
        )
        if not metrics["groups"]:
            break
        oversized_groups = broadcast_if_small(oversized_groups)
        finalized_dfs.append(stretches.join(oversized_groups, "group", "left_anti"))
        to_split = stretches.join(oversized_groups, "group", "left_semi").select(
            stretches.columns
        )
        stretches = _deduplicate_segments(
            to_split.mapInArrow(
                partial(_regroup_segments, window=window, length=length),
                _SEGMENT_SCHEMA,
            )
        )
    return reduce(DataFrame.unionByName, finalized_dfs, stretches)


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that occur only once. Segments with multiple copies have no unique windows."""
    for block in rebatch_by_group(
        batches,
        "group",
        lambda batch: pc.binary_length(batch["text"]).to_numpy(),
        block_bytes,
    ):
        groups = block["group"].to_numpy()
        block = block.filter(np.isin(groups, groups[block["copies"].to_numpy() == 1]))
        if not block.num_rows:
            continue
        data, offsets = byte_view(block["text"])
        is_repeated = bwt.flag_repeated_substrings(
            bwt.to_terminated_symbols(data, offsets), window
        )
        segment_starts = offsets[:-1] + np.arange(block.num_rows)
        is_single_copy = block["copies"].to_numpy() == 1
        is_candidate = np.zeros(len(is_repeated), bool)
        is_candidate[
            concat_ranges(
                segment_starts[is_single_copy],
                np.diff(offsets)[is_single_copy] - window + 1,
            )
        ] = True
        start, end = find_true_runs(is_candidate & ~is_repeated)
        row_idx = np.searchsorted(segment_starts, start, "right") - 1
        shift = (block["start"].to_numpy() - segment_starts)[row_idx]
        source_cols = {name: block[name].take(row_idx) for name in _ROW_KEY}
        yield pa.record_batch(
            source_cols | {"start": start + shift, "end": end + shift}
        )


def _coverage_mask(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by the given disjoint ranges."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[start] += 1
    deltas[end] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)


def _drop_partial_characters(
    data: np.ndarray, keep_mask: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a copy of ``keep_mask`` that excludes the remaining bytes of partially removed UTF-8 characters."""
    is_continuation = (data & 0xC0) == 0x80
    is_continuation[offsets[offsets < len(data)]] = False
    continuation_idx = np.flatnonzero(is_continuation)
    keep_mask = keep_mask.copy()
    for _ in range(3):
        split_idx = continuation_idx[
            keep_mask[continuation_idx] != keep_mask[continuation_idx - 1]
        ]
        keep_mask[split_idx] = keep_mask[split_idx - 1] = False
    return keep_mask


def _filter_bytes(
    data: np.ndarray, keep_mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[keep_mask], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


def _remove_repeated_bytes(
    texts: pa.Array, candidates: pa.Array, unmatched: pa.Array, window: int
) -> list:
    data, offsets = byte_view(texts)

    def build_window_mask(spans: pa.Array) -> np.ndarray:
        row_idx, start, end, *_ = flatten_struct_lists(spans)
        return _coverage_mask(
            len(data), offsets[row_idx] + start, offsets[row_idx] + end
        )

    start, end = find_true_runs(
        build_window_mask(candidates) & ~build_window_mask(unmatched)
    )
    end = end + window - 1
    row_idx = np.searchsorted(offsets, start, "right") - 1
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (row_idx[1:] != row_idx[:-1]) | (start[1:] > end[:-1])
    row_idx, start, end = (
        row_idx[is_boundary[:-1]],
        start[is_boundary[:-1]],
        end[is_boundary[1:]],
    )
    spans = pa.StructArray.from_arrays(
        [start - offsets[row_idx], end - offsets[row_idx]], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(len(offsets))).astype(np.int32), spans
    )
    keep_mask = ~_coverage_mask(len(data), start, end)
    text = _filter_bytes(
        data, _drop_partial_characters(data, keep_mask, offsets), offsets
    ).view(pa.large_string())
    return [
        np.diff(offsets),
        removed_spans,
        _filter_bytes(data, keep_mask, offsets),
        text,
    ]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = 2**20
) -> DataFrame:
    """Remove from ``text`` every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Substrings are matched as UTF-8 bytes against the original input. They may overlap but never span documents.
    All occurrences are removed, including the first. Returns the ``keep`` columns of every row, plus:

    - ``n_bytes``: the length of the original text;
    - ``removed``: the maximal removed spans, as end-exclusive byte offsets;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining text, excluding partially removed characters.

    Null text is treated as empty. Duplicate rows count as copies of each other, and null or duplicate ``doc_id``
    values are supported. Empty input produces empty output. Output columns overwrite ``keep`` columns of the same
    name. A task holds either one text or one block of ``block_bytes`` at a time, with a block using about 60 bytes
    of memory per input byte. Long texts are indexed across multiple blocks.
    """
    if not 2 <= min_bytes <= block_bytes:
        raise ValueError("min_bytes must be at least 2 and at most block_bytes")
    first_length, *split_lengths = _anchor_lengths(min_bytes)
    keyed_docs = docs.select(
        F.col("text"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
        F.struct(*map(column, keep)).alias("kept"),
    )
    texts = keyed_docs.drop("kept")
    candidates = _find_candidate_runs(texts, min_bytes, first_length)

    candidate_docs = texts.join(candidates, _ROW_KEY).select(
        "text",
        *_ROW_KEY,
        "runs",
        F.lit(1).cast("long").alias("copies"),
        F.lit(0).cast("long").alias("start")
    )
    segments = map_texts(
        candidate_docs, partial(_extract_segments, window=min_bytes), _SEGMENT_SCHEMA
    )
    unique_windows = checkpoint(
        _in_small_groups(segments, min_bytes, split_lengths, block_bytes)
        .repartition(get_shuffle_partitions(docs), "group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_find_unique_windows, window=min_bytes, block_bytes=block_bytes),
            _WINDOW_RANGE_SCHEMA,
        )
        .groupBy(*_ROW_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("unmatched"))
    )
    joined = keyed_docs.join(
        checkpoint(candidates.join(unique_windows, _ROW_KEY, "left")), _ROW_KEY, "left"
    )
    input_cols = [F.col("text"), F.col("runs"), F.col("unmatched")]
    passthrough_cols = {name: F.col("kept")[name] for name in keep}
    return annotate(
        joined,
        input_cols,
        lambda: partial(_remove_repeated_bytes, window=min_bytes),
        _ADDED_COLUMNS_SCHEMA,
        passthrough_cols,
    )
