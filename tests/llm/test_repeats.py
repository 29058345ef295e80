import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from viewmill.llm import bwt, repeats
from viewmill.llm.anchors import find_anchor_runs
from viewmill.llm.batches import byte_view
from viewmill.llm.queries import remove_repeated_passages
from viewmill.llm.repeats import remove_duplicate_substrings

TEXTS = st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6)


def sliding_windows(text: bytes, length: int) -> list[memoryview]:
    return [
        memoryview(text)[offset : offset + length]
        for offset in range(len(text) - length + 1)
    ]


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, byte count, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, length)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(sliding_windows(text, length)):
            if window_counts[hash(window)] > 1:
                duplicate_mask[offset : offset + length] = True
        spans = [
            list(match.span())
            for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return sort_rows(results)


def run_remove_repeats(docs_df, length: int, **options) -> list[tuple]:
    spans = F.transform("removed", lambda span: F.array(span.start, span.end))
    return collect_sorted_rows(
        remove_duplicate_substrings(docs_df, length, **options).select(
            "doc_id", "n_bytes", spans, "kept_bytes"
        )
    )


@given(TEXTS, st.integers(1, 45))
@settings(deadline=None, database=None, max_examples=300)
def test_bounded_lcp_matches_brute_force(texts, limit):
    texts = [*texts, texts[0], texts[-1][1:]]
    symbols = bwt.to_terminated_symbols(*byte_view(pa.array(texts)))
    lcp = bwt.compute_bounded_lcp(
        symbols[bwt.build_suffix_array(symbols, limit) - 1], limit
    )
    suffixes = sorted(
        text[offset:] for text in texts for offset in range(len(text) + 1)
    )
    assert lcp.tolist() == [
        0,
        *(min(limit, len(commonprefix(pair))) for pair in pairwise(suffixes)),
        0,
    ]


@pytest.mark.parametrize("length", [1, 4, 12])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(length):
    texts = [
        b"",
        b"short",
        b"ab" * 40,
        generate_text(1, 9_000).encode(),
        b"x" * 30,
        generate_text(1, 8_000).encode(),
    ]
    anchor_by_window, positions = {}, []
    for text_index, start, end, anchor, _ in zip(
        *find_anchor_runs(*byte_view(pa.array(texts)), 12, length)
    ):
        positions += [(text_index, offset) for offset in range(start, end)]
        assert all(
            anchor_by_window.setdefault(texts[text_index][offset : offset + 12], anchor)
            == anchor
            for offset in range(start, end)
        )
    assert positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(100)[:200]
    split_passage = generate_text(101)[:300]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"<{generate_text(102)[:199]}>",
        f"[{generate_text(102)[:199]}]",
        split_passage[:150],
        split_passage[150:],
        split_passage,
        "z" * 200,
        "y" * 201,
        "abc" * 20_000,
        f"{generate_text(103)} and again {generate_text(103)}",
        generate_text(8, 30_000)[5_000:90_000].replace("edly", "EDLY", 20),
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    assert run_remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows)), 200
    ) == brute_force_dedup(rows, 200)


def test_two_letter_alphabet_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(150)
    ]
    assert run_remove_repeats(
        create_documents_df(spark, rows), 16, block_bytes=512
    ) == brute_force_dedup(rows, 16)


def test_frequent_passage_is_split_across_blocks_and_matches_brute_force(
    spark, monkeypatch
):
    grouped_dfs = []
    original_group_fn = repeats._in_small_groups
    monkeypatch.setattr(
        repeats,
        "_in_small_groups",
        lambda *args: grouped_dfs.append(original_group_fn(*args)) or grouped_dfs[0],
    )
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {generate_text(-1_000)} {generate_text(1_001 + doc_id, 30)}",
        )
        for doc_id in range(300)
    ]
    assert run_remove_repeats(
        create_documents_df(spark, rows), 200, block_bytes=2_000
    ) == brute_force_dedup(rows, 200)
    group_sizes_df = grouped_dfs[0].groupBy("group").agg(F.sum(F.length("text")))
    assert max(size for _, size in collect_sorted_rows(group_sizes_df)) <= 2_000


def test_drops_partial_utf8_characters_and_preserves_extra_columns(spark):
    # In UTF-8, ä and ö share their first byte, and é and ũ share their last byte.
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(1, "oneé shared passage ätwo"), (2, "threeũ shared passage öfour")]
        )
    )
    deduplicated_df = remove_duplicate_substrings(
        docs_df.withColumn("n_bytes", F.lit(-1)),
        10,
        keep=["doc_id", "n_bytes", *CONFLICTING_COLUMNS],
    )
    assert deduplicated_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "removed",
        "kept_bytes",
        "kept_text",
    ]
    assert collect_sorted_rows(
        deduplicated_df.select("kept_bytes", "kept_text", "group")
    ) == [
        (b"one\xc3\xa4two", "onetwo", "extra"),
        (b"three\xc5\xb6four", "threefour", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert collect_sorted_rows(remove_repeated_passages(spark, sample_dir)) == expected
