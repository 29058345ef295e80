import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan, collect_sorted_rows
from viewmill.llm.packing import (
    SequenceLimits,
    Piece,
    build_conversation_examples,
    fill_sequences,
    first_line_prompt,
    pack_examples,
    build_padded_sequences,
)
from viewmill.llm.queries import pack_documents
from viewmill.llm.tables import WORD_TOKENIZER, read_table, tokenizer_file
from viewmill.llm.word_tokenizer import WordTokenizer, read_tokenizer_definition

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

FRAGMENTS = [*"JsÉéßİЯ7.,!'=\u030c\u0338\xa0", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def word_tokenizer(path) -> WordTokenizer:
    return WordTokenizer(read_tokenizer_definition(path))


def example(doc_id: int, n_tokens: int, prompt: int = 0) -> Piece:
    return Piece(
        doc_id, n_tokens, 0, np.arange(n_tokens), np.arange(n_tokens) >= prompt
    )


def get_packing_layout(
    pool: list[Piece], limits: SequenceLimits
) -> list[list[tuple[int, int]]]:
    return [
        [(piece.doc_id, len(piece.ids)) for piece in pieces]
        for pieces in fill_sequences(pool, limits)
    ]


def assert_within_limits(pieces: list, limits: SequenceLimits) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert n_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return len(sequences)


def test_pairs_loss_heavy_example_with_prompt_heavy_example():
    pool = [
        example(0, 5),
        example(1, 5),
        example(2, 5, prompt=4),
        example(3, 5, prompt=4),
    ]
    assert get_packing_layout(pool, SequenceLimits(10, 4, 6, gap=None)) == [
        [(0, 5), (2, 5)],
        [(1, 5), (3, 5)],
    ]


def test_prefers_largest_dot_product_over_longest_example():
    pool = [example(0, 7, prompt=6), example(1, 6)]
    assert get_packing_layout(pool, SequenceLimits(10, 4, 10, gap=None)) == [
        [(1, 6)],
        [(0, 7)],
    ]


def test_splits_example_only_when_gap_exceeds_limit():
    pool = [example(0, 7), example(1, 7)]
    assert get_packing_layout(pool, SequenceLimits(10, 4, 10, gap=3)) == [
        [(0, 7)],
        [(1, 7)],
    ]
    assert get_packing_layout(pool, SequenceLimits(10, 4, 10, gap=2)) == [
        [(0, 7), (1, 3)],
        [(1, 4)],
    ]


@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(1, 12))),
    st.sampled_from([None, 0, 3]),
)
@settings(deadline=None, database=None)
def test_respects_limits_and_preserves_all_tokens(sizes, gap):
    pool = [
        example(doc_id, prompt_tokens + loss_tokens, prompt_tokens)
        for doc_id, (prompt_tokens, loss_tokens) in enumerate(sizes)
    ]
    sequences = list(fill_sequences(pool, SequenceLimits(20, 3, 12, gap)))
    assert all(
        (np.sum([piece.demand() for piece in pieces], axis=0) <= (20, 3, 12)).all()
        for pieces in sequences
    )
    packed_tokens = [
        (piece.doc_id, token)
        for pieces in sequences
        for piece in pieces
        for token in piece.ids
    ]
    assert sorted(packed_tokens) == [
        (piece.doc_id, token) for piece in pool for token in piece.ids
    ]


@given(
    words=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=4).map("".join),
        min_size=20,
    )
)
@settings(deadline=None, database=None)
def test_per_word_tokenization_matches_full_text_tokenization(
    word_tokenizer, ids_of, words
):
    ids, offsets = word_tokenizer(pa.array(words, pa.large_binary()))
    assert [*ids, 1] == ids_of(" ".join(words))
    assert np.diff(offsets).tolist() == [len(ids_of(word)) - 1 for word in words]


def test_packs_edge_case_rows_without_dropping_tokens(spark, path, ids_of):
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=100)
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows())
    ).coalesce(2)
    pieces = pack_examples(
        docs, path, limits, prompts=first_line_prompt(F.col("text")), pool_size=7
    ).collect()
    assert_within_limits(pieces, limits)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in edge_case_rows()]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_masks_prompt_from_loss_and_pads_unless_length_is_power_of_two(
    spark, path, ids_of
):
    docs = create_documents_df(spark, [(1, "one two\nthree"), (2, "one two")]).coalesce(
        1
    )
    limits = SequenceLimits(tokens=6, gap=None)
    pieces_df = pack_examples(
        docs, path, limits, prompts=first_line_prompt(F.col("text"))
    )
    sequences = (
        build_padded_sequences(pieces_df, limits).orderBy(F.desc("n_tokens")).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        ids_of("one two three"),
        ids_of("one two") + [0, 0, 0],
    ]
    assert [list(row.loss_mask) for row in sequences] == [
        [0, 0, 1, 1],
        [1, 1, 1, 0, 0, 0],
    ]


def test_only_assistant_responses_contribute_to_loss(spark, path, ids_of):
    # Synthetic chat turns.
    messages = [
        ("user", "é one"),
        ("assistant", "two three"),
        (None, None),
        ("assistant", "four"),
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(messages)][::-1] + [
        (None, 0, "user", "stray")
    ]
    turns_df = create_df(spark, rows, TURN_SCHEMA)
    examples_df = build_conversation_examples(with_conflicting_columns(turns_df))
    (piece,) = pack_examples(examples_df, path, prompts=F.col("prompts")).collect()
    ids = np.frombuffer(piece.ids, "<u4")
    assert ids.tolist() == ids_of("user: é one assistant: two three : assistant: four")
    assert ids[np.frombuffer(piece.loss_mask, bool)].tolist() == ids_of(
        "two three four"
    )


def test_splits_long_conversation_into_examples_without_dropping_turns(spark):
    # Synthetic chat turns, with the last one duplicated many times.
    rows = [
        (7, turn, ("user", "assistant")[turn % 2], f"é {turn}") for turn in range(200)
    ]
    rows += rows[-1:] * 300
    turns_df = create_df(spark, rows[::-1], TURN_SCHEMA)
    examples = (
        build_conversation_examples(turns_df, example_bytes=500)
        .orderBy("part")
        .collect()
    )
    assert "".join(example.text for example in examples) == "".join(
        f"{role}: {text}\n" for *_, role, text in rows
    )
    for example in examples:
        text_bytes = example.text.encode()
        prompts = [text_bytes[start:end].decode() for start, end in example.prompts]
        assert prompts == [
            line if "user" in line else "assistant: "
            for line in example.text.splitlines(True)
        ]
        assert len(text_bytes) < 520
    assert build_conversation_examples(create_df(spark, [], TURN_SCHEMA)).count() == 0


def test_sequence_count_for_sample_conversations_is_near_lower_bound(
    spark, sample_dir, path
):
    examples_df = build_conversation_examples(
        read_table(spark, sample_dir, "conversations")
    ).coalesce(1)
    limits = SequenceLimits(tokens=2048, segments=6, loss_tokens=1024, gap=None)
    pieces = pack_examples(
        examples_df, path, limits, prompts=F.col("prompts")
    ).collect()
    total_demand = np.sum(
        [(piece.length, 1, piece.loss_tokens) for piece in pieces], axis=0
    )
    assert assert_within_limits(pieces, limits) <= 1.2 * max(
        total_demand / (2048, 6, 1024)
    )


def test_packing_ignores_row_order_and_does_not_shuffle(spark, path):
    rows = [(doc_id, generate_text(doc_id % 9)) for doc_id in range(40)]
    forward_df, reversed_df = (
        pack_examples(create_documents_df(spark, input_rows).coalesce(1), path)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)
    assert "Exchange" not in get_query_plan(forward_df)


def test_empty_input_returns_no_rows(spark, path):
    assert pack_examples(create_documents_df(spark, []), path).count() == 0


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        pack_examples(
            create_documents_df(spark, []), tokenizer_file("byte_bpe_50k.json")
        )


def test_packs_sample_documents_with_little_padding(spark, sample_dir, ids_of):
    pieces = pack_documents(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]],
                "<u4",
            )
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    max_partial_sequences = spark.sparkContext.defaultParallelism
    assert (
        assert_within_limits(pieces, SequenceLimits())
        <= 1.01 * packed_counts.total() / 2048 + max_partial_sequences
    )
