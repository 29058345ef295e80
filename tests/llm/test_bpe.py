import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows
from viewmill.llm.bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    Vocabulary,
    decode_ids,
    encode_texts,
)
from viewmill.llm.queries import encode_documents
from viewmill.llm.tables import BYTE_RANKS, tokenizer_file
from viewmill.llm.words import WordEncodingCache

FRAGMENTS = [*"aé🙂7'. \n\t\xa0\x85\x1c\0", "the", "日本", "'s", "'ll", "  "]


def make_reference_encoder(vocabulary: Vocabulary):
    ranks = dict(
        zip(
            vocabulary.tokens["bytes"].to_pylist(),
            vocabulary.tokens["token"].to_pylist(),
        )
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_file(BYTE_RANKS))


@pytest.fixture(scope="module")
def codec(vocabulary) -> BpeCodec:
    return BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    return make_reference_encoder(vocabulary)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=5, max_size=20
    )
)
@settings(deadline=None, database=None, max_examples=50)
def test_encoding_matches_tiktoken_and_round_trips(codec, ids_of, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [ids_of(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_words_match_tiktoken(codec, ids_of):
    letters = "".join(random.Random(0).choices("etaoinshré", k=20_000))
    texts = [
        "a" * 100_001,
        " " * 3_000 + "x",
        "x" + "-" * 9_999,
        "abc" * 3_000,
        "hello" * 999,
        "日" * 2_000,
        letters,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [ids_of(text) for text in texts]


def test_merges_leftmost_lowest_rank_pair_first_and_skips_merges_for_whole_tokens():
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"xyz"]
    vocabulary = Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    encoded = (
        BpeCodec(vocabulary).encode(pa.array(["abc", "aaa", "xyz", "xyzx"])).to_pylist()
    )
    tokenized = [
        b"|".join(tokens[token_id] for token_id in np.frombuffer(ids, "<u4"))
        for ids in encoded
    ]
    assert tokenized == [b"a|bc", b"aa|a", b"xyz", b"x|y|z|x"]


def test_invalid_utf8_round_trips_and_invalid_ids_raise(codec):
    # Synthetic input that is deliberately not valid UTF-8.
    invalid_texts = [b"caf\xe9 \xff\xfe", None]
    assert codec.decode(codec.encode(pa.array(invalid_texts))).to_pylist() == [
        invalid_texts[0],
        b"",
    ]
    for ids in (b"\x01\x00\x00", np.array([5, 60_000], "<u4").tobytes(), b"\xff" * 4):
        with pytest.raises(ValueError):
            codec.decode(pa.array([ids]))


def test_word_is_encoded_once_until_cache_is_full():
    encoder_calls = []

    def encode_as_lengths(words: pa.Array):
        encoder_calls.append(words.to_pylist())
        return np.array([len(word) for word in encoder_calls[-1]]), np.arange(
            len(words) + 1
        )

    cache = WordEncodingCache(capacity=50)
    for words in ([b"a", b"bb", b"a"], [b"bb", b"c" * 40], [b"a"]):
        assert cache.look_up(pa.array(words, pa.large_binary()), encode_as_lengths)[
            0
        ].tolist() == [len(word) for word in words]
    assert encoder_calls == [[b"a", b"bb"], [b"c" * 40], [b"a"]]


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, ids_of):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows())
    ).coalesce(2)
    decoded_df = decode_ids(
        encode_texts(docs, vocabulary, keep=docs.columns),
        vocabulary,
        keep=["doc_id", "ids"],
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, ids_of(text), (text or "").encode())
        for doc_id, text in edge_case_rows()
    )
    assert "Exchange" not in get_query_plan(decoded_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        encode_texts(create_documents_df(spark, []), vocabulary, decode=True).count()
        == 0
    )


def test_sample_documents_match_tiktoken(spark, sample_dir, ids_of):
    expected = [
        (
            doc_id,
            len(ids := ids_of(text)) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(encode_documents(spark, sample_dir)) == sorted(expected)
