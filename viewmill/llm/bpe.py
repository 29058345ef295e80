"""Byte-level BPE encoding and decoding, implemented as DuckDB queries that run inside each Spark task.

Encoding is a recursive query over one row per token position. Each iteration joins adjacent tokens to the merge
table and merges the leftmost lowest-rank pair in every word, until no mergeable pairs remain. Decoding is an
ordered aggregation of the tokens' bytes.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.llm.batches import (
    annotate,
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
)
from viewmill.llm.words import (
    ID_BYTES,
    ID_TYPE,
    EncodedWords,
    WordEncodingCache,
    take_encoded,
)

# Pre-tokenization pattern for byte-level vocabularies: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A token spans the byte range [start, stop) of its word. A merge extends the pair's right token to cover the left
# one and updates the preceding token's next_token. A word with no mergeable pair is emitted once, marked as done.
MERGE_TO_FIXPOINT_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, token, next_token, false AS done
    FROM single_bytes
    UNION ALL
    SELECT
        tokens.word,
        CASE WHEN tokens.start = chosen.stop THEN chosen.start ELSE tokens.start END,
        tokens.stop,
        CASE WHEN tokens.start = chosen.stop THEN chosen.rank ELSE tokens.token END,
        CASE WHEN tokens.stop = chosen.start THEN chosen.rank ELSE tokens.next_token END,
        chosen.word IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, min(rank) AS rank, arg_min(start, priority) AS start, arg_min(stop, priority) AS stop
        FROM (
            SELECT word, start, stop, rank, (rank::BIGINT << 32) + start AS priority
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT done
        )
        GROUP BY word
    ) AS chosen USING (word)
    WHERE NOT tokens.done AND tokens.start IS DISTINCT FROM chosen.start
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

WHOLE_WORD_TOKENS_SQL = "SELECT word, token FROM words JOIN vocabulary USING (bytes)"

# Concatenate bytes as hex strings, because a token may contain a partial UTF-8 character.
DECODE_SQL = """
SELECT unhex(string_agg(digits, '' ORDER BY place)) AS bytes, count(*) AS known
FROM ids JOIN vocabulary USING (token)
GROUP BY part
ORDER BY part
"""

_MAX_ROWS_PER_QUERY = 2**18
_IDS_PER_PART = 1024

# Merging one pair per iteration is quadratic in word length, so long words are encoded in overlapping parts.
_INITIAL_STRIDE = 48


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token, and every token pair that merges into another token. A token's ID is also its rank."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "bytes": pa.array(list(ranks), pa.binary()),
            }
        )
        return cls(
            tokens, pa.table(dict(zip(("token", "next_token", "rank"), columns)))
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries, returning the chunks and per-text chunk offsets.

    Splits occur before a space with a visible ASCII character on either side, and before a newline that follows
    such a character. Like words, chunks repeat often, and the regex only needs to run once per distinct chunk.
    """
    data, offsets = byte_view(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_chunk_boundary = is_text_boundary.copy()
    is_chunk_boundary[1:-1] |= is_visible[:-1] & (is_space[1:] | (data[1:] == 0x0A))
    is_chunk_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_text_boundary[1:-1]
    chunk_offsets = np.flatnonzero(is_chunk_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


class BpeCodec:
    """Per-task BPE encoder and decoder, backed by an in-memory DuckDB database that holds the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.tokens).project(
            "*, hex(bytes) AS digits"
        ).create("vocabulary")
        tokens = vocabulary.tokens["token"].to_numpy()
        data, offsets = byte_view(vocabulary.tokens["bytes"].combine_chunks())
        self._token_bytes = np.zeros(tokens.max() + 1, np.int64)
        self._token_bytes[tokens] = np.diff(offsets)
        is_single_byte = np.diff(offsets) == 1
        self._byte_tokens = np.zeros(256, np.int32)
        self._byte_tokens[data[offsets[:-1][is_single_byte]]] = tokens[is_single_byte]
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memo = WordEncodingCache()

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        result = self._database.sql(sql).to_arrow_table()
        for name in tables:
            self._database.unregister(name)
        return result

    def _merge(self, words: pa.Array) -> EncodedWords:
        """Run the recursive merge query on words, which must be non-empty."""
        ids = [np.empty(0, ID_TYPE)]
        token_counts = [np.empty(0, int)]
        for word_slice in slice_by_weight(
            np.diff(byte_view(words)[1]), _MAX_ROWS_PER_QUERY
        ):
            data, offsets = byte_view(words[word_slice])
            word_lengths = np.diff(offsets)
            tokens = self._byte_tokens[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            single_bytes = pa.table(
                {
                    "word": np.repeat(
                        np.arange(len(word_lengths), dtype=np.int32), word_lengths
                    ),
                    "start": concat_ranges(
                        np.zeros_like(word_lengths), word_lengths
                    ).astype(np.int32),
                    "token": tokens,
                    "next_token": next_tokens,
                }
            )
            merged = self._query(MERGE_TO_FIXPOINT_SQL, single_bytes=single_bytes)
            ids.append(merged["token"].to_numpy().astype(ID_TYPE))
            token_counts.append(np.bincount(merged["word"].to_numpy()))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(token_counts))

    def _spliced(self, word: bytes, stride: int) -> np.ndarray | None:
        """Encode overlapping parts of a word and splice them at shared tokens. Return None if adjacent parts share none.

        The result is exact: a token sequence is the encoding of its bytes whenever every adjacent pair is the
        encoding of its own bytes, and here every adjacent pair comes from a single part.
        """
        part_starts = range(0, max(1, len(word) - stride), stride)
        parts = pa.array(
            [word[start : start + 2 * stride] for start in part_starts],
            pa.large_binary(),
        ).dictionary_encode()
        ids, offsets = take_encoded(
            self._merge(parts.dictionary), parts.indices.to_numpy()
        )
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        packed_tokens = (
            byte_offsets[:-1]
            + np.repeat(part_starts - byte_offsets[offsets[:-1]], np.diff(offsets))
        ) << 32 | ids
        parts = np.split(packed_tokens, offsets[1:-1])
        splice_points = [-1]
        for left, right in pairwise(parts):
            shared = np.intersect1d(left, right, assume_unique=True)
            if not len(shared):
                return None
            splice_points.append(shared[0])
        parts_with_bounds = zip(parts, pairwise([*splice_points, len(word) << 32]))
        return np.concatenate(
            [
                part[(part >= low) & (part < high)]
                for part, (low, high) in parts_with_bounds
            ]
        ).astype(ID_TYPE)

    def _merge_long(self, word: bytes) -> np.ndarray:
        # Each retry gives the stride more divisors, so that it eventually aligns with the period of a repetitive word.
        stride, factor = _INITIAL_STRIDE, 4
        while (ids := self._spliced(word, stride)) is None:
            stride, factor = stride * factor, factor + 1
        return ids

    def _encode_words(self, words: pa.Array) -> EncodedWords:
        """Encode words by direct vocabulary lookup where possible. Merge the rest in bulk, or individually if long."""
        exact_matches = self._query(
            WHOLE_WORD_TOKENS_SQL,
            words=pa.table({"word": np.arange(len(words)), "bytes": words}),
        )
        word_lengths = np.diff(byte_view(words)[1])
        word_lengths[exact_matches["word"].to_numpy()] = 0
        is_long = word_lengths > 4 * _INITIAL_STRIDE
        short_indices = np.flatnonzero((word_lengths > 0) & ~is_long)
        long_indices = np.flatnonzero(is_long)
        short_ids, short_offsets = self._merge(words.take(short_indices))
        long_ids = [
            self._merge_long(word) for word in words.take(long_indices).to_pylist()
        ]
        ids = np.concatenate(
            [exact_matches["token"].to_numpy().astype(ID_TYPE), short_ids, *long_ids]
        )
        token_counts = [
            np.ones(len(exact_matches), int),
            np.diff(short_offsets),
            np.array([len(token_ids) for token_ids in long_ids], int),
        ]
        order = np.argsort(
            np.concatenate(
                [exact_matches["word"].to_numpy(), short_indices, long_indices]
            )
        )
        return take_encoded(
            (ids, lengths_to_offsets(np.concatenate(token_counts))), order
        )

    def _encode_chunks(self, chunks: pa.Array) -> EncodedWords:
        matches_per_chunk = [
            self._split(chunk.decode(errors="surrogateescape"))
            for chunk in chunks.to_pylist()
        ]
        words = [
            word.encode(errors="surrogateescape")
            for word in chain.from_iterable(matches_per_chunk)
        ]
        dict_encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        ids, offsets = take_encoded(
            self._encode_words(dict_encoded.dictionary), dict_encoded.indices.to_numpy()
        )
        return (
            ids,
            offsets[
                lengths_to_offsets(
                    np.array([len(matches) for matches in matches_per_chunk])
                )
            ],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into token IDs, packed as little-endian unsigned 32-bit integers."""
        chunks, text_offsets = _split_into_chunks(texts)
        ids, offsets = self._memo.look_up(chunks, self._encode_chunks)
        return to_binary_array(ids, offsets[text_offsets])

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row's token IDs into bytes. Long rows are aggregated in parts."""
        data, offsets = byte_view(encoded)
        row_offsets, remainders = np.divmod(offsets, ID_BYTES)
        if remainders.any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = data.view(ID_TYPE)
        part_offsets = np.union1d(row_offsets, np.arange(0, len(ids), _IDS_PER_PART))
        part_sizes = np.diff(part_offsets)
        decoded_parts = [pa.array([], pa.binary())]
        for part_slice in slice_by_weight(part_sizes, _MAX_ROWS_PER_QUERY):
            tokens = ids[
                part_offsets[part_slice.start] : part_offsets[part_slice.stop]
            ].astype(np.int32)
            part_indices = np.repeat(
                np.arange(part_slice.stop - part_slice.start, dtype=np.int32),
                part_sizes[part_slice],
            )
            ids_table = pa.table(
                {
                    "part": part_indices,
                    "place": np.arange(len(tokens), dtype=np.int32),
                    "token": tokens,
                }
            )
            decoded = self._query(DECODE_SQL, ids=ids_table)
            if decoded["known"].to_numpy().sum() != len(tokens):
                raise ValueError("an id is not in the vocabulary")
            decoded_parts += decoded["bytes"].chunks
        data, offsets = byte_view(pa.concat_arrays(decoded_parts))
        return to_binary_array(
            data, offsets[np.searchsorted(part_offsets, row_offsets)]
        )


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text``, returning the ``keep`` columns and ``ids``, packed as little-endian unsigned 32-bit integers.

    If ``decode`` is set, the same pass also decodes the IDs into the binary column ``decoded``. Does not shuffle or
    use special tokens. Null or empty text yields no IDs. Texts and words are never truncated, and invalid UTF-8
    round-trips unchanged. Duplicate rows are preserved, and empty input yields empty output. Output columns
    replace any ``keep`` columns with the same name.
    """

    def create_annotator():
        codec = BpeCodec(vocabulary)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)] if decode else [ids]

        return encode

    return annotate(
        docs_df,
        [F.col("text")],
        create_annotator,
        "ids binary, decoded binary" if decode else "ids binary",
        keep,
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``ids`` produced by ``encode_texts``, returning the ``keep`` columns and the ``decoded`` bytes.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary ID fails the job.
    """

    def create_annotator():
        codec = BpeCodec(vocabulary)
        return lambda ids: [codec.decode(ids)]

    return annotate(df, [F.col("ids")], create_annotator, "decoded binary", keep)
