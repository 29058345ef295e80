"""Pack tokenised examples into training sequences, subject to token, segment and loss token limits.

Uses the dot-product heuristic for vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011). Each example
has a demand vector of (tokens, 1 segment, loss tokens). Among the examples that fit the current sequence, the one
whose demand has the largest dot product with the remaining capacity is added, with both normalised by the limits.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.llm.batches import (
    to_binary_array,
    flatten_struct_lists,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from viewmill.llm.tables import checkpoint
from viewmill.llm.word_tokenizer import WordTokenizer, read_tokenizer_definition
from viewmill.llm.words import ID_BYTES, Words
from viewmill.operators.running import with_preceding_aggregate

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, loss_tokens long, sequence_id long, offset long,
    ids binary, loss_mask binary
"""

_SEQUENCES_PER_BATCH = 256

# A sequence id stores the partition id in its high bits and the position within the partition in its low bits.
_POSITION_BITS = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    ``gap`` is the padding tolerance in tokens. If more space remains and no example fits, an example is split to
    fill it. If None, only examples that exceed the limits of an empty sequence are split.
    """

    tokens: int = 2048
    segments: int = 32
    loss_tokens: int = 2032
    gap: int | None = 32

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1 or (self.gap or 0) < 0:
            raise ValueError("limits must be positive, and the gap not negative")


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids, with its loss mask."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the given limits and the remainder."""
        (loss_indices,) = self.bears_loss[:max_tokens].nonzero()
        index = (
            int(loss_indices[max_loss_tokens])
            if len(loss_indices) > max_loss_tokens
            else min(max_tokens, len(self.ids))
        )
        head = Piece(
            self.doc_id,
            self.doc_tokens,
            self.start,
            self.ids[:index],
            self.bears_loss[:index],
        )
        return head, Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + index,
            self.ids[index:],
            self.bears_loss[index:],
        )


def fill_sequences(
    pool: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences, breaking ties by input order. Each piece must fit in an empty sequence."""
    pool = list(pool)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    weights = capacity**-2
    demand = np.array([piece.demand() for piece in pool], float).T.copy()
    tokens, _, loss_tokens = demand.reshape(3, len(pool))
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1]:
            scores = (remaining * weights) @ demand * pending
            feasible_scores = scores * (
                (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                piece, pending[best] = pool[best], False
            elif (
                limits.gap is not None
                and remaining[0] > limits.gap
                and remaining[2]
                and scores[best := scores.argmax()]
            ):
                piece, pool[best] = pool[best].cut(int(remaining[0]), int(remaining[2]))
                demand[:, best] = pool[best].demand()
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand()
        yield sequence


def _pack_in_pools(
    pieces: Iterator[Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack a stream one pool at a time. A pool's last sequence is rarely full, so it carries over to the next pool."""
    carryover = []
    while new_pieces := list(islice(pieces, pool_size)):
        *completed, carryover = fill_sequences(carryover + new_pieces, limits)
        yield from completed
    if carryover:
        yield carryover


def _compute_loss_mask(
    words: Words, offsets: np.ndarray, prompts: pa.Array
) -> np.ndarray:
    """Return a per-token mask that is True where the token's word starts outside all prompt spans."""
    rows, *bounds = flatten_struct_lists(prompts)
    text_starts = words.text_offsets[rows]
    text_ends = words.text_offsets[rows + 1]
    starts, ends = (
        offsets[
            np.searchsorted(
                words.starts, text_starts + np.clip(bound, 0, text_ends - text_starts)
            )
        ]
        for bound in bounds
    )
    mask = np.ones(offsets[-1], bool)
    mask[concat_ranges(starts, ends - starts)] = False
    return mask


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[Piece]:
    """Tokenise the examples and split any that exceed the sequence limits."""
    tokenizer = None
    for batch in split_text_batches(batches):
        tokenizer = tokenizer or WordTokenizer(definition)
        words = Words(batch["text"])
        ids, offsets = tokenizer(words.array())
        ends = offsets[words.bounds[1:]]
        ids = np.insert(ids, ends, end_id)
        loss_mask = np.insert(
            _compute_loss_mask(words, offsets, batch["prompts"]), ends, True
        )
        bounds = pairwise([0, *(ends + np.arange(1, len(ends) + 1)).tolist()])
        for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), bounds):
            remainder = Piece(
                doc_id, end - start, 0, ids[start:end], loss_mask[start:end]
            )
            while len(remainder.ids):
                head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield head


def _sequences_to_batch(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    doc_id, doc_tokens, start, ids, loss_masks = zip(*chain.from_iterable(sequences))
    segment_counts = np.array([len(pieces) for pieces in sequences])
    lengths = np.array([len(piece_ids) for piece_ids in ids])
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_id, pa.int64()),
            "start": np.array(start),
            "length": lengths,
            "doc_tokens": np.array(doc_tokens),
            "loss_tokens": np.array([np.count_nonzero(mask) for mask in loss_masks]),
            "sequence_id": first_id
            + np.repeat(np.arange(len(sequences)), segment_counts),
            "offset": offsets[:-1]
            - np.repeat(
                offsets[lengths_to_offsets(segment_counts)[:-1]], segment_counts
            ),
            "ids": to_binary_array(np.concatenate(ids), offsets).cast(pa.binary()),
            "loss_mask": to_binary_array(np.concatenate(loss_masks), offsets).cast(
                pa.binary()
            ),
        }
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def first_line_prompt(text: Column) -> Column:
    """Return a plain document's first line as its only prompt span, or null if the text has no newline."""
    return F.when(
        text.contains("\n"),
        F.array(_make_span(F.lit(0), F.octet_length(F.substring_index(text, "\n", 1)))),
    )


def build_conversation_examples(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    *,
    example_bytes: int = 2**20,
) -> DataFrame:
    """Build examples for ``pack_examples`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example's ``text`` has one ``role: text`` line per turn, and its ``prompts`` cover everything except the
    message text of ``trained_roles``. To bound task memory, conversations are chunked: turns that start in the same
    ``example_bytes`` range form one example, and ``part`` increases from 0 within each ``doc_id``. Chunking never
    splits or drops a turn.

    Null roles and texts are treated as empty strings, ties on ``turn`` are broken by a hash of the line, and
    duplicate turns are preserved. Turns with a null ``conv_id`` are dropped. Empty input produces empty output.
    """
    if example_bytes < 1:
        raise ValueError("example_bytes must be positive")
    role_prefix = F.make_valid_utf8(
        F.concat(F.coalesce("role", F.lit("")), F.lit(": "))
    )
    line = F.concat(
        role_prefix, F.make_valid_utf8(F.coalesce("text", F.lit(""))), F.lit("\n")
    )
    lines = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("doc_id"),
        "turn",
        line.alias("line"),
        F.xxhash64(line).alias("draw"),
        F.monotonically_increasing_id().alias("arrival"),
        F.octet_length(line).cast("long").alias("bytes"),
        F.octet_length(
            F.when(F.col("role").isin(list(trained_roles)), role_prefix).otherwise(line)
        ).alias("prompt_bytes"),
    )
    with_offsets = with_preceding_aggregate(
        checkpoint(lines),
        "before",
        F.sum,
        "bytes",
        keys=["doc_id"],
        order=["turn", "draw", "arrival"],
    )
    start = F.zeroifnull("before")
    parts = with_offsets.groupBy(
        "doc_id", F.floor(start / example_bytes).alias("part")
    ).agg(
        F.min(start).alias("origin"),
        F.sort_array(
            F.collect_list(F.struct(start.alias("start"), "line", "prompt_bytes"))
        ).alias("lines"),
    )

    def make_prompt_span(turn: Column) -> Column:
        relative_start = turn["start"] - F.col("origin")
        return _make_span(relative_start, relative_start + turn["prompt_bytes"])

    text = F.array_join("lines.line", "")
    return parts.select(
        "doc_id",
        "part",
        text.alias("text"),
        F.transform("lines", make_prompt_span).alias("prompts"),
    )


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompts: Column | None = None,
    end_id: int = 1,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and assign every token to exactly one piece of one sequence.

    ``prompts`` lists each text's byte ranges (``start``, exclusive ``end``) whose words are excluded from the loss.
    Returns one row per piece: ``doc_id``; ``start``, its token offset in the example; ``length``; ``doc_tokens``;
    ``loss_tokens``; ``sequence_id``; ``offset`` in that sequence, contiguous from 0; ``ids`` as little-endian unsigned
    32-bit integers; and ``loss_mask``, one byte per token, set to 1 if the token contributes to the loss.

    Requires no shuffle. Each task packs its own partition in ``doc_id`` order, ``pool_size`` pieces at a time,
    so task retries produce the same sequences. Sequence ids are unique but not consecutive.

    Null or empty text yields only ``end_id``, and null prompts mask nothing. Long texts are split into as many
    pieces as needed, and invalid UTF-8 is decoded as replacement characters. Duplicate rows are each packed, and a
    null ``doc_id`` is preserved. Empty input produces empty output. Other columns are ignored.
    """
    if pool_size < 1:
        raise ValueError("pool_size must be positive")
    definition = read_tokenizer_definition(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_in_pools(
            _tokenize_and_split(batches, definition, end_id, limits), limits, pool_size
        )
        next_id = TaskContext.get().partitionId() << _POSITION_BITS
        while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield _sequences_to_batch(chunk, next_id)
            next_id += len(chunk)

    prompts = (F.lit(None) if prompts is None else prompts).cast(
        "array<struct<start: long, end: long>>"
    )
    prompts = F.filter(prompts, lambda span: span["start"] < span["end"]).alias(
        "prompts"
    )
    text = F.make_valid_utf8("text").alias("text")
    examples = docs.select(text, F.col("doc_id").cast("long"), prompts)
    return map_texts(
        examples.sortWithinPartitions("doc_id", "text", "prompts"),
        pack_partition,
        _PIECE_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Aggregate pieces into one row per sequence, ready for training.

    ``ids`` and ``loss_mask`` are zero-padded to the token limit, unless the length is a power of two.
    ``segments`` lists the pieces in order and can be used to derive the attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct("offset", "doc_id", "start", "length", "ids", "loss_mask")
        )
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(limits.tokens)
        .cast("int")
    )

    def concat_and_pad(field: str, bytes_per_token: int) -> Column:
        concatenated = F.aggregate(
            "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece[field])
        )
        return F.rpad(
            concatenated, padded_length * bytes_per_token, F.lit(b"\0")
        ).alias(field)

    segments = F.transform(
        "pieces", lambda piece: piece.dropFields("ids", "loss_mask")
    ).alias("segments")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat_and_pad("ids", ID_BYTES),
        concat_and_pad("loss_mask", 1),
        segments,
    )
