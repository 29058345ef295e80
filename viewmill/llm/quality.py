"""Text quality rules, applied as a short-circuiting cascade.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order of rejections
per second, each only on the texts that passed all earlier rules. The order affects the compute cost and which
rule is reported for a rejection, but never which texts are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.llm.batches import (
    annotate,
    byte_view,
    count_true_per_segment,
    split_text_batches,
)
from viewmill.llm.words import Words

NGRAM_SIZE = 8

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPERCASE_BYTES = bytes(range(0x41, 0x5B))
_NON_ASCII_LEAD_BYTES = bytes(range(0xC0, 0x100))
_NON_WHITESPACE_LEAD_BYTES = (
    bytes(range(0x80)).translate(None, _WHITE_SPACE) + _NON_ASCII_LEAD_BYTES
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _count_bytes(wanted: bytes, texts: pa.Array) -> np.ndarray:
    data, offsets = byte_view(texts)
    mask = data.tobytes().translate(bytes(byte in wanted for byte in range(256)))
    return count_true_per_segment(np.frombuffer(mask, bool), offsets)


def _count_words(texts: pa.Array) -> np.ndarray:
    return Words(texts).counts()


def _split_nonblank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the row index of each line's source text."""
    split = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    lines = split.flatten()
    is_nonblank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    return (
        lines.filter(is_nonblank),
        pc.list_parent_indices(split).filter(is_nonblank).to_numpy(),
    )


def _count_lines(texts: pa.Array) -> np.ndarray:
    return np.bincount(_split_nonblank_lines(texts)[1], minlength=len(texts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, row_indices = _split_nonblank_lines(texts)
    keys = np.sort(row_indices << 32 | lines.dictionary_encode().indices.to_numpy())
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _count_duplicate_ngram_words(texts: pa.Array) -> np.ndarray:
    """Count the words covered by duplicate n-grams in each text. Hash matches are verified to rule out collisions."""
    words = Words(texts)
    codes = words.array().dictionary_encode().indices.to_numpy().astype(np.uint64)
    row_indices = words.owners()
    num_ngrams = max(0, len(codes) - NGRAM_SIZE + 1)
    hashes = row_indices[:num_ngrams].astype(np.uint64)
    for offset in range(NGRAM_SIZE):
        hashes = hashes * _HASH_MULTIPLIER + codes[offset : offset + num_ngrams]
    starts = np.flatnonzero(
        (row_indices[:num_ngrams] == row_indices[NGRAM_SIZE - 1 :])
        & _is_duplicated(hashes)
    )
    ngram_ids = row_indices[starts]
    for offset in range(NGRAM_SIZE):
        ngram_ids = np.unique(
            ngram_ids << 32 | codes[starts + offset].astype(np.int64),
            return_inverse=True,
        )[1]
    starts = starts[_is_duplicated(ngram_ids)]
    covered = np.zeros(len(codes), bool)
    for offset in range(NGRAM_SIZE):
        covered[starts + offset] = True
    return count_true_per_segment(covered, words.bounds)


def _count_consecutive_duplicate_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    words = Words(texts)
    word_array = words.array()
    row_indices = words.owners()
    is_duplicate = pc.equal(word_array[1:], word_array[:-1]).to_numpy(
        zero_copy_only=False
    ) & (row_indices[1:] == row_indices[:-1])
    return np.bincount(row_indices[1:][is_duplicate], minlength=len(texts))


MEASURES: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "n_words": _count_words,
    "word_chars": partial(_count_bytes, _NON_WHITESPACE_LEAD_BYTES),
    "n_symbols": partial(_count_bytes, _SYMBOLS),
    "n_capitals": partial(_count_bytes, _UPPERCASE_BYTES),
    # Count every non-ASCII character as a letter to avoid penalising non-Latin scripts.
    "n_letters": partial(
        _count_bytes,
        _UPPERCASE_BYTES + _UPPERCASE_BYTES.lower() + _NON_ASCII_LEAD_BYTES,
    ),
    "n_lines": _count_lines,
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_duplicate_ngram_words,
    "n_echoes": _count_consecutive_duplicate_words,
}


class QualityRule(NamedTuple):
    """A quality filter. ``rejects`` takes one array per listed ``MEASURES`` key and returns a mask of failing texts."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


BASE_RULES = (
    QualityRule("too_few_words", ("n_words",), lambda words: words < 20),
    QualityRule(
        "repeated_phrases",
        ("n_repeat_words", "n_words"),
        lambda duplicates, words: 100 * duplicates > 30 * words,
    ),
)

RULES = (
    *BASE_RULES,
    QualityRule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    QualityRule(
        "many_symbols",
        ("n_symbols", "n_words"),
        lambda symbols, words: 100 * symbols > 10 * words,
    ),
    QualityRule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda duplicates, lines: 2 * duplicates > lines,
    ),
    QualityRule(
        "echoed_words",
        ("n_echoes", "n_words"),
        lambda duplicates, words: 100 * duplicates > 30 * words,
    ),
    QualityRule(
        "mostly_capitals",
        ("n_capitals", "n_letters"),
        lambda capitals, letters: 2 * capitals > letters,
    ),
    QualityRule(
        "few_letters",
        ("n_letters", "word_chars"),
        lambda letters, chars: 2 * letters < chars,
    ),
)


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and cost in CPU seconds per text, measured on a sample."""

    rule: QualityRule
    rejection: float
    cost: float

    @property
    def worth(self) -> float:
        return self.rejection / max(self.cost, 1e-12)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    sample_rows: int = 5000,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Profile every rule on the same sample of about ``sample_rows`` texts. Only aggregates are collected."""

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            batch_stats = []
            for index, rule in enumerate(rules):
                start_time = time.thread_time()
                rejected = int(
                    rule.rejects(
                        *(MEASURES[name](batch["text"]) for name in rule.measures)
                    ).sum()
                )
                seconds = time.thread_time() - start_time
                batch_stats.append(
                    {
                        "rule": index,
                        "texts": batch.num_rows,
                        "rejected": rejected,
                        "seconds": seconds,
                    }
                )
            yield pa.RecordBatch.from_pylist(batch_stats)

    texts = docs.select("text")
    sample = texts.sample(min(1.0, sample_rows / max(1, texts.count())), seed)
    profiled = sample.mapInArrow(
        profile_rules, "rule long, texts long, rejected long, seconds double"
    )
    aggregated = profiled.groupBy("rule").agg(
        F.sum("rejected") / F.sum("texts"), F.sum("seconds") / F.sum("texts")
    )
    stats_by_rule = {
        index: (rejection_rate, cost)
        for index, rejection_rate, cost in aggregated.collect()
    }
    return [
        RuleEstimate(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by rejections per unit cost, descending. Ties are broken by lower cost, then by input order."""
    return [
        estimate.rule
        for estimate in sorted(
            estimates, key=lambda estimate: (-estimate.worth, estimate.cost)
        )
    ]


def run_cascade(
    texts: pa.Array, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> list[np.ndarray]:
    """Return the ``report`` measures, a pass mask and each text's rejecting rule. Measures are cached per text."""
    cache = {name: np.full(len(texts), -1) for name in MEASURES}

    def get_measure(name: str, rows: np.ndarray) -> np.ndarray:
        missing = rows[cache[name][rows] < 0]
        if len(missing):
            cache[name][missing] = MEASURES[name](texts.take(missing))
        return cache[name][rows]

    all_rows = remaining_rows = np.arange(len(texts))
    rejected_by = np.full(len(texts), None, object)
    for rule in rules:
        is_rejected = rule.rejects(
            *(get_measure(name, remaining_rows) for name in rule.measures)
        )
        rejected_by[remaining_rows[is_rejected]] = rule.name
        remaining_rows = remaining_rows[~is_rejected]
    return [
        *(get_measure(name, all_rows) for name in report),
        np.isin(all_rows, remaining_rows),
        rejected_by,
    ]


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    report: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    sample_rows: int = 5000,
) -> DataFrame:
    """Order the rules by profiling a sample, then apply them to each row's full ``text``. Texts are not shuffled.

    Returns each row's ``keep`` columns; the ``MEASURES`` named in ``report``, which are also computed for
    rejected texts; ``kept``; and ``rejected_by``, the first failing rule in the cascade. Only ``rejected_by`` can
    differ between runs, because the rule order depends on timings.

    For null or empty text all measures are 0, so it fails ``too_few_words``. Tied rules keep their input order.
    Duplicate rows are preserved, and empty input produces empty output. Output columns overwrite ``keep`` columns
    of the same name.
    """
    unknown = {name for rule in rules for name in rule.measures}.union(report) - set(
        MEASURES
    )
    if unknown or not rules:
        raise ValueError(
            f"unknown measures: {sorted(unknown)}"
            if unknown
            else "there must be a rule"
        )
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_rows=sample_rows))
    annotation_schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean, rejected_by string"]
    )
    return annotate(
        docs,
        [F.col("text")],
        lambda: partial(run_cascade, rules=ordered_rules, report=report),
        annotation_schema,
        keep,
    )
