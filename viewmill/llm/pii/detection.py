"""Two-pass PII detection over a corpus: train the span classifier, then detect and redact PII."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm.batches import annotate, map_texts, split_text_batches
from viewmill.llm.pii.labelers import LABELERS, Labeler
from viewmill.llm.pii.model import (
    FEATURES_PER_SPAN,
    SpanClassifier,
    estimate_reliabilities,
    extract_features,
    apply_labelers,
)
from viewmill.llm.pii.spans import KINDS, Candidate, Span, find_base_spans, search_texts
from viewmill.llm.tables import read_arrays, checkpoint, write_arrays
from viewmill.paths import SharedPath

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, is_base: boolean, score: double>>"


def _voted(
    batches: Iterator[pa.RecordBatch], labelers: Sequence[Labeler]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        candidates = [
            candidate
            for _, _, text_candidates in search_texts(batch["text"])
            for candidate in text_candidates
        ]
        yield pa.record_batch(
            {
                "kind": pa.array(
                    [candidate.kind for candidate in candidates], pa.string()
                ),
                "votes": pa.array(
                    [apply_labelers(candidate, labelers) for candidate in candidates],
                    pa.list_(pa.int8()),
                ),
                "features": pa.array(
                    [extract_features(candidate) for candidate in candidates],
                    pa.list_(pa.int32()),
                ),
            }
        )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def train_span_classifier(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    *,
    rows_per_pattern: int = 200,
    max_rows: int = 20_000,
) -> SpanClassifier:
    """Estimate labeler reliabilities from the votes on all candidates in ``text``, then fit the classifier.

    Only the classifier is fit on a sample, stratified so that rare vote patterns are represented: up to
    ``rows_per_pattern`` candidates per kind and vote pattern, and ``max_rows`` in total. Only this sample and the
    per-pattern counts are collected to the driver. If there are no candidates, all labelers get equal weight.
    """
    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    labeled = map_texts(
        texts,
        partial(_voted, labelers=labelers),
        "kind string, votes array<byte>, features array<int>",
    )
    sampling_hash = F.xxhash64("features")
    buckets = checkpoint(
        labeled.groupBy(
            "kind",
            "votes",
            F.pmod(sampling_hash, F.lit(rows_per_pattern)).alias("slot"),
        ).agg(
            F.count("*").alias("count"),
            F.min_by("features", sampling_hash).alias("features"),
        )
    )
    patterns = (
        buckets.groupBy("votes")
        .agg(F.sum("count").alias("count"))
        .orderBy("votes")
        .toArrow()
    )
    reliabilities = estimate_reliabilities(
        _to_matrix(patterns["votes"], len(labelers)), patterns["count"].to_numpy()
    )
    sample = buckets.orderBy("slot", "kind", "votes").limit(max_rows).toArrow()
    votes = _to_matrix(sample["votes"], len(labelers))
    features = _to_matrix(sample["features"], FEATURES_PER_SPAN)
    return SpanClassifier.train(labelers, reliabilities, votes, features)


def save_span_classifier(
    spark: SparkSession, classifier: SpanClassifier, path: str
) -> None:
    """Save a classifier to a new file. Labelers are stored by name only."""
    names = [labeler.__name__ for labeler in classifier.labelers]
    write_arrays(SharedPath(spark, path), **vars(classifier) | {"labelers": names})


def load_span_classifier(
    spark: SparkSession, path: str, labelers: Sequence[Labeler] = LABELERS
) -> SpanClassifier:
    """Load a saved classifier. ``labelers`` must match those used in training, in the same order."""
    weights = read_arrays(SharedPath(spark, path))
    names = weights.pop("labelers").tolist()
    bias = float(weights.pop("bias"))
    if names != [labeler.__name__ for labeler in labelers]:
        raise ValueError(
            f"the classifier in {path} was trained with the labelers {names}"
        )
    return SpanClassifier(tuple(labelers), bias=bias, **weights)


def _find_all_spans(
    text: str, candidates: list[Candidate], classifier: SpanClassifier, threshold: float
) -> list[Span]:
    spans = find_base_spans(text)
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    scores = classifier.scores(candidates)
    for index in np.argsort(-scores, kind="stable")[
        : np.count_nonzero(scores >= threshold)
    ]:
        kind, start, end = candidates[index][:3]
        if not covered[start:end].all():
            covered[start:end] = True
            spans.append(Span(kind, start, end, False, float(scores[index])))
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first one's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _detect(
    texts: pa.Array, classifier: SpanClassifier, threshold: float, redacted: bool
) -> list:
    spans, redacted_texts = [[]] * len(texts), []
    for row, text, candidates in search_texts(texts):
        spans[row] = _find_all_spans(text, candidates, classifier, threshold)
        if redacted and spans[row]:
            redacted_texts.append(redact(text, spans[row]))
    if not redacted:
        return [spans]
    return [
        spans,
        pc.replace_with_mask(
            texts, pa.array(map(bool, spans)), pa.array(redacted_texts, texts.type)
        ),
    ]


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    *,
    threshold: float = 0.6,
    redacted: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the PII ``spans`` found in its full ``text``. Requires no shuffle.

    Span offsets are in code points with exclusive ends, sorted by kind in ``KINDS`` order and then by start. Base
    spans are always included. A candidate is added if it scores at least ``threshold`` and isn't fully covered by
    base spans and higher-ranked candidates; score ties are broken by generation order. If ``redacted`` is True, a
    ``redacted`` column holds the text with the spans replaced by placeholders.

    Null or empty text has no spans and is unchanged by redaction. Invalid UTF-8 is decoded as replacement
    characters. Duplicate rows are preserved, and empty input produces empty output. Output columns overwrite
    ``keep`` columns of the same name.
    """
    detect = partial(
        _detect, classifier=classifier, threshold=threshold, redacted=redacted
    )
    annotation_schema = (
        f"{_SPANS_SCHEMA}, redacted string" if redacted else _SPANS_SCHEMA
    )
    return annotate(
        docs, [F.make_valid_utf8("text")], lambda: detect, annotation_schema, keep
    )
