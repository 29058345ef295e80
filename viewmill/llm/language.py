"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. The network embeds each byte, applies convolutional filters of several
widths, max-pools each filter's activations, and produces language probabilities with a softmax layer.
It is trained in NumPy on a bounded sample and applied by Spark to every window of every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm.batches import annotate, byte_view, lengths_to_offsets, concat_ranges
from viewmill.llm.tables import read_arrays, write_arrays
from viewmill.paths import SharedPath

UNDETERMINED = "und"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256

# Lowercases A to Z and maps all ASCII whitespace to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        0x20 if bytes([byte]).isspace() else bytes([byte]).lower()[0]
        for byte in range(256)
    ],
    np.int16,
)

# All filters are columns of one kernel sized for the widest. This masks the unused weights of narrower filters.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[
    :, None
] < EMBEDDING_SIZE * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)

_EXCERPT_CHARACTERS = 512
_WINDOWS_PER_BATCH = 96
_MIN_TRAINING_WINDOW = 16
_LEARNING_RATE = 0.02


def _extract_windows(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column per window, long enough for a filter to start at its last byte and padded from ``ends`` on."""
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(positions < ends, tokens.take(positions, mode="clip"), _PADDING_ID)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its labels, in alphabetical order, and network weights."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: Sequence[str], rng: np.random.Generator
    ) -> "LanguageModel":
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        num_filters = _FILTER_MASK.shape[1]
        num_classes = len(languages)
        embedding = init_normal(0.5, _PADDING_ID + 1, EMBEDDING_SIZE)
        kernel = init_normal(0.2, *_FILTER_MASK.shape) * _FILTER_MASK
        output = init_normal(0.05, num_filters, num_classes)
        return cls(
            tuple(languages),
            embedding,
            kernel,
            init_normal(0, num_filters),
            output,
            init_normal(0, num_classes),
        )

    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.kernel,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams and filter activations, both indexed by position and window."""
        ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)
        activations = (
            self.embedding.take(ngrams, axis=0).reshape(-1, len(self.kernel))
            @ self.kernel
        )
        return ngrams, activations.reshape(WINDOW_BYTES, windows.shape[1], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, _softmax(features @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        ngrams, activations = self._convolve(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        window_indices = np.arange(len(labels))
        grad_logits[window_indices, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        # Max pooling backpropagates a filter's gradient only to the n-gram with the highest activation.
        max_ngrams = ngrams[activations.argmax(axis=0), window_indices[:, None]]
        inputs = self.embedding.take(max_ngrams, axis=0).reshape(*grad_pooled.shape, -1)
        grad_kernel = np.einsum("wfi,wf->if", inputs, grad_pooled) * _FILTER_MASK
        grad_inputs = (grad_pooled[:, :, None] * self.kernel.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(max_ngrams.ravel(), grad, _PADDING_ID + 1)
                for grad in grad_inputs.T
            ],
            axis=1,
        )
        return [
            grad_embedding,
            grad_kernel,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, a byte-weighted average over all windows."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if not len(valid_rows) or not self.languages:
            return predictions, scores
        data, offsets = byte_view(texts.take(valid_rows))
        tokens = _BYTE_NORMALIZATION_TABLE.take(data)
        lengths = np.diff(offsets)
        counts = -(-lengths // WINDOW_BYTES)
        starts = np.repeat(offsets[:-1], counts) + WINDOW_BYTES * concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.repeat(offsets[1:], counts)
        batches = (
            slice(start, start + _WINDOWS_PER_BATCH)
            for start in range(0, len(starts), _WINDOWS_PER_BATCH)
        )
        window_probs = np.concatenate(
            [
                self.probabilities(_extract_windows(tokens, starts[batch], ends[batch]))
                for batch in batches
            ]
        )
        window_probs = window_probs * np.minimum(ends - starts, WINDOW_BYTES)[:, None]
        text_probs = (
            np.add.reduceat(window_probs, lengths_to_offsets(counts)[:-1])
            / lengths[:, None]
        )
        predictions[valid_rows] = np.array(self.languages, object)[
            text_probs.argmax(axis=1)
        ]
        scores[valid_rows] = np.minimum(text_probs.max(axis=1), 1)
        return predictions, scores


def train_network(
    texts: pa.Array, languages: Sequence[str], steps: int, seed: int
) -> LanguageModel:
    """Train with Adam on random windows of non-empty texts, sampling each language with equal probability."""
    rng = np.random.default_rng(seed)
    classes, labels, class_counts = np.unique(
        np.array(languages, object), return_inverse=True, return_counts=True
    )
    model = LanguageModel.untrained(classes.tolist(), rng)
    if len(classes) < 2:
        return model
    data, offsets = byte_view(texts)
    tokens = _BYTE_NORMALIZATION_TABLE.take(data)
    lengths = np.diff(offsets)
    batches = rng.choice(
        len(labels),
        (steps, _WINDOWS_PER_BATCH),
        p=1 / (class_counts[labels] * len(classes)),
    )
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in model.weights()
    ]
    for step, rows in enumerate(batches, 1):
        # Truncate some windows to simulate texts shorter than one window.
        sizes = np.minimum(
            rng.integers(_MIN_TRAINING_WINDOW, 2 * WINDOW_BYTES, len(rows)),
            lengths[rows],
        )
        starts = offsets[rows] + rng.integers(lengths[rows] - sizes + 1)
        gradients = model.gradients(
            _extract_windows(tokens, starts, starts + sizes), labels[rows]
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model.weights(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def train_language_model(
    labelled_df: DataFrame,
    *,
    rows_per_language: int = 500,
    max_rows: int = 20_000,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``; no other column is read.

    Samples up to ``rows_per_language`` distinct texts per language and ``max_rows`` in total, taking a 512-character
    excerpt from each at a random offset. Sampling uses a hash of the text, so duplicates and row order do not affect
    the model. Rows with a null language or no letters are filtered out. If no rows remain, the model has no
    languages.
    """
    text = F.col("text")
    text_hash = F.xxhash64(F.lit(seed), text)
    # Keep the text with the minimum hash per bucket, which partial aggregation finds without a count or a sort.
    bucket = F.pmod(text_hash, F.lit(rows_per_language))
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select("lang", "text", text_hash.alias("draw"))
    min_hashes = valid_df.groupBy("lang", bucket.alias("slot")).agg(
        F.min("draw").alias("draw")
    )
    sample_keys = min_hashes.orderBy("slot", "lang").limit(max_rows)
    offset = F.pmod(
        F.xxhash64("draw"),
        F.greatest(F.length(text) - _EXCERPT_CHARACTERS + 1, F.lit(1)),
    )
    excerpt = F.substring(text, offset.cast("int") + 1, _EXCERPT_CHARACTERS).alias(
        "excerpt"
    )
    sample = (
        valid_df.join(F.broadcast(sample_keys), ["lang", "draw"], "left_semi")
        .select("lang", "draw", excerpt)
        .distinct()
    )
    table = sample.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])
    return train_network(
        table["excerpt"].combine_chunks(), table["lang"].to_pylist(), steps, seed
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new file so it can be reused to classify unlabelled corpora."""
    write_arrays(SharedPath(spark, path), **vars(model))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    weights = read_arrays(SharedPath(spark, path))
    return LanguageModel(tuple(weights.pop("languages").tolist()), **weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns with ``lang_pred`` and its ``score`` from 0 to 1. Does not shuffle.

    Predictions use only ``text``, which is never truncated. A text that is null or has no letters gets ``und``
    with a score of 0, as does every text if the model has no languages. Ties go to the first language in
    alphabetical order. Duplicate rows are preserved, and empty input gives empty output. Result columns replace
    ``keep`` columns of the same name.
    """
    return annotate(
        docs,
        [F.col("text")],
        lambda: model.predict,
        "lang_pred string, score double",
        keep,
    )
