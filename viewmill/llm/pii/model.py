"""Estimate labeler reliabilities and train a span classifier on the combined votes."""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from viewmill.llm.pii.labelers import Labeler
from viewmill.llm.pii.spans import Candidate

FEATURES_PER_SPAN = 7

_NUM_HASH_BUCKETS = 2**16

# The prior for each labeler is equivalent to 17 correct votes out of 20.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_RELIABILITY_RANGE = (0.5, 0.99)

# Soft label used when all labelers abstain. Candidate patterns are broad, so most such candidates are not PII.
_ALL_ABSTAIN_LABEL = 0.02

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.5
_L2_PENALTY = 1.0


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the PII probability for each row of votes, assuming labeler errors are independent."""
    return np.where(
        votes.any(axis=1),
        _logistic(votes @ _log_odds(reliabilities)),
        _ALL_ABSTAIN_LABEL,
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one row per vote pattern, and ``counts`` is the number of candidates with each pattern. A single
    vote gives no information about agreement, so only patterns with two or more votes are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    previous = np.zeros(votes.shape[1])
    while np.abs(reliabilities - previous).max() > 1e-6:
        soft_labels = compute_soft_labels(votes, reliabilities)
        expected_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = np.clip(
            (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes,
            *_RELIABILITY_RANGE,
        )
    return reliabilities


def apply_labelers(candidate: Candidate, labelers: Sequence[Labeler]) -> list[int]:
    return [labeler(candidate) for labeler in labelers]


def extract_features(candidate: Candidate) -> list[int]:
    """Return hashed features of the span and its context words, so the classifier can generalise beyond the labelers."""
    shape = candidate.value
    for pattern, replacement in (
        (r"[A-Z]+", "A"),
        (r"[^\W0-9A-Z_]+", "a"),
        (r"[0-9]+", "9"),
    ):
        shape = re.sub(pattern, replacement, shape)
    before = ["", "", *re.findall(r"[^\W0-9]+", candidate.before.lower())]
    after = [*re.findall(r"[^\W0-9]+", candidate.after.lower()), ""]
    features = (
        "",
        shape[:12],
        len(candidate.value) // 2,
        candidate.value[:4].lower(),
        before[-1],
        before[-2],
        after[0],
    )
    feature_keys = (
        f"{candidate.kind} {index} {feature}" for index, feature in enumerate(features)
    )
    return [zlib.crc32(key.encode()) % _NUM_HASH_BUCKETS for key in feature_keys]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a candidate's votes and hashed features."""

    labelers: tuple[Labeler, ...]
    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        labelers: Sequence[Labeler],
        reliabilities: np.ndarray,
        votes: np.ndarray,
        features: np.ndarray,
    ) -> "SpanClassifier":
        """Fit the classifier to a sample's soft labels using AdaGrad.

        Weights are regularised toward those of the label model, with a negative bias to penalise spans without
        votes. Where training data is sparse, the classifier therefore falls back to the weighted vote.
        """
        labels = compute_soft_labels(votes, reliabilities)
        dense = np.column_stack([np.ones(len(votes)), votes])
        prior = np.concatenate(
            [[-1.0], _log_odds(reliabilities), np.zeros(_NUM_HASH_BUCKETS)]
        )
        weights = prior.copy()
        squared_gradient_sum = np.ones(len(prior))
        num_dense = dense.shape[1]
        for _ in range(_TRAINING_STEPS):
            errors = (
                _logistic(
                    dense @ weights[:num_dense]
                    + weights[num_dense:][features].sum(axis=1)
                )
                - labels
            )
            sparse_gradient = np.bincount(
                features.ravel(),
                np.repeat(errors, FEATURES_PER_SPAN),
                _NUM_HASH_BUCKETS,
            )
            gradient = np.concatenate(
                [errors @ dense, sparse_gradient]
            ) + _L2_PENALTY * (weights - prior)
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        return cls(
            tuple(labelers),
            reliabilities,
            weights[1:num_dense],
            weights[num_dense:],
            float(weights[0]),
        )

    def scores(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the probability that each candidate is PII."""
        if not candidates:
            return np.empty(0)
        votes = np.array(
            [apply_labelers(candidate, self.labelers) for candidate in candidates]
        )
        features = np.array([extract_features(candidate) for candidate in candidates])
        return _logistic(
            self.bias
            + votes @ self.vote_weights
            + self.feature_weights[features].sum(axis=1)
        )
