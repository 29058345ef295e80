"""Content-defined anchors (minimizers): identical text windows get the same anchor regardless of position."""

from typing import NamedTuple

import numpy as np

from viewmill.llm.batches import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Small enough to fit in the CPU cache.
_HASH_BATCH_SIZE = 2**15

_POSITION_MASK = np.uint64(2**24 - 1)


class AnchorRuns(NamedTuple):
    """Maximal runs of consecutive windows with the same anchor hash. Positions are relative to the start of each text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


def _find_minimizers(
    data: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start of each window where the minimizer changes, with that minimizer's position and hash."""
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[step:]
        hashed_length += step
    min_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    num_candidates = window - length + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_compared += step
    window_starts = np.flatnonzero(np.append(True, min_keys[1:] != min_keys[:-1]))
    positions = (min_keys[window_starts] & _POSITION_MASK).astype(np.int64)
    return window_starts, positions, hashes[positions].view(np.int64)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, length: int
) -> AnchorRuns:
    """Assign every sliding window of ``window`` bytes in the texts to exactly one run.

    A window's anchor is its ``length``-byte substring with the smallest hash. A run is flagged as periodic if
    its anchor may occur at multiple positions within it, in which case it may contain duplicate windows.
    """
    text_indices = np.flatnonzero(np.diff(offsets) >= window)
    if not len(text_indices):
        return AnchorRuns(
            text_indices,
            text_indices,
            text_indices,
            text_indices,
            text_indices.astype(bool),
        )
    batch_results = []
    for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        window_starts, positions, hashes = _find_minimizers(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + window - 1],
            window,
            length,
        )
        batch_results.append(
            (window_starts + batch_start, positions + batch_start, hashes)
        )
    window_starts, positions, hashes = map(np.concatenate, zip(*batch_results))
    run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    is_periodic = np.maximum.reduceat(positions, run_starts) > positions[run_starts]
    window_starts = np.append(window_starts[run_starts], len(data))
    hashes = hashes[run_starts]

    # The texts were hashed as one concatenated buffer, so clip the runs to windows that lie within a single text.
    low, high = offsets[text_indices], offsets[text_indices + 1] - window + 1
    first_run = np.searchsorted(window_starts, low, "right") - 1
    run_counts = np.searchsorted(window_starts, high) - first_run
    run_indices = concat_ranges(first_run, run_counts)
    text_indices, low, high = (
        np.repeat(values, run_counts) for values in (text_indices, low, high)
    )
    start = np.maximum(window_starts[run_indices], low) - low
    end = np.minimum(window_starts[run_indices + 1], high) - low
    return AnchorRuns(
        text_indices, start, end, hashes[run_indices], is_periodic[run_indices]
    )
