"""Longest common prefix (LCP) arrays, computed from the Burrows-Wheeler transform (BWT) of a block of strings.

Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013), stopped at a threshold and
vectorized over all intervals of a level. Symbol 0 is the string terminator and matches nothing, not even another 0.
"""

import numpy as np

from viewmill.llm.batches import concat_ranges


def to_terminated_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map bytes to order-preserving symbols starting at 1, and append a 0 terminator to each string."""
    byte_to_symbol = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    return np.insert(byte_to_symbol[data], offsets[1:], 0)


def _sort_with_indices(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Sorting both in one int64 is several times faster than argsort."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, with suffixes sorted by at least their first ``depth`` symbols."""
    size = len(symbols)
    index_bits = size.bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(size, (63 - index_bits) // symbol_bits)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    ranks = np.empty(size, np.int32)
    while True:
        keys, order = _sort_with_indices(keys, index_bits)
        if prefix_length >= min(depth, size):
            return order
        ranks[order] = np.cumsum(np.append(True, keys[1:] != keys[:-1]), dtype=np.int32)
        keys = ranks.astype(np.int64) << index_bits
        keys[: size - prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


class _RunLengthBwt:
    """A run-length encoded BWT that supports vectorized backward extension of intervals."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        rows_by_symbol = np.argsort(bwt, kind="stable")
        lf_mapping = np.empty(size, np.int32)
        lf_mapping[rows_by_symbol] = np.arange(size, dtype=np.int32)

        is_run_start = np.append(True, bwt[1:] != bwt[:-1])
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], size)
        symbols = bwt[starts]
        # End of the previous run and start of the next run with the same symbol. Terminators are never extended,
        # so they get sentinel values that keep them from being the first or last run of their symbol in any interval.
        prev_ends = np.zeros(len(starts), np.int64)
        next_starts = np.full(len(starts), size)
        runs_by_symbol = np.argsort(symbols, kind="stable")
        same_symbol_indices = np.flatnonzero(np.diff(symbols[runs_by_symbol]) == 0)
        prev_runs = runs_by_symbol[same_symbol_indices]
        next_runs = runs_by_symbol[same_symbol_indices + 1]
        prev_ends[next_runs], next_starts[prev_runs] = (
            ends[prev_runs],
            starts[next_runs],
        )
        prev_ends[symbols == 0], next_starts[symbols == 0] = size, 0
        self._runs = np.stack(
            [starts, ends, lf_mapping[starts] - starts, prev_ends, next_starts], axis=1
        ).astype(np.int32)

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint row intervals of strings w to those of every left extension cw that occurs, in row order."""
        first_run = self._run_of.take(lows)
        run_counts = self._run_of.take(highs - 1) - first_run + 1
        starts, ends, lf_shifts, prev_ends, next_starts = self._runs.take(
            concat_ranges(first_run, run_counts), axis=0
        ).T
        lows = np.repeat(lows, run_counts)
        highs = np.repeat(highs, run_counts)
        new_lows = (np.maximum(starts, lows) + lf_shifts).compress(prev_ends <= lows)
        new_highs = (np.minimum(ends, highs) + lf_shifts).compress(next_starts >= highs)
        return np.sort(new_lows), np.sort(new_highs)


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each BWT row's longest common prefix length with the previous row, capped at ``max_lcp``.

    The result has an extra trailing 0 for the row after the last. Level n of the search holds the intervals of
    strings of length n + 1, so a boundary first visited as the end of such an interval has an LCP of exactly n.
    Boundaries not visited before level ``max_lcp`` have an LCP of at least ``max_lcp``.
    """
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[0] = 0
    symbol_counts = np.bincount(bwt)
    boundaries = np.unique(
        np.concatenate([np.arange(symbol_counts[0] + 1), np.cumsum(symbol_counts)])
    ).astype(np.int32)
    lows, highs = boundaries[:-1], boundaries[1:]
    run_length_bwt = _RunLengthBwt(bwt)
    for length in range(max_lcp):
        is_unvisited = lcp.take(highs) == max_lcp
        lows = lows.compress(is_unvisited)
        highs = highs.compress(is_unvisited)
        if not len(highs):
            break
        lcp[highs] = length
        lows, highs = run_length_bwt.extend(lows, highs)
    return lcp


def flag_repeated_substrings(symbols: np.ndarray, length: int) -> np.ndarray:
    """Flag each position that starts a ``length``-symbol substring that lies within one string and occurs elsewhere."""
    suffix_array = build_suffix_array(symbols, length)
    matches_previous = compute_bounded_lcp(symbols[suffix_array - 1], length) == length
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = matches_previous[:-1] | matches_previous[1:]
    return is_repeated
