"""Scan a tile of vectors a few dimensions at a time, pruning distant candidates early.

After a random rotation, the first d of D dimensions account for about d / D of any squared distance; the fraction
follows a beta distribution. A partial distance far above that fraction of the search radius rejects the hypothesis
that the vector lies within the radius (Gao and Long, 2023). Dimensions are stored in column blocks, so the remaining
blocks of pruned vectors are skipped.
"""

from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 8

# While more than this fraction of pairs is active, one matrix product over the tile is cheaper than gathering them.
_DENSE_SCAN_THRESHOLD = 0.125

# Allows for rounding error in single-precision distances, so that ties are never pruned.
_TOLERANCE = 1e-4

_SCORING_BATCH_SIZE = 2**18


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of non-zero vectors."""
    scales = np.abs(vectors).max(axis=1)
    scaled = vectors / scales[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / norms[:, None], norms * scales


def split_column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    starts = range(0, rotated.shape[1], BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(rotated[:, start : start + BLOCK_DIMENSIONS], np.float32)
        for start in starts
    ]


class Tile(NamedTuple):
    """A batch of vectors: ids, original values, L2 norms, and rotated unit vectors in column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> "Tile":
        unit_vectors, norms = normalize_vectors(vectors)
        return cls(ids, vectors, norms, split_column_blocks(unit_vectors @ rotation))


def _compute_pruning_thresholds(widths: list[int], deviations: float) -> np.ndarray:
    """Return the upper confidence bound on the fraction of a squared distance accumulated after each block."""
    total = sum(widths)
    mean = np.cumsum(widths) / total
    return np.minimum(
        1, mean + deviations * np.sqrt(2 * mean * (1 - mean) / (total + 2))
    ).astype(np.float32)


def find_pairs_within_radius(
    query_blocks: list[np.ndarray],
    blocks: list[np.ndarray],
    radii: np.ndarray,
    deviations: float,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query and vector indices of unpruned pairs, and the total dimensions scanned for active pairs.

    ``radii`` holds the squared radius for each pair. Each pruning test allows ``deviations`` standard deviations.
    """
    steps = iter(
        zip(
            query_blocks,
            blocks,
            _compute_pruning_thresholds(
                [block.shape[1] for block in blocks], deviations
            ),
        )
    )
    distances = np.zeros(radii.shape, np.float32)
    active = np.ones(radii.shape, bool)
    dimensions_scanned = 0
    for query_block, block, threshold in steps:
        dimensions_scanned += np.count_nonzero(active) * block.shape[1]
        distances += (
            (query_block**2).sum(axis=1)[:, None]
            + (block**2).sum(axis=1)
            - 2 * query_block @ block.T
        )
        active &= distances <= threshold * radii + _TOLERANCE
        if np.count_nonzero(active) < _DENSE_SCAN_THRESHOLD * active.size:
            break
    rows, columns = np.nonzero(active)
    distances = distances[rows, columns]
    radii = radii[rows, columns]
    for query_block, block, threshold in steps:
        dimensions_scanned += len(rows) * block.shape[1]
        differences = query_block.take(rows, axis=0) - block.take(columns, axis=0)
        distances += np.einsum("ij,ij->i", differences, differences)
        active = distances <= threshold * radii + _TOLERANCE
        rows = rows[active]
        columns = columns[active]
        distances = distances[active]
        radii = radii[active]
    return rows, columns, dimensions_scanned


class TopKNeighbours:
    """Tracks each query's top ``k`` vectors by exact inner product. Ties go to the smaller id."""

    def __init__(self, queries: Tile, k: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.lists = np.zeros(self.scores.shape, np.int32)

    def offer(
        self, rows: np.ndarray, columns: np.ndarray, tile: Tile, list_id: int
    ) -> None:
        """Score query-vector pairs on their original values and update the top k, excluding self-matches."""
        k = self.scores.shape[1]
        batch_size = max(1, _SCORING_BATCH_SIZE // tile.vectors.shape[1])
        scores = np.empty(len(rows))
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                self.queries.vectors[rows[batch]] * tile.vectors[columns[batch]]
            ).sum(axis=1)
        ids = tile.ids[columns]
        worst = self.scores[rows, -1]
        better = ((scores > worst) | (scores == worst) & (ids < self.ids[rows, -1])) & (
            ids != self.queries.ids[rows]
        )
        updated = np.unique(rows[better])
        rows = np.concatenate([np.repeat(updated, k), rows[better]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[better]])
        ids = np.concatenate([self.ids[updated].ravel(), ids[better]])
        list_ids = np.concatenate(
            [self.lists[updated].ravel(), np.full(better.sum(), list_id)]
        )
        order = np.lexsort((ids, -scores, rows))
        top_k = order[np.searchsorted(rows[order], updated)[:, None] + np.arange(k)]
        self.scores[updated], self.ids[updated], self.lists[updated] = (
            scores[top_k],
            ids[top_k],
            list_ids[top_k],
        )

    def _least_cosines(self, rows: np.ndarray, tile: Tile) -> np.ndarray:
        """Return the minimum cosine similarity each pair needs to reach the query's k-th best inner product."""
        return np.clip(
            (self.scores[rows, -1] / self.queries.lengths[rows])[:, None]
            / tile.lengths,
            -1e9,
            2,
        )

    def scan(
        self, rows: np.ndarray, tile: Tile, list_id: int, deviations: float
    ) -> None:
        """Update the top k for the queries in ``rows`` with the tile's vectors that remain after pruning.

        For unit vectors, a cosine similarity of at least c means a squared distance of at most 2 - 2c.
        """
        radii = (2 - 2 * self._least_cosines(rows, tile)).astype(np.float32)
        query_blocks = [block[rows] for block in self.queries.blocks]
        matched_rows, columns, _ = find_pairs_within_radius(
            query_blocks, tile.blocks, radii, deviations
        )
        self.offer(rows[matched_rows], columns, tile, list_id)

    def scan_exactly(self, tile: Tile, list_id: int) -> None:
        """Update the top k by brute force, comparing every query with every tile vector in all dimensions."""
        cosines = (
            normalize_vectors(self.queries.vectors)[0]
            @ normalize_vectors(tile.vectors)[0].T
        )
        is_candidate = (
            cosines >= self._least_cosines(np.arange(len(cosines)), tile) - _TOLERANCE
        )
        self.offer(*np.nonzero(is_candidate), tile, list_id)
