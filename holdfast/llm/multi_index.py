"""Inverted multi-index (Babenko and Lempitsky, 2012): one codebook per vector half, whose product forms a grid."""

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_CHUNK_ROWS = 1_024


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _CHUNK_ROWS + 1)


def _fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Fit k-means centroids. ``points`` must be in random order, since the first ones seed the centroids."""
    codebook = points[:size].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                _codeword_distances(chunk, codebook).argmin(axis=1)
                for chunk in _split_into_chunks(points)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=len(codebook))[:, None]
        np.add.at(sums, nearest, points)
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook


@dataclass
class MultiIndex:
    """An index with two codebooks of equal size k. The codeword pair (i, j) maps to cell ``i * k + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int) -> "MultiIndex":
        """Train the codebooks independently on a sample, which must be in random order."""
        half_dim = sample.shape[1] // 2
        return cls(
            _fit_codebook(sample[:, :half_dim], codewords),
            _fit_codebook(sample[:, half_dim:], codewords),
        )

    @property
    def width(self) -> int:
        """The number of vector dimensions that the index uses."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.first) ** 2

    def _traverse(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        codebook_size = len(self.first)
        rows = np.arange(len(vectors))
        distances = list(
            map(
                _codeword_distances,
                np.hsplit(vectors, [self.first.shape[1]]),
                (self.first, self.second),
            )
        )
        first_order, second_order = (
            np.argsort(half, axis=1)[:, :num_probes] for half in distances
        )
        first_dists = np.take_along_axis(distances[0], first_order, axis=1)
        second_dists = np.column_stack(
            [
                np.take_along_axis(distances[1], second_order, axis=1),
                np.full(len(rows), np.inf),
            ]
        )
        # For each codeword of the first half, the frontier holds the distance to its nearest unvisited cell.
        cursors = np.zeros(first_dists.shape, int)
        frontier = first_dists + second_dists[:, :1]
        cells = np.empty((len(rows), num_probes), np.int64)
        for probe in range(num_probes):
            best_idx = frontier.argmin(axis=1)
            cells[:, probe] = (
                first_order[rows, best_idx] * codebook_size
                + second_order[rows, cursors[rows, best_idx]]
            )
            cursors[rows, best_idx] += 1
            frontier[rows, best_idx] = (
                first_dists[rows, best_idx]
                + second_dists[rows, cursors[rows, best_idx]]
            )
        return cells

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's nearest cells in order of distance, using the multi-sequence algorithm."""
        return np.concatenate(
            [
                self._traverse(chunk, min(num_probes, self.cells))
                for chunk in _split_into_chunks(vectors)
            ]
        )
