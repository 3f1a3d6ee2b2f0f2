"""Histogram aggregation of per-row statistics by tree node and bin.

The cost is one scatter-add per row, column and statistic. To reduce it, low-cardinality columns are bundled into
joint histograms and marginalised afterwards, and pairs of counts are packed into a single double.
"""

import functools
import math
from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np

# Minimum rows per node -> maximum joint bins per column bundle. With fewer rows, marginalising the joint
# histograms costs more than bundling saves.
_JOINT_CELLS = {0: 0, 1_000: 255, 10_000: 2_400}
# Two count totals below this limit can be packed into one double without rounding.
_COUNT_LIMIT = 1 << 26


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned integer dtype, if that is lossless."""
    if not 0 <= numbers.min() <= (max_value := numbers.max()) < 1 << 32:
        return numbers
    downcast = numbers.astype(np.min_scalar_type(int(max_value)))
    return downcast if np.array_equal(downcast, numbers) else numbers


def pack_complex(arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Pack each pair of real arrays into one complex array. An unpaired last array stays real."""
    pairs = (np.stack(pair, axis=1, dtype=float) for pair in batched(arrays, 2))
    return [
        pair.view(complex if pair.shape[1] == 2 else float).ravel() for pair in pairs
    ]


def unpack_complex(pairs: Sequence[np.ndarray]) -> np.ndarray:
    """Unpack the output of ``pack_complex`` into a matrix with one row per original array."""
    return np.array(
        [
            part
            for pair in pairs
            for part in ((pair.real, pair.imag) if pair.dtype == complex else [pair])
        ]
    )


class _ColumnBundles:
    """Bundles columns into ``groups`` of at most ``max_joint_bins`` joint bins. Wider columns get their own group."""

    def __init__(self, widths: tuple[int, ...], max_joint_bins: int):
        self.widths, self.groups = widths, []
        for column, width in enumerate(widths):
            group = next(
                (
                    group
                    for group in self.groups
                    if math.prod(self._shape(group)) * width <= max_joint_bins
                ),
                None,
            )
            if group is None:
                self.groups.append(group := [])
            group.append(column)
        self.bounds = np.cumsum(
            [0, *(math.prod(self._shape(group)) for group in self.groups)]
        ).tolist()
        self.widest = int(np.diff(self.bounds).max())
        source_indices = {}
        for group, start, end in zip(self.groups, self.bounds, self.bounds[1:]):
            joint_indices = np.arange(start, end)
            for column, bins in zip(group, self._bins(group, joint_indices - start)):
                source_indices[column] = joint_indices[np.argsort(bins, kind="stable")]
        by_column = [source_indices[column] for column in range(len(widths))]
        lengths = np.repeat(
            [len(indices) // width for indices, width in zip(by_column, widths)], widths
        )
        self._sources = np.concatenate(by_column)
        self._firsts = np.cumsum(lengths) - lengths

    def _shape(self, group: Sequence[int]) -> list[int]:
        return [self.widths[column] for column in group]

    def _bins(self, group: Sequence[int], codes: np.ndarray) -> list[np.ndarray]:
        shape = self._shape(group)
        return [
            codes // math.prod(shape[axis + 1 :]) % width
            for axis, width in enumerate(shape)
        ]

    def codes(self, bins: np.ndarray) -> list[np.ndarray]:
        """Return each row's joint bin code, as one array per group."""
        dtype, codes = np.min_scalar_type(self.widest), []
        for first, *rest in self.groups:
            codes.append(code := bins[first].astype(dtype) if rest else bins[first])
            for column in rest:
                code *= self.widths[column]
                code += bins[column]
        return codes

    def apart(self, joint_sums: np.ndarray) -> np.ndarray:
        """Marginalise joint histograms into per-column histograms along the last axis."""
        if len(self.groups) == len(self.widths):
            return joint_sums
        return np.add.reduceat(
            joint_sums.take(self._sources, axis=-1, mode="wrap"), self._firsts, axis=-1
        )


_get_column_bundles = functools.lru_cache(maxsize=64)(_ColumnBundles)


class BinnedRows:
    """Binned rows that cache their joint bin codes for reuse across trees. ``bins`` has one row per column."""

    def __init__(self, widths: np.ndarray, bins: np.ndarray):
        self._widths = tuple(widths.tolist())
        self._bins = bins
        self._codes = {}

    def sums(
        self, node_ids: np.ndarray, num_nodes: int, stats: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return one histogram row per statistic, ordered by node and then bin. Unsigned statistics are counts."""
        count_indices = [
            i
            for i, stat in enumerate(stats)
            if stat.dtype.kind == "u" and stat.sum() < _COUNT_LIMIT
        ]
        packed = dict(enumerate(stats))
        count_pairs = list(zip(count_indices[::2], count_indices[1::2]))
        for low, high in count_pairs:
            packed[low] = packed.pop(high) * float(_COUNT_LIMIT) + packed[low]
        sums = dict(
            zip(
                packed,
                self._line_sums(
                    node_ids,
                    num_nodes,
                    [np.asarray(stat, float) for stat in packed.values()],
                ),
            )
        )
        for low, high in count_pairs:
            sums[high] = np.floor(sums[low] / _COUNT_LIMIT)
            sums[low] -= sums[high] * _COUNT_LIMIT
        return np.array([sums[i] for i in range(len(stats))])

    def _line_sums(
        self, node_ids: np.ndarray, num_nodes: int, stats: Sequence[np.ndarray]
    ) -> np.ndarray:
        max_joint_bins = max(
            limit
            for min_rows, limit in _JOINT_CELLS.items()
            if len(node_ids) >= min_rows * num_nodes
        )
        bundles = _get_column_bundles(self._widths, max_joint_bins)
        if max_joint_bins not in self._codes:
            self._codes[max_joint_bins] = bundles.codes(self._bins)
        # Marginalise two statistics at a time as one complex array. With an odd count, the first stays unpaired.
        unpaired = [np.empty((num_nodes, bundles.bounds[-1]))] * (len(stats) % 2)
        pairs = np.empty((len(stats) // 2, num_nodes, bundles.bounds[-1]), complex)
        histograms = [
            *unpaired,
            *(part for pair in pairs for part in (pair.real, pair.imag)),
        ]
        node_ids, indices = node_ids.astype(
            np.min_scalar_type(num_nodes * bundles.widest)
        ), np.empty(len(node_ids), np.intp)
        for (start, end), code in zip(
            pairwise(bundles.bounds), self._codes[max_joint_bins]
        ):
            indices[:] = code if num_nodes == 1 else node_ids * (end - start) + code
            for histogram, stat in zip(histograms, stats):
                histogram[:, start:end] = np.bincount(
                    indices, stat, num_nodes * (end - start)
                ).reshape(num_nodes, -1)
        return unpack_complex(
            [bundles.apart(histogram).ravel() for histogram in (*unpaired, *pairs)]
        )


def compute_histogram(
    widths: np.ndarray,
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute ``BinnedRows.sums`` for a single tree."""
    return BinnedRows(widths, bins).sums(node_ids, num_nodes, stats)
