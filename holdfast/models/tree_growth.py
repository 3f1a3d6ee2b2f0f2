"""Split finding for deep trees, vectorized over all nodes of a level.

Samples are aggregated into ``sums`` arrays with one row per statistic: count, weight, and weighted target per
output. Splits minimize the weighted squared error, which is equivalent to Gini impurity for one-hot class targets.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np

from holdfast.models.grid import BinGrid
from holdfast.models.histograms import narrowed, pack_complex, unpack_complex
from holdfast.models.specs import Forest
from holdfast.models.tree_table import NodeRows


class BootstrapSample(NamedTuple):
    """The binned features, current node index, weight and targets of each row in a bootstrap sample."""

    bins: np.ndarray
    node: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def amounts(self) -> np.ndarray:
        """Return each row's contribution to ``sums``, excluding the count: its weight and weighted targets."""
        return np.vstack([np.ones(len(self.weights)), self.targets]) * self.weights


class Tally(NamedTuple):
    """A sparse histogram of sums per non-empty (node, candidate, bin), indexed by the ascending ``keys``."""

    keys: np.ndarray
    sums: np.ndarray

    def compact(self) -> list[np.ndarray]:
        """Return the delta-encoded keys and each row of ``sums``, downcast to the smallest lossless dtype."""
        return list(map(narrowed, (np.diff(self.keys, prepend=0), *self.sums)))

    @classmethod
    def of_compact(cls, arrays: Sequence[np.ndarray]) -> "Tally":
        """Rebuild a histogram from the output of ``compact``."""
        return cls(np.cumsum(arrays[0], dtype=np.intp), np.array(arrays[1:], float))

    @classmethod
    def merged(cls, histograms: Iterable["Tally"], num_cells: int) -> "Tally":
        """Merge one or more histograms whose keys are all less than ``num_cells``."""
        sums = None
        for histogram in histograms:
            sums = np.zeros((len(histogram.sums), num_cells)) if sums is None else sums
            for total, values in zip(sums, histogram.sums):
                np.add.at(total, histogram.keys, values)
        nonempty_keys = np.flatnonzero(sums[0])
        return cls(nonempty_keys, sums.take(nonempty_keys, axis=1))


def candidates_per_split(grid: BinGrid, settings: Forest) -> int:
    """Return the number of candidate features per node.

    With "all", a categorical column is a single candidate that covers all of its one-hot indicators.
    """
    if settings.inputs_per_split == "all":
        return len(grid.widths)
    num_features = int(np.where(grid.is_text, grid.widths, 1).sum())
    return max(
        int(
            {"sqrt": math.sqrt, "log2": math.log2}[settings.inputs_per_split](
                num_features
            )
        ),
        1,
    )


def get_split_attempts(settings: Forest) -> list[Forest]:
    """Return the settings to try in order: if the sampled features yield no split, fall back to all features."""
    return list(dict.fromkeys([settings, replace(settings, inputs_per_split="all")]))


class SplitCandidates:
    """Randomly sampled candidate split features for each node in a batch."""

    def __init__(
        self, grid: BinGrid, settings: Forest, nodes: int, rng: np.random.Generator
    ):
        # Each one-hot indicator is sampled separately, as one category of its column; -1 means any bin.
        is_one_hot = grid.is_text & (settings.inputs_per_split != "all")
        columns = np.repeat(
            np.arange(len(is_one_hot)), np.where(is_one_hot, grid.widths, 1)
        )
        categories = np.where(
            is_one_hot[columns],
            np.arange(len(columns)) - np.searchsorted(columns, columns),
            -1,
        )
        sampled = rng.permuted(np.tile(np.arange(len(columns)), (nodes, 1)), axis=1)
        sampled = sampled[:, : candidates_per_split(grid, settings)]

        self.grid = grid
        self.min_leaf = settings.min_leaf
        self._tries_all = settings.inputs_per_split == "all"
        self.column = columns[sampled]
        self.category = categories[sampled].ravel()
        self.bounds = np.append(0, np.cumsum(grid.widths[self.column]))

    def _keys(self, bins: np.ndarray, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return each row's histogram key for every candidate of its node, with shape (candidates, rows)."""
        offsets = self.bounds[:-1].reshape(self.column.shape)
        if self._tries_all:
            offsets_by_column = np.empty(offsets.shape[::-1], np.intp)
            offsets_by_column[self.column, np.arange(len(offsets))[:, None]] = offsets
            keys = offsets_by_column.take(node, axis=1, mode="wrap")
            row_bins = bins.take(rows, axis=1, mode="wrap")
        else:
            flat_indices = (self.column.T * bins.shape[1]).take(
                node, axis=1, mode="wrap"
            )
            flat_indices += rows
            row_bins = bins.take(flat_indices, mode="wrap")
            keys = offsets.T.take(node, axis=1, out=flat_indices, mode="wrap")
        keys += row_bins
        return keys

    def tally(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        node: np.ndarray,
        packed_stats: Sequence[np.ndarray],
    ) -> Tally:
        """Count ``rows`` and sum their statistics by node, candidate and bin.

        ``packed_stats`` holds the weights and weighted targets, as returned by ``pack_complex``.
        """
        keys = self._keys(bins, rows, node)
        if self.bounds[-1] <= 2 * keys.size:
            counts = np.bincount(keys.ravel())
            nonempty_keys = np.flatnonzero(counts > 0)
            sums = []
            for pair in packed_stats:
                totals = np.zeros(len(counts), pair.dtype)
                for candidate_keys in keys:
                    np.add.at(totals, candidate_keys, pair)
                sums.append(totals.take(nonempty_keys))
            return Tally(
                nonempty_keys, unpack_complex([counts.take(nonempty_keys), *sums])
            )

        # Small nodes leave most bins empty, so aggregate by sorting, with the row index packed into each key's low bits.
        shift = len(rows).bit_length()
        keys <<= shift
        keys |= np.arange(len(rows))
        (keys := keys.ravel()).sort()
        row_indices = keys & ((1 << shift) - 1)
        keys >>= shift
        run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        cumulative = unpack_complex(
            [
                run_ends + 1,
                *(
                    np.cumsum(pair.take(row_indices, mode="wrap")).take(run_ends)
                    for pair in packed_stats
                ),
            ]
        )
        sums = np.empty_like(cumulative)
        sums[:, 0] = cumulative[:, 0]
        np.subtract(cumulative[:, 1:], cumulative[:, :-1], out=sums[:, 1:])
        return Tally(keys.take(run_ends), sums)

    def best(self, histogram: Tally) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the grid cell of each node's best split, or ``no_split``, and the left and right child sums."""
        grid = self.grid
        columns = self.column.ravel()
        num_candidates = self.column.shape[1]
        offsets = np.searchsorted(histogram.keys, self.bounds)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        node_lengths = np.diff(offsets[::num_candidates])
        cumulative = np.cumsum(histogram.sums, axis=1)
        prefix_sums = cumulative.take(starts, axis=1) - histogram.sums.take(
            starts, axis=1
        )
        totals = (
            cumulative.take(offsets[1::num_candidates] - 1, axis=1)
            - prefix_sums[:, ::num_candidates]
        )

        # Sums for one side of each split: all bins up to this one if numeric, or a single category if categorical.
        side_sums = np.subtract(
            cumulative, np.repeat(prefix_sums, lengths, axis=1), out=cumulative
        )
        categorical_indices = np.flatnonzero(np.repeat(grid.is_text[columns], lengths))
        for side_stat, bin_stat in zip(side_sums, histogram.sums):
            side_stat[categorical_indices] = bin_stat.take(categorical_indices)
        other_sums = np.repeat(totals, node_lengths, axis=1)
        other_sums -= side_sums
        is_valid = np.minimum(side_sums[0], other_sums[0]) >= self.min_leaf
        if (self.category >= 0).any():
            category_keys = np.repeat(
                np.where(self.category < 0, -1, self.bounds[:-1] + self.category),
                lengths,
            )
            is_valid &= (category_keys < 0) | (category_keys == histogram.keys)
        weighted_diff = side_sums[2:] * other_sums[1]
        weighted_diff -= other_sums[2:] * side_sums[1]
        gain = reduce(np.add, np.square(weighted_diff, out=weighted_diff))
        weight_product = side_sums[1] * other_sums[1]
        gain *= is_valid
        gain /= np.maximum(weight_product, 1e-300, out=weight_product)

        max_gain = np.maximum.reduceat(gain, starts[::num_candidates])
        max_indices = np.flatnonzero(gain == np.repeat(max_gain, node_lengths))
        best_indices = max_indices[
            np.searchsorted(max_indices, starts[::num_candidates])
        ]
        candidate = np.searchsorted(offsets, best_indices, side="right") - 1
        is_categorical = grid.is_text[columns[candidate]]
        key = histogram.keys[best_indices]
        # Place numeric thresholds halfway to the node's next non-empty bin, so unseen values go to the nearer side.
        key = np.where(
            is_categorical,
            key,
            (key + histogram.keys.take(best_indices + 1, mode="clip") - 1) // 2,
        )
        cells = grid.starts[columns[candidate]] + key - self.bounds[candidate]
        left_sums = np.where(
            is_categorical, other_sums[:, best_indices], side_sums[:, best_indices]
        )
        return (
            np.where(max_gain > 0, cells, grid.no_split),
            left_sums,
            totals - left_sums,
        )


@dataclass
class Growth:
    """Trees under construction, stored as parallel arrays indexed by node. A leaf's ``left`` points to itself."""

    no_split: int
    cell: np.ndarray
    left: np.ndarray
    tree_no: np.ndarray
    node_no: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_roots(
        cls, grid: BinGrid, tree_no: np.ndarray, node_no: np.ndarray, sums: np.ndarray
    ) -> "Growth":
        """Initialize from unsplit root nodes, numbered as in ``NodeRows``."""
        return cls(
            grid.no_split,
            np.full(len(tree_no), grid.no_split),
            np.arange(len(tree_no)),
            tree_no,
            node_no,
            sums,
        )

    def may_split(self, nodes: np.ndarray, settings: Forest) -> np.ndarray:
        """Return a mask of the nodes whose depth is less than ``max_depth`` and that have enough rows for two leaves."""
        return (self.node_no[nodes] < 1 << settings.max_depth) & (
            self.sums[0, nodes] >= 2 * settings.min_leaf
        )

    def split(
        self,
        nodes: np.ndarray,
        cells: np.ndarray,
        left_sums: np.ndarray,
        right_sums: np.ndarray,
    ) -> None:
        """Apply the result of ``SplitCandidates.best`` to ``nodes`` and append their children."""
        self.cell[nodes], self.sums[:, nodes] = cells, left_sums + right_sums
        is_split = cells != self.no_split
        children = len(self.cell) + np.arange(2 * is_split.sum())
        self.left[nodes[is_split]] = children[::2]
        parents = np.repeat(nodes[is_split], 2)
        self.cell = np.append(self.cell, np.full(len(children), self.no_split))
        self.left = np.append(self.left, children)
        self.tree_no = np.append(self.tree_no, self.tree_no[parents])
        self.node_no = np.append(
            self.node_no, 2 * self.node_no[parents] + np.arange(len(parents)) % 2
        )
        self.sums = np.hstack(
            [
                self.sums,
                np.stack([left_sums[:, is_split], right_sums[:, is_split]], 2).reshape(
                    len(left_sums), -1
                ),
            ]
        )

    def finished(self, grid: BinGrid) -> NodeRows:
        """Convert to ``NodeRows`` with each node's feature slot, split threshold, mean target and row count."""
        value = self.sums[2:] / np.maximum(self.sums[1], 1e-300)
        return NodeRows(
            self.tree_no,
            self.node_no,
            grid.slot[self.cell],
            grid.cut[self.cell],
            value.T,
            self.sums[0],
        )


def grow_subtrees(
    grid: BinGrid,
    settings: Forest,
    tree_no: np.ndarray,
    node_no: np.ndarray,
    sample: BootstrapSample,
    rng: np.random.Generator,
) -> Growth:
    """Grow the subtrees rooted at the given nodes, level by level, until no node can be split."""
    bins = sample.bins
    leaf = sample.node.copy()
    targets = sample.targets
    stats = sample.amounts()
    labels = targets[0] if len(targets) == 1 else targets.argmax(axis=0)
    packed_stats = pack_complex(stats)

    def sum_by_leaf(nodes: int) -> np.ndarray:
        return np.array([np.bincount(leaf, values, nodes) for values in (None, *stats)])

    trees = Growth.of_roots(grid, tree_no, node_no, sum_by_leaf(len(tree_no)))
    rows = np.arange(len(leaf))
    node_index = leaf.astype(np.intp)
    level = np.arange(len(tree_no))
    while len(level):
        # ``node_index`` is each row's node within the level. A node is pure if all its labels match an arbitrary one.
        row_labels = labels.take(rows)
        reference_labels = np.zeros(len(level), labels.dtype)
        reference_labels[node_index] = row_labels
        is_splittable = np.zeros(len(level), bool)
        is_splittable[node_index[row_labels != reference_labels.take(node_index)]] = (
            True
        )
        is_splittable &= trees.may_split(level, settings)
        first_child = len(trees.cell)
        for attempt in get_split_attempts(settings):
            is_splittable &= trees.cell[level] == grid.no_split
            if is_splittable.any():
                active_indices = np.flatnonzero(is_splittable.take(node_index))
                active_rows, node = rows.take(active_indices), (
                    np.cumsum(is_splittable) - 1
                ).take(node_index.take(active_indices))
                candidates = SplitCandidates(
                    grid, attempt, int(is_splittable.sum()), rng
                )
                histogram = candidates.tally(
                    bins,
                    active_rows,
                    node,
                    [pair.take(active_rows) for pair in packed_stats],
                )
                trees.split(level[is_splittable], *candidates.best(histogram))
        routed_indices = np.flatnonzero(
            (trees.cell[level] != grid.no_split).take(node_index)
        )
        rows = rows.take(routed_indices)
        parents = node_index.take(routed_indices) + level[0]
        leaf[rows] = children = trees.left.take(parents) + grid.goes_right(
            bins, rows, trees.cell.take(parents)
        )
        node_index = children - first_child
        level = np.arange(first_child, len(trees.cell))
    # Recompute leaf sums from the rows to avoid the rounding error in the cumulative sums.
    np.copyto(
        trees.sums, sum_by_leaf(len(trees.cell)), where=trees.cell == grid.no_split
    )
    return trees
