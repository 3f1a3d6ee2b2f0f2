"""Two-phase random forest training, based on PLANET (Panda et al., 2009).

The top levels of the trees (``crown``) hold the nodes that are too large for one task. They grow one level per job,
from histograms that each shard computes locally. The smaller nodes below are assigned to tasks, each training row is
shuffled once to every task that needs it, and the tasks grow the subtrees and write their nodes to a table. A row's
bootstrap count is a Poisson draw derived from its key, so any task can reproduce it.
"""

import itertools
import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.models.blocks import Block, regroup, num_aggregation_tasks
from holdfast.models.grid import BinGrid
from holdfast.models.histograms import pack_complex
from holdfast.models.model import Trees
from holdfast.models.specs import Forest
from holdfast.models.training_sets import FitSpec, TrainingSets
from holdfast.models.tree_growth import (
    SplitCandidates,
    Growth,
    BootstrapSample,
    Tally,
    get_split_attempts,
    candidates_per_split,
    grow_subtrees,
)
from holdfast.models.tree_table import CHUNK_SCHEMA, TreeTable
from holdfast.operators.partials import (
    Compressed,
    packed,
    warm_up_allocator,
    tree_aggregate,
    unpacked,
)
from holdfast.runtime import (
    run_concurrently,
    materialize,
    release_shuffles,
    get_shuffle_partitions,
)

MAX_BINS = 255
MAX_SUBTREE_ROWS = 40_000
# Maximum number of bootstrap rows per task, summed over all of its subtrees.
TASK_ROWS = 2_000_000
_IN_BAG_FRACTION = 1 - math.exp(-1)
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
_COMMON_DRAWS = 4
# Row count at which partitioning a node's rows directly is faster than including them in the batched traversal.
_DIVIDED_ROWS = 256
_NODES_PER_AGGREGATION = 128
_CELLS_PER_GROUP = 250_000
_TASKS_PER_WAVE_AND_CORE = 3
# One level or wave uses every core, and a second fills idle slots. More would only leave shuffle data waiting on disk.
_shuffle_semaphore = threading.BoundedSemaphore(2)


def _split_on_label_change(values: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    return (
        np.split(values, np.flatnonzero(labels[1:] != labels[:-1]) + 1)
        if len(values)
        else []
    )


def _group_indices_by_label(labels: np.ndarray) -> list[np.ndarray]:
    """Return the sorted indices of each label, in ascending label order. Negative labels are skipped."""
    indices = np.flatnonzero(labels >= 0)
    valid = labels.take(indices)
    if len(valid) and valid.min() < valid.max():
        indices = indices.take(
            np.argsort(
                (valid - valid.min()).astype(np.min_scalar_type(np.ptp(valid))),
                kind="stable",
            )
        )
    return _split_on_label_change(indices, labels.take(indices))


def _draw_bootstrap_counts(block: Block, tree: int) -> np.ndarray:
    uniforms = block.uniform(tree)
    counts = sum(
        (uniforms > threshold).view(np.uint8)
        for threshold in _POISSON_CDF[:_COMMON_DRAWS]
    )
    tail_rows = np.flatnonzero(counts == _COMMON_DRAWS)
    counts[tail_rows] = np.searchsorted(_POISSON_CDF, uniforms.take(tail_rows))
    return counts


def _get_class_labels(block: Block) -> np.ndarray:
    return (
        block.targets[0].astype(int)
        if len(block.targets) == 1
        else block.targets.argmax(axis=0)
    )


def _bootstrap_class_weights(blocks: DataFrame, trees: int, classes: int) -> np.ndarray:
    """Compute the weights that balance the classes within each tree's bootstrap sample."""

    def count_classes(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.array(
                [
                    np.bincount(
                        _get_class_labels(block),
                        _draw_bootstrap_counts(block, tree),
                        classes,
                    )
                    for tree in range(trees)
                ]
            )
            for block in unpacked([batch])
        )

    class_counts = tree_aggregate(blocks, count_classes, sum)
    return np.maximum(class_counts.sum(axis=1, keepdims=True), 1) / (
        classes * np.maximum(class_counts, 1)
    )


@dataclass
class _Job:
    """One job over the top levels. ``groups`` maps a group ID to the nodes processed together, ordered by tree."""

    grid: BinGrid
    settings: Forest
    seed: int
    crown: Growth
    groups: Mapping[int, np.ndarray]
    class_weights: np.ndarray | None = None

    def _drawn(
        self, block: Block, tree: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's in-bag rows for a tree, their bootstrap counts, and the frontier nodes they reach."""
        top_levels = self.crown
        counts = _draw_bootstrap_counts(block, tree)
        in_bag = np.flatnonzero(counts > 0)
        node_by_row = np.empty(len(counts), np.intp)
        stack = [(tree, in_bag)]
        deferred_rows = [in_bag[:0]]
        while stack:
            node, rows = stack.pop()
            if (left := top_levels.left.item(node)) == node or len(
                rows
            ) < _DIVIDED_ROWS:
                node_by_row[rows] = node
                deferred_rows += [rows] if left != node else []
            else:
                goes_right = self.grid.sends_right(
                    block.inputs, top_levels.cell.item(node), rows
                )
                stack += [
                    (left, rows.compress(~goes_right)),
                    (left + 1, rows.compress(goes_right)),
                ]
        nodes = node_by_row.take(rows := np.concatenate(deferred_rows))
        while len(internal := np.flatnonzero(top_levels.left.take(nodes) != nodes)):
            if len(internal) < len(nodes):
                nodes = nodes.take(internal)
                rows = rows.take(internal)
            goes_right = self.grid.goes_right(
                block.inputs, rows, top_levels.cell.take(nodes)
            )
            node_by_row[rows] = nodes = top_levels.left.take(nodes) + goes_right
        return in_bag, counts.take(in_bag), node_by_row.take(in_bag)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``crown`` node's group ID and position within the group, or -1 for ungrouped nodes."""
        group_by_node, position_by_node = np.full(
            (2, len(self.crown.cell)), -1, np.int32
        )
        for group, nodes in self.groups.items():
            group_by_node[nodes], position_by_node[nodes] = group, np.arange(len(nodes))
        return group_by_node, position_by_node

    def _samples(self, block: Block) -> Iterator[tuple[int, BootstrapSample]]:
        """For each tree and group, yield the block's bootstrap rows that reach the group's nodes."""
        group_by_node, position_by_node = self._places()
        for tree in np.unique(self.crown.tree_no[group_by_node >= 0]):
            rows, counts, nodes = self._drawn(block, tree)
            weights = (
                block.weights
                if self.class_weights is None
                else self.class_weights[tree, _get_class_labels(block)]
            )
            sample_weights = np.multiply(
                (weights * block.copies).take(rows), counts, dtype=float
            ).astype(np.float32)
            for indices in _group_indices_by_label(groups := group_by_node.take(nodes)):
                group_rows = rows.take(indices)
                positions = position_by_node.take(nodes.take(indices))
                bins = block.inputs.take(group_rows, axis=1)
                targets = block.targets.take(group_rows, axis=1)
                yield int(groups[indices[0]]), BootstrapSample(
                    bins, positions, sample_weights.take(indices), targets
                )

    def _random(self, group: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.groups[group][0]])

    def _candidates(self, group: int) -> SplitCandidates:
        return SplitCandidates(
            self.grid, self.settings, len(self.groups[group]), self._random(group)
        )

    def _tallies(self, blocks: Iterator[Block]) -> Iterator[tuple[int, Compressed]]:
        warm_up_allocator()
        for group, sample in self._samples(Block.joined(blocks)):
            rows = np.arange(len(sample.node))
            histogram = self._candidates(group).tally(
                sample.bins, rows, sample.node, pack_complex(sample.amounts())
            )
            yield group, Compressed(histogram.compact())

    def _choose(self, group: int, histograms: Iterator[list[np.ndarray]]) -> tuple:
        candidates = self._candidates(group)
        return candidates.best(
            Tally.merged(map(Tally.of_compact, histograms), candidates.bounds[-1])
        )

    def best_splits(self, block_table: DataFrame) -> list[np.ndarray]:
        """Return the results of ``SplitCandidates.best``, concatenated across all groups."""
        with _shuffle_semaphore:
            splits_by_group = regroup(
                block_table, len(self.groups), self._tallies, self._choose
            )
        return [
            np.concatenate(parts, axis=-1) for parts in zip(*splits_by_group.values())
        ]

    def _rows_by_task(
        self, task_by_group: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each row, in small blocks, once per task that grows a node the row reaches in any tree."""
        group_by_node, _ = self._places()
        task_by_node = np.where(group_by_node >= 0, task_by_group[group_by_node], -1)
        for block in unpacked(batches):
            rows_by_task: dict[int, list[np.ndarray]] = {}
            for tree in np.unique(self.crown.tree_no[group_by_node >= 0]):
                rows, _, nodes = self._drawn(block, tree)
                for indices in _group_indices_by_label(
                    tasks := task_by_node.take(nodes)
                ):
                    rows_by_task.setdefault(int(tasks[indices[0]]), []).append(
                        rows.take(indices)
                    )
            for task in rows_by_task.keys() - {-1}:
                task_rows = np.flatnonzero(
                    np.bincount(np.concatenate(rows_by_task[task]))
                )
                bins = block.inputs.take(task_rows, axis=1)
                targets = block.targets.take(task_rows, axis=1)
                weights = (block.weights * block.copies)[task_rows].astype(float)
                copies = np.ones(len(task_rows), np.int8)
                task_block = Block(
                    block.subset,
                    block.hashes[task_rows],
                    bins,
                    targets,
                    weights,
                    copies,
                )
                yield packed(Compressed(task_block), task=task)

    def _grow(
        self, task_by_group: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if not (nonempty_batches := list(filter(len, batches))):
            return
        warm_up_allocator()
        merged = Block.joined(unpacked(nonempty_batches))
        block = merged.take(np.argsort(merged.hashes, kind="stable"))
        job = self.only(
            np.flatnonzero(task_by_group == nonempty_batches[0]["task"][0].as_py())
        )
        for group, samples in itertools.groupby(
            job._samples(block), key=lambda pair: pair[0]
        ):
            sample = BootstrapSample(
                *(
                    np.concatenate(parts, axis=-1)
                    for parts in zip(*(tree_sample for _, tree_sample in samples))
                )
            )
            roots = (
                self.crown.tree_no[job.groups[group]],
                self.crown.node_no[job.groups[group]],
            )
            nodes = grow_subtrees(
                self.grid, self.settings, *roots, sample, job._random(group)
            ).finished(self.grid)
            if nodes.cover.any():
                yield nodes.take(nodes.cover > 0).as_chunk(np.float32)

    def only(self, groups: Iterable[int]) -> "_Job":
        """Return a copy of this job restricted to the given groups."""
        return replace(self, groups={group: self.groups[group] for group in groups})

    def subtrees(self, block_table: DataFrame, task_by_group: np.ndarray) -> DataFrame:
        """Grow the subtrees rooted at the groups' nodes, and return them as materialized node chunks."""
        task_blocks_df = block_table.mapInArrow(
            partial(self._rows_by_task, task_by_group), "task long, payload binary"
        )
        task_blocks_df = task_blocks_df.selectExpr("int(task) as task", "payload")
        partitioned_df = task_blocks_df.repartitionById(
            int(np.ptp(task_by_group[list(self.groups)])) + 1, "task"
        )
        subtrees_df = partitioned_df.mapInArrow(
            partial(self._grow, task_by_group), CHUNK_SCHEMA
        )
        with _shuffle_semaphore:
            materialized_df = materialize(subtrees_df)
            release_shuffles(subtrees_df)
        return materialized_df


def _grow_top_levels(
    job: _Job, blocks: DataFrame, root_rows: float, subtree_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split all large nodes. Return the small nodes left to grow, ordered by tree, and their row counts."""
    top_levels = job.crown
    frontier = np.arange(job.settings.trees)
    sizes = np.full(job.settings.trees, root_rows)
    small_nodes = [frontier[sizes <= subtree_rows]]
    small_sizes = [sizes[sizes <= subtree_rows]]
    while len(large_nodes := frontier[sizes > subtree_rows]):
        first_child = len(top_levels.cell)
        for attempt in get_split_attempts(job.settings):
            if len(
                large_nodes := large_nodes[
                    top_levels.cell[large_nodes] == top_levels.no_split
                ]
            ):
                by_tree = _split_on_label_change(
                    large_nodes, top_levels.tree_no[large_nodes]
                )
                groups = [
                    group
                    for nodes in by_tree
                    for group in np.array_split(
                        nodes, len(nodes) // _NODES_PER_AGGREGATION + 1
                    )
                ]
                top_levels.split(
                    large_nodes,
                    *replace(
                        job, settings=attempt, groups=dict(enumerate(groups))
                    ).best_splits(blocks),
                )
        children = np.arange(first_child, len(top_levels.cell))
        frontier = children[top_levels.may_split(children, job.settings)]
        sizes = top_levels.sums[0, frontier]
        small_nodes.append(frontier[sizes <= subtree_rows])
        small_sizes.append(sizes[sizes <= subtree_rows])
    order = np.argsort(top_levels.tree_no[np.concatenate(small_nodes)], kind="stable")
    return np.concatenate(small_nodes)[order], np.concatenate(small_sizes)[order]


def _grow_subtrees(
    job: _Job, blocks: DataFrame, roots: np.ndarray, sizes: np.ndarray
) -> Iterator[DataFrame]:
    """Grow subtrees in waves to bound shuffle size. Random draws are seeded per group, so tasks and waves do not affect results."""
    row_offsets = np.cumsum(sizes) - sizes
    num_cores = get_shuffle_partitions(blocks.sparkSession)
    group_labels = (
        row_offsets * candidates_per_split(job.grid, job.settings) // _CELLS_PER_GROUP
    )
    job = replace(
        job, groups=dict(enumerate(_split_on_label_change(roots, group_labels)))
    )
    num_tasks = num_cores * math.ceil(sizes.sum() / (num_cores * TASK_ROWS))
    task_by_group = (
        row_offsets[np.unique(group_labels, return_index=True)[1]]
        * num_tasks
        // sizes.sum()
    ).astype(np.int32)
    for groups in _split_on_label_change(
        np.arange(len(task_by_group)),
        task_by_group // (num_cores * _TASKS_PER_WAVE_AND_CORE),
    ):
        yield job.only(groups).subtrees(blocks, task_by_group)


def _fit_single_forest(
    sets: TrainingSets, fit: FitSpec, balance: str | None, subtree_rows: int
) -> Trees | TreeTable:
    settings = fit.settings
    preparation = sets.preparations[fit.subset]
    num_outputs = sets.task.outputs
    grid = BinGrid(preparation, sets.quantiles[fit.subset], MAX_BINS)
    trees = np.arange(settings.trees)
    top_levels = Growth.of_roots(
        grid, trees, np.ones_like(trees), np.zeros((2 + num_outputs, len(trees)))
    )
    job = _Job(grid, settings, sets.seed, top_levels, groups={})
    blocks = sets.block_table({fit.subset: partial(grid.bins, preparation)}, balance)
    blocks = blocks.coalesce(num_aggregation_tasks(sets.sizes[fit.subset])).persist()
    try:
        if balance == "bootstrap weights":
            job.class_weights = _bootstrap_class_weights(
                blocks, len(trees), len(sets.task.classes)
            )
        roots, sizes = _grow_top_levels(
            job, blocks, _IN_BAG_FRACTION * sets.sizes[fit.subset], subtree_rows
        )
        node_dfs = list(_grow_subtrees(job, blocks, roots, sizes))
    finally:
        blocks.unpersist()
    if len(top_indices := np.setdiff1d(np.arange(len(top_levels.cell)), roots)):
        nodes = top_levels.finished(grid).take(top_indices)
        if sets.task.classes:
            np.clip(nodes.value, 0, 1, out=nodes.value)
        node_dfs.append(
            sets.spark.createDataFrame(pa.table(nodes.as_chunk(np.float32)))
        )
    return TreeTable.of(
        reduce(DataFrame.union, node_dfs), np.zeros(num_outputs), averaged=True
    )


def fit_forest(
    sets: TrainingSets,
    fits: Sequence[FitSpec],
    balance: str | None,
    subtree_rows: int = MAX_SUBTREE_ROWS,
) -> list[Trees | TreeTable]:
    """Train one forest per fit, using its configured settings regardless of data size.

    Nodes with at most ``subtree_rows`` rows are grown within a single task. On very small inputs a bootstrap
    sample can be empty, in which case it produces no tree.
    """
    return run_concurrently(
        sets.spark,
        *[
            partial(_fit_single_forest, sets, fit, balance, subtree_rows)
            for fit in fits
        ],
    )
