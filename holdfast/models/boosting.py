"""Histogram-based gradient-boosted trees, trained with one Spark job per tree level for any number of models.

Each tree is fitted to the residuals of all earlier stages. The last level's histogram also holds the leaf statistics,
so leaves need no extra pass. All folds and search trials share the same passes. Large training sets use histogram
subtraction: only the smaller child of each split is aggregated, and its sibling is derived from the parent.
"""

import dataclasses
import itertools
import math
from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from holdfast.models.blocks import Block, Passes, Statistics, num_aggregation_tasks
from holdfast.models.grid import BinGrid
from holdfast.models.histograms import BinnedRows, compute_histogram, narrowed
from holdfast.models.model import Trees, apply_link
from holdfast.models.training_sets import FitSpec, TrainingSets

MAX_BINS = 48
_PASSES_PER_UPDATE = 12
_MIN_ROWS_PER_TASK = 12_000
_AMPLE_ROWS_PER_TASK = 500_000
_RUN_ROWS = 50_000
# Row count at which the savings from histogram subtraction outweigh the cost of the double precision it requires.
_SUBTRACTING_ROWS = 100_000
# Rows per leaf at which evaluating every split on all rows becomes faster than traversing the tree.
_TESTED_ROWS_PER_NODE = 50


@dataclass
class _Stages:
    """Consecutive boosting stages of a model, stored as arrays of shape (stage, output, node).

    ``splits`` holds grid cells in heap order starting at index 1, and ``values`` holds the leaf values. With histogram
    subtraction, ``tallied`` flags the smaller children in the current stage, per output and in heap order.
    """

    fit: FitSpec
    grid: BinGrid
    base: np.ndarray
    splits: np.ndarray
    values: np.ndarray
    tallied: np.ndarray | None

    def place(self, pass_no: int) -> tuple[int, int]:
        """Return the stage and tree level that pass ``pass_no`` trains."""
        return divmod(pass_no, self.fit.settings.max_depth)

    def since(self, update_pass: int, pass_no: int) -> "_Stages":
        """Return the stages that a pass needs, given that block margins were last updated at ``update_pass``."""
        first_stage = self.place(update_pass)[0]
        current_stage = self.place(pass_no)[0]
        splits = self.splits[first_stage : current_stage + 1]
        values = self.values[first_stage:current_stage]
        return dataclasses.replace(self, splits=splits.copy(), values=values.copy())

    def _tested(
        self, bins: np.ndarray, cells: list[int], node: int = 1
    ) -> np.ndarray | np.integer:
        """Return each row's leaf index under ``node`` of one tree, or a scalar if that subtree has no splits."""
        grid, num_leaves = self.grid, len(cells)
        while node < num_leaves and cells[node] == grid.no_split:
            node *= 2
        if node >= num_leaves:
            return (np.uint8 if num_leaves <= 256 else np.uint32)(node - num_leaves)
        goes_right = grid.sends_right(bins, cells[node])
        left_leaves = self._tested(bins, cells, 2 * node)
        right_leaves = self._tested(bins, cells, 2 * node + 1)
        return left_leaves + goes_right.view(np.uint8) * (right_leaves - left_leaves)

    def _bottoms(self, bins: np.ndarray) -> Sequence[np.ndarray]:
        """Return each row's leaf index for every stage and output."""
        splits = self.splits.reshape(-1, self.splits.shape[2])
        rows = np.arange(bins.shape[1])
        if len(rows) >= _TESTED_ROWS_PER_NODE * splits.shape[1]:
            return [
                np.broadcast_to(self._tested(bins, cells), len(rows))
                for cells in splits.tolist()
            ]
        tree_offsets = np.arange(0, splits.size, splits.shape[1])[:, None]
        nodes = np.ones((len(splits), 1), np.intp)
        for _ in range(self.fit.settings.max_depth):
            nodes = 2 * nodes + self.grid.goes_right(
                bins, rows, splits.take(tree_offsets + nodes)
            )
        return nodes - splits.shape[1]

    def tallied_rows(self, bins: np.ndarray, output: int, level: int) -> np.ndarray:
        """Return the indices of the rows that reach a ``tallied`` node at the deepest level so far."""
        grid = self.grid
        cells = self.splits[-1, output].tolist()
        is_tallied = self.tallied[output]

        def reaches_tallied(node: int) -> np.ndarray | np.bool:
            if node >> level:
                return is_tallied[node]
            if cells[node] == grid.no_split:
                return reaches_tallied(2 * node)
            goes_right = grid.sends_right(bins, cells[node])
            if 2 * node >> level:
                return ~goes_right if is_tallied[2 * node] else goes_right
            return (reaches_tallied(2 * node) > goes_right) | (
                reaches_tallied(2 * node + 1) & goes_right
            )

        return np.flatnonzero(np.broadcast_to(reaches_tallied(1), bins.shape[1]))

    def apply(
        self, block: Block, number: int
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        """Return the block's margins after all completed stages, and its rows' leaf indices in the current stage."""
        _, num_outputs, num_leaves = self.splits.shape
        leaf_indices = self._bottoms(block.inputs)
        leaf_values = self.values.reshape(-1, num_leaves).astype(float)
        margin_delta = np.zeros((num_outputs, len(block.copies)))
        for tree, values in enumerate(leaf_values):
            margin_delta[tree % num_outputs] += values.take(
                leaf_indices[tree], mode="wrap"
            )
        return (
            block.margins.get(number, self.base[:, None]) + margin_delta,
            leaf_indices[len(leaf_values) :],
        )


def _models_for_block(
    models: Mapping[int, _Stages], block: Block
) -> Iterator[tuple[int, _Stages]]:
    return (
        (number, model)
        for number, model in models.items()
        if model.fit.subset == block.subset
    )


def _draw_subsample_counts(block: Block, stages: range, subsample: float) -> np.ndarray:
    """Return the number of copies of each row in each stage's subsample.

    Copies of a duplicated row are sampled independently. Unique rows are sampled by their hash.
    """
    counts = np.empty((len(stages), len(block.copies)), block.copies.dtype)
    duplicates = np.flatnonzero(block.copies > 1)
    parts = zip(
        block.hashes.take(block.starts).tolist(),
        np.split(duplicates, duplicates.searchsorted(block.starts[1:])),
    )
    parts = [
        (seed, rows, block.copies.take(rows).astype(np.int64))
        for seed, rows in parts
        if len(rows)
    ]
    for stage, stage_counts in zip(stages, counts):
        stage_counts[:] = block.uniform(stage) < subsample
        for seed, rows, copies in parts:
            stage_counts[rows] = np.random.default_rng([seed, stage]).binomial(
                copies, subsample
            )
    return counts


def _update_block(models: Mapping[int, _Stages], pass_no: int, block: Block) -> Block:
    """Add the completed stages to a block's margins, and draw the subsamples needed until the next update."""
    margins, sample_counts = {}, {}
    for number, model in _models_for_block(models, block):
        stages = range(
            model.place(pass_no)[0],
            model.place(pass_no + _PASSES_PER_UPDATE - 1)[0] + 1,
        )
        margins[number] = model.apply(block, number)[0]
        sample_counts[number] = _draw_subsample_counts(
            block, stages, model.fit.settings.subsample
        )
    return dataclasses.replace(block, margins=margins, drawn=sample_counts)


def _sum_by_index(index: np.ndarray, size: int, *columns: np.ndarray) -> np.ndarray:
    """Sum each column grouped by ``index``, which may assign a row to several groups."""
    return np.array(
        [
            np.bincount(index.ravel(), np.broadcast_to(c, index.shape).ravel(), size)
            for c in columns
        ]
    )


def _group_blocks(
    blocks: Iterator[Block], large_sets: Container[int]
) -> Iterator[list[Block]]:
    """Batch consecutive blocks of a training set into groups of at least ``_RUN_ROWS`` rows for aggregation.

    Leftover blocks form one final batch in a large set, and are yielded individually otherwise.
    """
    for subset, subset_blocks in itertools.groupby(
        blocks, key=lambda block: block.subset
    ):
        batch, num_rows = [], 0
        for block in subset_blocks:
            batch.append(block)
            if (num_rows := num_rows + len(block.copies)) >= _RUN_ROWS:
                yield batch
                batch, num_rows = [], 0
        yield from (
            [batch] if batch and subset in large_sets else ([block] for block in batch)
        )


def _compact_blocks(
    large_sets: Container[int], blocks: Iterator[Block]
) -> Iterator[Block]:
    """Merge each batch into one block and downcast it, so that passes read fewer bytes and skip concatenation."""
    for block in map(Block.joined, _group_blocks(blocks, large_sets)):
        targets, weights, copies = map(
            narrowed, (block.targets, block.weights, block.copies)
        )
        yield dataclasses.replace(
            block, targets=targets, weights=weights, copies=copies
        )


def _stage_weights(block: Block, sample_counts: np.ndarray) -> np.ndarray:
    """Return each row's weight in a stage. Unweighted blocks use the sample counts, which are cheaper to sum."""
    return (
        sample_counts
        if (block.weights == 1).all()
        else np.multiply(sample_counts, block.weights, dtype=float)
    )


def _row_statistics(
    link: str,
    block: Block,
    output: int,
    p: np.ndarray,
    weights: np.ndarray,
    for_leaves: bool,
) -> list:
    """Return each row's weight and weighted residual. ``for_leaves`` adds its count and, for log loss, its Hessian."""
    stats = [weights, weights * (block.targets[output] - p)]
    if for_leaves:
        stats += (
            [block.copies]
            if link == "identity"
            else [block.copies, weights * p * (1 - p)]
        )
    return stats


def _smaller_child_histograms(
    link: str,
    model: _Stages,
    number: int,
    pass_no: int,
    block: Block,
    sample_counts: np.ndarray,
) -> Statistics:
    """Yield the histograms of the ``tallied`` nodes, ordered by parent, for each tree in the current stage."""
    settings = model.fit.settings
    level = model.place(pass_no)[1]
    block = dataclasses.replace(
        block, margins={n: block.margins[n] for n in block.margins.keys() & {number}}
    )
    for output in range(len(model.base)):
        rows = model.tallied_rows(block.inputs, output, level)
        margins, leaf_indices = model.apply(child_block := block.take(rows), number)
        weights = _stage_weights(child_block, sample_counts.take(rows))
        stats = _row_statistics(
            link,
            child_block,
            output,
            apply_link(link, margins)[output],
            weights,
            for_leaves=True,
        )
        parents = leaf_indices[output] >> (settings.max_depth - level + 1)
        yield (number, output), compute_histogram(
            model.grid.widths, child_block.inputs, parents, 1 << level - 1, stats
        )


def _compute_histograms(
    link: str, models: Mapping[int, _Stages], pass_no: int, blocks: Iterator[Block]
) -> Statistics:
    """Yield the sums of ``_row_statistics`` per node and cell for each tree in the current stage."""
    for batch in _group_blocks(
        blocks,
        {model.fit.subset for model in models.values() if model.tallied is not None},
    ):
        block, binned = Block.joined(batch), None
        for number, model in _models_for_block(models, block):
            settings = model.fit.settings
            level = model.place(pass_no)[1]
            use_subtraction = model.tallied is not None
            sample_counts = block.drawn[number][len(model.values)]
            if use_subtraction and level:
                yield from _smaller_child_histograms(
                    link, model, number, pass_no, block, sample_counts
                )
                continue
            (margins, leaf_indices), binned = model.apply(
                block, number
            ), binned or BinnedRows(model.grid.widths, block.inputs)
            weights = _stage_weights(block, sample_counts)
            for output, (leaf_index, p) in enumerate(
                zip(leaf_indices, apply_link(link, margins))
            ):
                stats = _row_statistics(
                    link,
                    block,
                    output,
                    p,
                    weights,
                    use_subtraction or level == settings.max_depth - 1,
                )
                sums = binned.sums(
                    leaf_index >> (settings.max_depth - level), 1 << level, stats
                )
                yield (number, output), (
                    sums if use_subtraction else sums.astype(np.float32)
                )


def _derive_sibling_histograms(
    smaller_children: np.ndarray, parents: np.ndarray, tallied: np.ndarray
) -> np.ndarray:
    """Build a full level's histogram by subtracting the ``tallied`` nodes' histograms from their parents'."""
    shape = len(parents), len(tallied) // 2, 1, -1
    children = np.where(
        tallied.reshape(-1, 2, 1),
        smaller_children.reshape(shape),
        (parents - smaller_children).reshape(shape),
    )
    return children.reshape(len(parents), -1)


def _best_cells(grid: BinGrid, histogram: np.ndarray, min_leaf: int) -> np.ndarray:
    """Return the split with the largest reduction in squared error for each node."""
    by_node = histogram.reshape(2, -1, grid.no_split)
    totals = by_node[:, :, : grid.widths[0]].sum(axis=2, dtype=float)
    cells = np.full(totals.shape[1], grid.no_split)
    nodes = np.flatnonzero(totals[0] >= 2 * min_leaf)
    child_sums = by_node[:, nodes].astype(float)
    totals = totals[:, nodes, None]

    # A numeric split's left child is a cumulative sum. Subtracting the total at each feature's first bin resets it.
    numeric_sums = child_sums[:, :, : grid.widths[~grid.is_text].sum()]
    numeric_sums[:, :, grid.starts[~grid.is_text][1:]] -= totals
    np.cumsum(numeric_sums, axis=2, out=numeric_sums)
    (weight, residual), (total_weight, total_residual) = child_sums, totals
    weight_product = weight * (total_weight - weight)
    # The tolerance prevents rounding error in single-precision counts from being counted as a row.
    min_weight = min_leaf - 0.5 + 1e-6 * total_weight
    weight_product[weight_product < min_weight * (total_weight - min_weight)] = np.inf
    gain = (
        np.square(residual - weight * (total_residual / total_weight)) / weight_product
    )
    best = gain.argmax(axis=1)
    cells[nodes] = np.where(gain[np.arange(len(nodes)), best] > 0, best, grid.no_split)
    return cells


def _leaf_sums(grid: BinGrid, histogram: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Sum each histogram statistic for the left and right child of every node, given its split."""
    bin_no = np.arange(grid.no_split) - np.repeat(grid.starts, grid.widths)
    in_column = grid.column[:-1] == grid.column[cells, None]
    goes_right = (bin_no >= grid.first_right[cells, None]) & (
        bin_no <= grid.last_right[cells, None]
    )
    child = (2 * np.arange(len(cells))[:, None] + goes_right)[in_column]
    return _sum_by_index(child, 2 * len(cells), *histogram[:, in_column.ravel()])


def _record_level_splits(
    model: _Stages, cover: np.ndarray, pass_no: int, output: int, histogram: np.ndarray
) -> None:
    """Record the splits for one level of one tree and, at the last level, its leaf values and cover."""
    settings, num_outputs, (stage, level) = (
        model.fit.settings,
        len(model.base),
        model.place(pass_no),
    )
    cells = _best_cells(model.grid, histogram[:2], settings.min_leaf)
    model.splits[stage, output, 1 << level : 2 << level] = cells
    if level == settings.max_depth - 1:
        weights, residuals, cover[stage, output], *optional_hessian = _leaf_sums(
            model.grid, histogram, cells
        )
        hessian = optional_hessian[0] if optional_hessian else weights
        step = np.divide(
            residuals, hessian, np.zeros_like(residuals), where=hessian > 1e-12
        )
        model.values[stage, output] = (
            settings.learning_rate
            * (1 - 1 / num_outputs if num_outputs > 1 else 1)
            * step
        )
    elif model.tallied is not None:
        left, right = _leaf_sums(model.grid, histogram[2:3], cells).reshape(-1, 2).T
        model.tallied[output, 2 << level : 4 << level] = np.column_stack(
            [left < right, left >= right]
        ).ravel()


def _heaps_to_trees(model: _Stages, cover: np.ndarray) -> Trees:
    """Convert the heap arrays to level-ordered trees, collapsing internal nodes that were not split."""
    num_stages, num_outputs, num_leaves = model.splits.shape
    splits = model.splits.reshape(-1, num_leaves)
    values = model.values.reshape(-1, num_leaves)
    covers = np.concatenate(
        [np.zeros_like(values, np.int64), cover.reshape(-1, num_leaves)], axis=1
    )
    for node in reversed(range(1, num_leaves)):
        covers[:, node] = covers[:, 2 * node] + covers[:, 2 * node + 1]

    # Appending to the queue while iterating over it gives a breadth-first traversal.
    queue = [(tree, 1) for tree in range(num_stages * num_outputs)]
    nodes = []
    for position, (tree, node) in enumerate(queue):
        while node < num_leaves and splits[tree, node] == model.grid.no_split:
            node *= 2
        value = np.zeros(num_outputs)
        if node < num_leaves:
            nodes.append((splits[tree, node], len(queue), value, covers[tree, node]))
            queue += [(tree, 2 * node), (tree, 2 * node + 1)]
        else:
            value[tree % num_outputs] = values[tree, node - num_leaves]
            nodes.append((model.grid.no_split, position, value, covers[tree, node]))
    cells, left, value, row_counts = map(np.array, zip(*nodes))
    return model.grid.trees(
        num_stages * num_outputs,
        cells,
        left,
        value.T.copy(),
        row_counts,
        base=model.base,
        averaged=False,
    )


def _target_totals(blocks: Iterator[Block]) -> Statistics:
    """Yield the weighted target sum of each output, followed by the total weight, keyed by training set."""
    for block in blocks:
        weights = block.weights * block.copies.astype(float)
        yield block.subset, np.append(block.targets @ weights, weights.sum())


def _init_model(
    fit: FitSpec, grid: BinGrid, link: str, target_totals: np.ndarray, rows: int
) -> _Stages:
    """Create a model with no splits that predicts the mean target."""
    base = target_totals[:-1] / target_totals[-1]
    if link != "identity":
        prior = np.clip(base, 1e-12, 1 - 1e-12)
        base = np.log(prior / (1 - prior) if link == "logistic" else prior)
    shape = (fit.settings.stages, len(base), 1 << fit.settings.max_depth)
    tallied = np.zeros(shape[1:], bool) if rows >= _SUBTRACTING_ROWS else None
    return _Stages(
        fit,
        grid,
        base,
        np.full(shape, grid.no_split, np.int32),
        np.zeros(shape, np.float32),
        tallied,
    )


def _task_count(set_sizes: np.ndarray, fits: Sequence[FitSpec]) -> int:
    """Choose the number of tasks per pass. Per-row work is small, so it pays to coalesce shards into fewer tasks.

    For large sets, every task returns double-precision histograms for each fit, so task count and task size grow
    together until the per-row work outweighs that overhead.
    """
    total_rows = sum(int(set_sizes[fit.subset]) for fit in fits)
    target_tasks = total_rows // _MIN_ROWS_PER_TASK
    if set_sizes.min() >= _SUBTRACTING_ROWS:
        target_tasks = max(
            math.isqrt(int(set_sizes.sum()) // _MIN_ROWS_PER_TASK),
            total_rows // _AMPLE_ROWS_PER_TASK,
        )
    return min(max(target_tasks, 2), num_aggregation_tasks(total_rows))


def fit_boosting(
    sets: TrainingSets, fits: Sequence[FitSpec], balance: str | None
) -> list[Trees]:
    """Train one ensemble per fit with log loss or squared error. Multiclass stages have one tree per class."""
    link = sets.task.link
    grids = [
        BinGrid(*grid_args, MAX_BINS)
        for grid_args in zip(sets.preparations, sets.quantiles)
    ]
    encoders = {
        n: partial(grids[n].bins, preparation)
        for n, preparation in enumerate(sets.preparations)
    }
    compact = partial(
        _compact_blocks, np.flatnonzero(sets.sizes >= _SUBTRACTING_ROWS).tolist()
    )
    with Passes(
        sets.block_table(encoders, balance).coalesce(_task_count(sets.sizes, fits)),
        compact,
    ) as passes:
        totals = passes.total(_target_totals)
        models = [
            _init_model(
                fit, grids[fit.subset], link, totals[fit.subset], sets.sizes[fit.subset]
            )
            for fit in fits
        ]
        covers = [np.zeros(model.values.shape, np.int64) for model in models]
        parent_histograms = {}
        last_update, pass_counts = 0, [
            fit.settings.stages * fit.settings.max_depth for fit in fits
        ]
        for pass_no in range(max(pass_counts)):
            active = [
                number
                for number, num_passes in enumerate(pass_counts)
                if pass_no < num_passes
            ]
            if pass_no % _PASSES_PER_UPDATE == 0:
                passes.update(
                    partial(
                        _update_block,
                        {n: models[n].since(last_update, pass_no) for n in active},
                        pass_no,
                    )
                )
                last_update = pass_no
            recent_stages = {
                number: models[number].since(last_update, pass_no) for number in active
            }
            for (number, output), histogram in passes.total(
                partial(_compute_histograms, link, recent_stages, pass_no)
            ).items():
                model, level = models[number], models[number].place(pass_no)[1]
                if model.tallied is not None and level:
                    tallied = model.tallied[output, 1 << level : 2 << level]
                    histogram = _derive_sibling_histograms(
                        histogram, parent_histograms[number, output], tallied
                    )
                parent_histograms[number, output] = histogram
                _record_level_splits(model, covers[number], pass_no, output, histogram)
    return [_heaps_to_trees(model, cover) for model, cover in zip(models, covers)]
