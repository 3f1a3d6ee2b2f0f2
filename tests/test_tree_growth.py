"""Tests for random forest split finding on synthetic data."""

import pickle
import tracemalloc

import numpy as np
import pytest

from holdfast.models import forest
from holdfast.models.blocks import Block
from holdfast.models.grid import BinGrid
from holdfast.models.histograms import pack_complex
from holdfast.models.specs import Forest, PredictionTask
from holdfast.models.training_sets import FitSpec, TrainingSets
from holdfast.models.tree_growth import (
    SplitCandidates,
    BootstrapSample,
    Tally,
    grow_subtrees,
)
from holdfast.operators.partials import unpacked


@pytest.fixture(scope="module")
def sets(spark):
    numeric_features = {f"x{i}": f"sin({i} * id)" for i in range(1, 12)}
    feature_exprs = (f"{expr} as {name}" for name, expr in numeric_features.items())
    df = spark.range(4_000).selectExpr(
        "id", *feature_exprs, "string(id % 7) as kind", "x1 * x2 + sin(id * id) as y"
    )
    return TrainingSets(
        df, PredictionTask("y", (*numeric_features, "kind")), "id", {"all": "true"}
    )


@pytest.fixture(scope="module")
def grid(sets):
    return BinGrid(sets.preparations[0], sets.quantiles[0], forest.MAX_BINS)


def generate_random_bins(grid, num_rows):
    return (
        np.random.default_rng(0)
        .integers(0, grid.widths[:, None], (len(grid.widths), num_rows))
        .astype(grid.bin_type)
    )


@pytest.mark.parametrize("inputs", ["all", "sqrt"])
@pytest.mark.parametrize(("nodes", "lines"), [(2, 2), (2, 5), (300, 2), (300, 5)])
def test_merged_histograms_match_direct_sums(grid, inputs, nodes, lines):
    rng = np.random.default_rng(1)
    bins = generate_random_bins(grid, 3_000)
    rows = np.arange(3_000)
    candidates = SplitCandidates(grid, Forest(1, inputs_per_split=inputs), nodes, rng)
    node_ids = rng.integers(0, nodes, 3_000)
    stats = rng.normal(size=(lines, 3_000))
    expected = np.zeros((candidates.bounds[-1], 1 + lines))
    for offsets, columns in zip(
        candidates.bounds[:-1].reshape(nodes, -1).T, candidates.column.T
    ):
        np.add.at(
            expected,
            offsets[node_ids] + bins[columns[node_ids], rows],
            np.vstack([np.ones(3_000), stats]).T,
        )
    partials = (
        candidates.tally(bins, batch, node_ids[batch], pack_complex(stats[:, batch]))
        for batch in np.array_split(rows, 3)
    )
    histogram = Tally.merged(partials, candidates.bounds[-1])
    assert histogram.keys.tolist() == np.flatnonzero(expected[:, 0]).tolist()
    np.testing.assert_allclose(histogram.sums, expected[histogram.keys].T, atol=1e-10)


def test_all_feature_histogram_peak_memory_stays_close_to_key_array_size(grid):
    bins = generate_random_bins(grid, 40_000)
    rows = np.arange(40_000)
    candidates = SplitCandidates(
        grid, Forest(1, inputs_per_split="all"), 2, np.random.default_rng(0)
    )
    node_ids = rows % 2
    stats = pack_complex(np.ones((2, len(rows))))
    tracemalloc.start()
    try:
        candidates.tally(bins, rows, node_ids, stats)
        assert tracemalloc.get_traced_memory()[1] < 12 * bins.size
    finally:
        tracemalloc.stop()


def test_compact_histogram_round_trip_is_lossless():
    histogram = Tally(
        np.array([3, 4, 70_000]),
        np.array([[1, 2, 300], [0.5, 2, 3], [-1, 0, 1], [0, 1, 2.0**40]]),
    )
    np.testing.assert_equal(Tally.of_compact(histogram.compact()), histogram)


def test_top_level_splits_limit_shuffle_concurrency_and_histogram_size(
    sets, grid, monkeypatch
):
    original_regroup = forest.regroup
    in_flight = []
    concurrency_levels = []
    payload_sizes = []

    def regroup_spy(table, groups, emit, finish):
        in_flight.append(None)
        concurrency_levels.append(len(in_flight))
        payload_sizes.extend(
            len(pickle.dumps(payload))
            for _, payload in emit(unpacked(table.toArrow().to_batches()))
        )
        splits = original_regroup(table, groups, emit, finish)
        in_flight.pop()
        return splits

    monkeypatch.setattr(forest, "regroup", regroup_spy)
    forest.fit_forest(
        sets,
        [FitSpec(Forest(2, max_depth=2, inputs_per_split="all"), 0)] * 5,
        None,
        subtree_rows=2_500,
    )
    assert (
        len(concurrency_levels) >= 5
        and max(concurrency_levels) <= 2
        and max(payload_sizes) < 12 * grid.no_split
    )


def test_row_partitioning_at_large_top_level_nodes_matches_tree_traversal(
    grid, monkeypatch
):
    rng = np.random.default_rng(0)
    bins = generate_random_bins(grid, 30_000)
    ones = np.ones(30_000)
    targets = (bins / grid.widths[:, None]).sum(axis=0, keepdims=True) + (bins[-1] == 3)
    block = Block(0, rng.integers(0, 1 << 63, 30_000), bins, targets, ones, ones)
    sample = BootstrapSample(bins, np.zeros(30_000, int), ones, targets)
    params = Forest(1, max_depth=7)
    job = forest._Job(
        grid,
        params,
        0,
        grow_subtrees(grid, params, np.array([0]), np.array([1]), sample, rng),
        {},
    )
    bootstrap_counts = np.searchsorted(forest._POISSON_CDF, block.uniform(0))
    rows = np.flatnonzero(bootstrap_counts)
    original_goes_right = grid.goes_right
    traversed_row_counts = []
    expected_nodes = np.zeros_like(rows)
    for _ in range(params.max_depth):
        expected_nodes = job.crown.left[expected_nodes] + original_goes_right(
            bins, rows, job.crown.cell[expected_nodes]
        )

    def goes_right_spy(_, bins, rows, cells):
        traversed_row_counts.append(len(rows))
        return original_goes_right(bins, rows, cells)

    monkeypatch.setattr(BinGrid, "goes_right", goes_right_spy)
    np.testing.assert_equal(
        job._drawn(block, 0), (rows, bootstrap_counts[rows], expected_nodes)
    )
    assert 0 < sum(traversed_row_counts) < 2 * len(rows)
