"""Tests for input size, subsampling and histogram counts in boosting passes, using synthetic data."""

import pickle

import numpy as np
import pytest

from holdfast.models import blocks, boosting
from holdfast.models.histograms import compute_histogram
from holdfast.models.specs import BoostingSpec
from holdfast.models.training_sets import FitSpec
from tests.test_histograms import make_training_sets, total_in_this_process


def test_pass_reads_compact_rows_without_resampling(spark, monkeypatch):
    original_uniform = blocks.Block.uniform
    draws = []
    serialized_sizes = []

    def spy_total(passes, statistics):
        serialized_sizes.append(len(pickle.dumps(passes._blocks.collect())))
        return total_in_this_process(passes, statistics)

    monkeypatch.setattr(
        blocks.Block,
        "uniform",
        lambda block, draw: draws.append(draw) or original_uniform(block, draw),
    )
    monkeypatch.setattr(blocks.Passes, "total", spy_total)
    boosting.fit_boosting(
        sets := make_training_sets(spark),
        [FitSpec(BoostingSpec(stages=5), 0)],
        "oversample",
    )
    assert not draws and max(serialized_sizes) < 50 * sets.sizes[0]


def test_compaction_preserves_per_block_subsamples():
    rng = np.random.default_rng(0)
    input_blocks = []
    stages = range(2, 5)
    for num_rows, max_copies in ((40, 5), (7, 1), (90, 700)):
        hashes = rng.integers(0, 1 << 63, num_rows)
        copies = rng.integers(1, max_copies + 1, num_rows)
        input_blocks.append(
            blocks.Block(
                0,
                hashes,
                np.zeros((1, num_rows)),
                np.zeros((1, num_rows)),
                np.ones(num_rows),
                copies,
            )
        )
    (compacted,) = boosting._compact_blocks([0], iter(input_blocks))

    def draw_reference_counts(block, stage):
        counts = (block.uniform(stage) < 0.7).astype(int)
        has_copies = block.copies > 1
        counts[has_copies] = np.random.default_rng([block.seed, stage]).binomial(
            block.copies[has_copies], 0.7
        )
        return counts

    expected = [
        np.concatenate([draw_reference_counts(block, stage) for block in input_blocks])
        for stage in stages
    ]
    np.testing.assert_array_equal(
        boosting._draw_subsample_counts(compacted, stages, 0.7), expected
    )


@pytest.mark.parametrize("most", [2, 6_000, 1 << 31])
def test_packed_histogram_counts_are_exact(most):
    rng = np.random.default_rng(0)
    widths = np.array([48, 47, 1, 256])
    bins = np.array([rng.integers(0, width, 20_000) for width in widths], np.uint8)
    first_counts, second_counts = rng.integers(0, most, (2, 20_000), np.uint32)
    row_stats = [first_counts, rng.integers(-8, 8, 20_000) / 4, second_counts]
    expected = [
        np.concatenate([np.bincount(column, weights) for column in bins])
        for weights in row_stats
    ]
    np.testing.assert_array_equal(
        compute_histogram(widths, bins, np.zeros(20_000, np.uint8), 1, row_stats),
        expected,
    )
