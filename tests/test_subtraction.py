"""Tests for histogram subtraction on synthetic data: boosting aggregates only the smaller child of each split."""

import numpy as np
import pytest

from holdfast.models import blocks, boosting, histograms
from holdfast.models.specs import BoostingSpec, PredictionTask
from holdfast.models.training_sets import FitSpec, TrainingSets
from tests.test_histograms import total_in_this_process

SIGNAL_EXPR = "a * b + int(kind = '3') + sin(id * id)"


def gains(grid, histogram, cells):
    weights, residuals = boosting._leaf_sums(grid, histogram, cells)
    return (residuals**2 / np.maximum(weights, 1)).reshape(-1, 2).sum(axis=1)


@pytest.mark.parametrize(
    ("target", "classes", "balance"),
    [
        (SIGNAL_EXPR, (), None),
        (f"int({SIGNAL_EXPR} > 1)", (0, 1), "oversample"),
        (f"int(sign(int({SIGNAL_EXPR})))", (-1, 0, 1), None),
    ],
    ids=["number", "binary", "classes"],
)
def test_histogram_subtraction_aggregates_fewer_rows_with_same_margins(
    spark, monkeypatch, target, classes, balance
):
    df = spark.range(3_000).selectExpr(
        "id", "sin(id) as a", "id % 5 as b", "string(id % 7) as kind"
    )
    task = PredictionTask("y", ("a", "b", "kind"), classes)
    sets = TrainingSets(
        df.selectExpr("*", f"{target} as y"), task, "id", {"all": "true"}
    )
    fit_specs = [
        FitSpec(BoostingSpec(stages=5), 0),
        FitSpec(BoostingSpec(stages=3, max_depth=5, min_leaf=4), 0),
    ]
    features = sets.preparations[0].encode(
        df.toArrow().combine_chunks().to_batches()[0]
    )
    original_sums = histograms.BinnedRows.sums
    original_best_cells = boosting._best_cells
    row_counts = []
    levels_by_run = []

    def best_cells_with_consistent_ties(grid, histogram, min_leaf):
        """Check histograms and split gains against the first run and reuse its splits, since rounding decides ties."""
        levels_by_run[-1].append(
            (histogram, cells := original_best_cells(grid, histogram, min_leaf))
        )
        ref_histogram, ref_cells = levels_by_run[0][len(levels_by_run[-1]) - 1]
        np.testing.assert_allclose(histogram, ref_histogram, rtol=1e-6, atol=1e-5)
        np.testing.assert_allclose(
            gains(grid, ref_histogram, cells),
            gains(grid, ref_histogram, ref_cells),
            rtol=1e-9,
            atol=1e-12,
        )
        return ref_cells

    def sums_spy(binned, node, nodes, amounts):
        row_counts[-1] += len(node)
        return original_sums(binned, node, nodes, amounts)

    def fit_and_get_margins(subtraction_threshold):
        row_counts.append(0)
        levels_by_run.append([])
        monkeypatch.setattr(boosting, "_SUBTRACTING_ROWS", subtraction_threshold)
        return [
            trees.margin(features)
            for trees in boosting.fit_boosting(sets, fit_specs, balance)
        ]

    monkeypatch.setattr(boosting, "_best_cells", best_cells_with_consistent_ties)
    distributed_margins = fit_and_get_margins(0)
    monkeypatch.setattr(histograms.BinnedRows, "sums", sums_spy)
    monkeypatch.setattr(blocks.Passes, "total", total_in_this_process)
    baseline_margins = fit_and_get_margins(10_000)
    subtraction_margins = fit_and_get_margins(0)
    np.testing.assert_allclose(
        [subtraction_margins, distributed_margins],
        [baseline_margins, baseline_margins],
        atol=1e-6,
    )
    assert row_counts[-1] < 0.6 * row_counts[-2]
