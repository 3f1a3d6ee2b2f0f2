"""Tests for histogram aggregation in boosting passes, using synthetic data."""

import numpy as np
import pytest

from holdfast.models import blocks, boosting, training_sets
from holdfast.models.histograms import compute_histogram
from holdfast.models.specs import BoostingSpec, PredictionTask
from holdfast.operators.partials import FAN_IN

TASK = PredictionTask("y", ("a", "b", "kind"), classes=(0, 1, 2))


def make_training_sets(spark):
    features_df = spark.range(1_600).selectExpr(
        "id", "sin(id) as a", "id % 5 as b", "string(id % 7) as kind"
    )
    labelled_df = features_df.selectExpr("*", "int(a * b > 1) + int(kind = '3') as y")
    return training_sets.TrainingSets(labelled_df, TASK, "id", {"all": "true"})


@pytest.mark.parametrize(
    "widths", [[48, 2, 1, 255, 3, 48, 5, 256, 7], [3, 1_000, 4, 1]]
)
@pytest.mark.parametrize(("nodes", "lines"), [(1, 2), (4, 3), (32, 4)])
def test_joint_histogram_matches_per_column_histograms(widths, nodes, lines):
    rng, widths = np.random.default_rng(0), np.array(widths)
    bins = np.array(
        [rng.integers(0, width, 5_000) for width in widths],
        np.min_scalar_type(widths.max() - 1),
    )
    node_ids = rng.integers(0, nodes, 5_000).astype(np.uint8)
    row_stats = rng.normal(size=(lines, 5_000))
    expected = np.zeros((nodes, widths.sum(), lines))
    for offset, column in zip(np.cumsum(widths) - widths, bins):
        np.add.at(expected, (node_ids, offset + column), row_stats.T)
    np.testing.assert_allclose(
        compute_histogram(widths, bins, node_ids, nodes, row_stats),
        expected.reshape(-1, lines).T,
        atol=1e-11,
    )


def test_joint_histogram_handles_wide_columns_in_large_batches():
    rng = np.random.default_rng(0)
    widths = np.array([48, 47, 3, 48, 256, 5])
    bins = np.array([rng.integers(0, width, 20_000) for width in widths], np.uint8)
    row_stats = rng.normal(size=(3, 20_000))
    expected = [
        np.concatenate([np.bincount(column, weights) for column in bins])
        for weights in row_stats
    ]
    np.testing.assert_allclose(
        compute_histogram(widths, bins, np.zeros(20_000, np.uint8), 1, row_stats),
        expected,
        atol=1e-11,
    )


def test_batching_blocks_reduces_histogram_count_without_changing_model(
    spark, monkeypatch
):
    sets, ensembles, histogram_counts = make_training_sets(spark), [], []

    def spy_total(passes, statistics):
        partials = list(statistics(iter(passes._blocks.collect())))
        histogram_counts.append(len(partials))
        return blocks._accumulate({}, partials)

    monkeypatch.setattr(blocks.Passes, "total", spy_total)
    for batch_rows, expected_per_pass in ((1, 6), (1_600, 3)):
        monkeypatch.setattr(boosting, "_RUN_ROWS", batch_rows)
        ensembles += boosting.fit_boosting(
            sets,
            [training_sets.FitSpec(BoostingSpec(stages=7, max_depth=2), 0)],
            "oversample",
        )
        assert histogram_counts[-1] == expected_per_pass
    inputs = sets.preparations[0].encode(
        sets._rows.toArrow().combine_chunks().to_batches()[0]
    )
    np.testing.assert_allclose(
        *(ensemble.margin(inputs) for ensemble in ensembles), atol=1e-6
    )


def test_evaluating_all_splits_and_tree_traversal_produce_identical_trees(
    spark, monkeypatch
):
    sets, ensembles = make_training_sets(spark), []
    for rows_per_node in (0, 10_000):
        monkeypatch.setattr(boosting, "_TESTED_ROWS_PER_NODE", rows_per_node)
        monkeypatch.setattr(blocks.Passes, "total", total_in_this_process)
        ensembles += boosting.fit_boosting(
            sets, [training_sets.FitSpec(BoostingSpec(stages=3, max_depth=4), 0)], None
        )
    np.testing.assert_equal(*map(vars, ensembles))


def total_in_this_process(passes, statistics):
    return blocks._accumulate({}, statistics(iter(passes._blocks.collect())))


def test_pass_over_many_shards_avoids_shuffle(spark, monkeypatch):
    original_total = blocks.Passes.total
    task_counts = []

    def spy_total(passes, statistics):
        task_counts.append(passes._blocks.getNumPartitions())
        return original_total(passes, statistics)

    monkeypatch.setattr(training_sets, "MAX_SHARD_ROWS", 40)
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(blocks.Passes, "total", spy_total)
    boosting.fit_boosting(
        make_training_sets(spark),
        [training_sets.FitSpec(BoostingSpec(stages=1), 0)],
        None,
    )
    assert max(task_counts) <= FAN_IN
