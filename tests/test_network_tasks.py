"""Tests for neural network training passes over many shards, using synthetic data."""

import numpy as np

from holdfast.models import blocks, network, training_sets
from holdfast.models.specs import NetworkSpec, PredictionTask
from holdfast.operators.partials import FAN_IN


def test_shards_in_same_task_are_trained_independently(spark, monkeypatch):
    monkeypatch.setattr(training_sets, "MAX_SHARD_ROWS", 50)
    df = spark.range(900).selectExpr(
        "id", "sin(id) as a", "string(id % 3) as kind", "int(sin(id) > 0) as y"
    )
    sets = training_sets.TrainingSets(
        df,
        PredictionTask("y", ("a", "kind"), (0, 1)),
        "id",
        {"all": "true", "most": "id > 99"},
    )
    fit_specs = [
        training_sets.FitSpec(
            NetworkSpec(layers=(4,), max_passes=2, batch_rows=8), subset
        )
        for subset in range(2)
    ]
    original_total = blocks.Passes.total
    task_counts = []

    def spy_total(passes, statistics):
        task_counts.append(passes._blocks.getNumPartitions())
        return original_total(passes, statistics)

    monkeypatch.setattr(blocks.Passes, "total", spy_total)
    coalesced_models = network.fit_network(sets, fit_specs, "oversample")
    assert max(task_counts) <= FAN_IN
    monkeypatch.setattr(network, "FAN_IN", 1_000)
    for actual, expected in zip(
        coalesced_models,
        network.fit_network(sets, fit_specs, "oversample"),
        strict=True,
    ):
        np.testing.assert_allclose(actual.weights[0], expected.weights[0], atol=1e-6)
    assert task_counts[-1] == 36
