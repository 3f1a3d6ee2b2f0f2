"""Tests for weight decay over long neural network training runs, using synthetic data."""

import numpy as np

from holdfast.models import blocks, network
from holdfast.models.specs import NetworkSpec, PredictionTask
from holdfast.models.training_sets import FitSpec, TrainingSets


def test_unused_input_weights_never_become_subnormal(spark, monkeypatch):
    df = spark.range(4_000).selectExpr(
        "id", "sin(id) as a", "1D as unused", "2 * sin(id) as y"
    )
    sets = TrainingSets(df, PredictionTask("y", ("a", "unused")), "id", {"all": "true"})
    original_total = blocks.Passes.total
    states = []

    def spy_total(passes, statistics):
        sums = original_total(passes, statistics)
        states.extend(np.ravel(sums.get((0, "state"), [])))
        return sums

    monkeypatch.setattr(blocks.Passes, "total", spy_total)
    settings = NetworkSpec(
        layers=(8,),
        learning_rate=0.01,
        max_passes=3,
        early_stopping=False,
        batch_rows=1,
    )
    (layers,) = network.fit_network(sets, [FitSpec(settings, 0)], None)
    magnitudes = np.abs(states)
    records = df.toArrow().combine_chunks().to_batches()[0]
    assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).tiny
    np.testing.assert_allclose(
        layers.margin(sets.preparations[0].encode(records))[0], records["y"], atol=0.1
    )
