"""Tests that Kernel SHAP scores a neural network's coalitions without encoding each one separately."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.explain import kernel
from holdfast.models.calibrated import CalibratedModel, CalibrationMap
from holdfast.sources.model_store import load_bundle
from holdfast.sources.tables import read_subscribers


@pytest.mark.parametrize("others", [1, 2])
def test_network_fast_path_encodes_fewer_records_with_same_shap_values(
    spark, small_dir, monkeypatch, others
):
    model = load_bundle(spark, small_dir, "mlp_classifier").model
    players = sorted(model.inputs)
    original_encode = model.preparation.encode
    encoded_counts = []
    customers = pa.concat_batches(
        read_subscribers(spark, small_dir).select(*players).toArrow().to_batches()
    )[:499]
    coalitions, weights = kernel.sample_coalitions(
        len(players), kernel.DEFAULT_NUM_COALITIONS
    )

    def compute_shap_values(predictor):
        explainer = kernel._Explainer(
            predictor, customers[:others], coalitions, weights, 0
        )
        return explainer.explain(
            {name: customers[name] for name in players},
            model.predict(customers[:others]).mean(),
        )

    def spy_encode(records, precision):
        encoded_counts.append(len(records[players[0]]))
        return original_encode(records, precision)

    expected, _ = compute_shap_values(
        CalibratedModel([model], [CalibrationMap(slope=1.0)])
    )
    monkeypatch.setattr(model.preparation, "encode", spy_encode)
    np.testing.assert_allclose(compute_shap_values(model)[0], expected, atol=1e-6)
    assert sum(encoded_counts) < others * len(customers) * len(coalitions) / 2
