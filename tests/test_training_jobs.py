import dataclasses
import math

import numpy as np
import pytest

from holdfast.models import specs
from holdfast.models.scoring import prediction
from holdfast.plans import portfolio
from holdfast.plans.splits import walk_forward_folds
from holdfast.sources import model_store
from tests.helpers import roc_auc

LOGISTIC_SPEC = specs.CHURN_MODELS["logistic_regression"]
QUICK_GRIDS = {
    specs.LinearSpec: {"c": (0.01, 1.0)},
    specs.Forest: {"inputs_per_split": ("sqrt", "log2")},
    specs.BoostingSpec: {"max_depth": (2, 4)},
    specs.NetworkSpec: {"layers": ((4,), (8, 4))},
}


def read_report(spark, path):
    return spark.read.csv(
        str(path), header=True, inferSchema=True, multiLine=True, escape='"'
    )


def score_rows(spark, model, df):
    return df.withColumn("p", prediction(spark, model)).toPandas()


def test_sample_param_grid_returns_distinct_reproducible_trials():
    trials = specs.sample_param_grid(specs.SEARCH_GRIDS[specs.BoostingSpec])
    assert len({tuple(params.items()) for params in trials}) == 20
    assert trials == specs.sample_param_grid(specs.SEARCH_GRIDS[specs.BoostingSpec])
    assert len(specs.sample_param_grid(specs.SEARCH_GRIDS[specs.LinearSpec])) == 6
    for spec in specs.CHURN_MODELS.values():
        assert set(specs.SEARCH_GRIDS[type(spec.settings)]) <= set(
            dataclasses.asdict(spec.settings)
        )


def test_save_overwrites_only_given_bundles_and_failed_save_is_not_loadable(
    spark, small_dir, tmp_path, monkeypatch
):
    bundles = model_store.load_bundles(spark, small_dir)
    store_dir = str(tmp_path)
    model_store.save_bundles(spark, store_dir, bundles)
    model_store.save_bundles(spark, store_dir, {"final": bundles["random_forest"]})
    assert model_store.list_candidate_names(spark, store_dir) == [
        name for name in bundles if name != "final"
    ]
    assert model_store.load_bundle(spark, store_dir).model_name == "random_forest"

    monkeypatch.setattr(model_store, "_unit_table", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        model_store.save_bundles(spark, store_dir, bundles)
    with pytest.raises(model_store.UnknownModelError, match="no models in"):
        model_store.load_bundles(spark, store_dir)


def test_model_store_errors_identify_missing_models(spark, small_dir, tmp_path):
    with pytest.raises(model_store.UnknownModelError, match="no models in"):
        portfolio.score_portfolio(spark, small_dir, model_dir=str(tmp_path))
    with pytest.raises(
        model_store.UnknownModelError, match="no bundle 'Random_Forest'"
    ):
        model_store.load_bundle(spark, small_dir, "Random_Forest")
