import numpy as np
import pytest

from holdfast.models.calibrated import fit_calibrated
from holdfast.models.scoring import prediction
from holdfast.sources.tables import read_outcomes, read_subscribers
from tests.helpers import roc_auc
from tests.quick_models import QUICK_CHURN_MODELS


def read_outcomes_by_release(spark, data_dir):
    return read_outcomes(spark, data_dir).toPandas().groupby("model_release")


def reference_isotonic_fit(positive_counts, row_counts):
    pools = []
    for pool in zip(positive_counts, row_counts, [1] * len(row_counts)):
        pools.append(np.array(pool))
        while (
            len(pools) > 1
            and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return [
        num_positives / num_rows
        for num_positives, num_rows, num_points in pools
        for _ in range(num_points)
    ]


@pytest.mark.parametrize(
    ("name", "method"),
    [
        ("random_forest", "sigmoid"),
        ("gradient_boosting", "isotonic"),
        ("mlp_classifier", "sigmoid"),
    ],
)
def test_calibration_supports_each_model_family(spark, small_dir, name, method):
    customers_df = read_subscribers(spark, small_dir)
    model = fit_calibrated(customers_df, QUICK_CHURN_MODELS[name], [method], folds=3)[
        method
    ]
    predictions = customers_df.select(
        "churn", prediction(spark, model).alias("p")
    ).toPandas()
    assert (
        predictions.p.between(0, 1).all()
        and abs(predictions.p.mean() - predictions.churn.mean()) < 0.05
    )


def test_rejects_unknown_calibration_method(spark, small_dir):
    with pytest.raises(ValueError, match="Unknown calibration method"):
        fit_calibrated(
            read_subscribers(spark, small_dir),
            QUICK_CHURN_MODELS["logistic_regression"],
            ["beta"],
        )
