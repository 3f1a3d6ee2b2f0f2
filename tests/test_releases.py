import math
import shutil

import numpy as np
import pyarrow as pa
import pytest
from holdfast.models import specs
from holdfast.models.scoring import prediction
from holdfast.plans import evaluation, splits
from holdfast.sources.model_store import UnknownModelError, load_bundle, load_bundles
from holdfast.sources.tables import read_subscribers
from holdfast.streaming.serving import score_request_stream
from tests.helpers import average_precision, roc_auc

LOGISTIC_SPEC = specs.CHURN_MODELS["logistic_regression"]


def scored(df, model):
    return df.withColumn("p", prediction(df.sparkSession, model)).toPandas()


def find_best_threshold(scored_pdf, thresholds):
    def f1(threshold):
        return (
            2
            * scored_pdf.churn[scored_pdf.p >= threshold].sum()
            / ((scored_pdf.p >= threshold).sum() + scored_pdf.churn.sum())
        )

    return max(thresholds, key=f1)


@pytest.fixture
def requests_only(small_dir, tmp_path_factory):
    requests_dir = tmp_path_factory.mktemp("requests")
    shutil.copyfile(
        f"{small_dir}/predict_requests.parquet",
        requests_dir / "predict_requests.parquet",
    )
    return str(requests_dir)


def test_catalog_evaluates_bundles_without_stored_metrics(spark, small_dir):
    catalog = {
        row.bundle: row for row in evaluation.model_catalog(spark, small_dir).collect()
    }
    ranks = dict(
        evaluation.select_best_model(spark, small_dir)
        .select("bundle", "model_rank")
        .collect()
    )
    assert {name: row.catalog_rank for name, row in catalog.items()} == ranks | {
        "final": None
    }
    for name, bundle in load_bundles(spark, small_dir).items():
        scored_pdf, row = (
            scored(read_subscribers(spark, small_dir), bundle.model),
            catalog[name],
        )
        assert (row.is_default, row.tp) == (
            name == "final",
            scored_pdf.churn[scored_pdf.p >= bundle.threshold].sum(),
        )
        assert row.roc_auc == pytest.approx(roc_auc(scored_pdf.churn, scored_pdf.p))
        assert row.pr_auc == pytest.approx(
            average_precision(scored_pdf.churn, scored_pdf.p)
        )
