import numpy as np
import pytest

from holdfast.operators import metrics
from holdfast.plans import evaluation
from holdfast.sources.tables import read_outcomes
from tests.helpers import average_precision, roc_auc


@pytest.fixture
def four_scores(spark):
    return spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label long, score double"
    )


def test_computes_rates_from_confusion_counts(spark):
    counts_df = spark.createDataFrame(
        [(1536, 260, 99, 105), (0, 0, 0, 0)], "tn long, fp long, fn long, tp long"
    )
    typical_row, zero_row = metrics.with_rates(counts_df).collect()
    assert typical_row[4:] == pytest.approx(
        (0.8205, 0.287671, 0.514706, 0.369069), abs=1e-6
    )
    assert zero_row[4:] == (0.0,) * 4
    assert metrics.confusion_matrix(counts_df.limit(1)).collect() == [
        (0, 1536, 260),
        (1, 99, 105),
    ]


def test_average_precision_is_not_interpolated(four_scores):
    assert tuple(metrics.ranking_metrics(four_scores).first()) == pytest.approx(
        (2, 2, 0.75, 5 / 6)
    )


def test_ranking_metrics_with_ties_match_pairwise_reference(spark, many_buckets):
    rng = np.random.default_rng(3)
    labels = (rng.random(1_500) < 0.2).astype(int)
    scores = np.where(rng.random(1_500) < 0.34, 0.5, np.round(rng.normal(labels), 2))
    df = spark.createDataFrame(
        list(zip(labels.tolist(), scores.tolist())), "label long, score double"
    )
    row = metrics.classifier_metrics(df).first()
    assert (row.roc_auc, row.pr_auc) == pytest.approx(
        (roc_auc(labels, scores), average_precision(labels, scores))
    )
    assert (row.tp, row.fp) == (
        labels[scores >= 0.5].sum(),
        (1 - labels)[scores >= 0.5].sum(),
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_ranking_metrics_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    group_cols = ["model_release", "batch_month"]
    exact = sorted(
        metrics.ranking_metrics(
            read_outcomes(spark, folder, group_cols), group_cols
        ).collect()
    )
    for actual, expected in zip(
        sorted(evaluation.ranking_metrics_approx(spark, folder).collect()),
        exact,
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual.roc_auc == pytest.approx(expected.roc_auc, abs=0.005)
        assert actual.pr_auc == pytest.approx(expected.pr_auc, abs=0.01)


def test_grid_thresholds_writes_history_and_rejects_unknown_criteria(
    spark, small_dir, tmp_path
):
    best_thresholds_df = evaluation.grid_thresholds(spark, small_dir, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "threshold_history")).count()
        == 101 * best_thresholds_df.count()
    )
    with pytest.raises(ValueError, match="Unknown threshold criterion"):
        evaluation.grid_thresholds(spark, small_dir, criteria=["roc"])
