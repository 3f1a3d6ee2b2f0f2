"""Evaluate deployed models against observed outcomes and select their decision thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from holdfast.functions.sql import finite
from holdfast.models.model import Bundle
from holdfast.models.scoring import (
    FINAL_BUNDLE_NAME,
    require_final_bundle,
    score_with_bundles,
)
from holdfast.operators import metrics, thresholds
from holdfast.operators.monitoring import with_thresholds
from holdfast.operators.ordering import top_n_per_group
from holdfast.runtime import collect_bounded, materialize, resolve_output_dir, spread
from holdfast.schema import LABEL_COLUMN
from holdfast.sources.model_store import MAX_BUNDLES, load_bundles, read_catalog
from holdfast.sources.sinks import write_parquet
from holdfast.sources.tables import (
    deduplicate_by_key,
    read_outcomes,
    read_subscribers,
    read_table,
)

RELEASE_KEY = ("model_release",)
_ESTIMATOR_KEY = ("task", "model_name")
_SELECTION_METRICS = ["pr_auc", "f1", "recall"]


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's confusion counts and classification rates at its operating threshold."""
    outcomes_df = with_thresholds(
        read_outcomes(spark, data_dir), read_table(spark, data_dir, "monitor_settings")
    )
    return metrics.with_rates(
        metrics.confusion_counts(outcomes_df, [*RELEASE_KEY, "threshold"], "threshold")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's confusion matrix (actual by predicted class), suitable for a heatmap."""
    return metrics.confusion_matrix(binary_metrics(spark, data_dir), RELEASE_KEY)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's exact ROC-AUC and average precision."""
    return metrics.ranking_metrics(read_outcomes(spark, data_dir), RELEASE_KEY)


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC (within 0.005) and average precision (within 0.01) per release and month, without a sort."""
    group_cols = [*RELEASE_KEY, "batch_month"]
    return metrics.approximate_ranking_metrics(
        read_outcomes(spark, data_dir, group_cols), group_cols
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's full precision-recall curve."""
    return metrics.precision_recall_curve(read_outcomes(spark, data_dir), RELEASE_KEY)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 among each release's observed scores."""
    return thresholds.best_f1_threshold(read_outcomes(spark, data_dir), RELEASE_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each release's trade-off between false negatives and false positives at 101 thresholds."""
    return thresholds.threshold_sweep(read_outcomes(spark, data_dir), RELEASE_KEY)


def grid_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    criteria: Sequence[str] = tuple(thresholds.CRITERIA),
) -> DataFrame:
    """Select each release's best grid threshold per criterion, and write all scores to ``threshold_history``."""
    history_df = thresholds.criterion_history(
        threshold_sweep(spark, data_dir), RELEASE_KEY, criteria
    )
    saved_history_df = write_parquet(
        history_df,
        f"{resolve_output_dir(spark, 'grid_thresholds', output_dir)}/threshold_history",
    )
    return thresholds.best_grid_thresholds(saved_history_df, RELEASE_KEY)


def _read_estimates(
    spark: SparkSession, data_dir: str, actual_expr: str, predicted_expr: str
) -> DataFrame:
    log_df = read_table(spark, data_dir, "estimate_log").filter(
        f"{actual_expr} is not null and {predicted_expr} is not null"
    )
    return deduplicate_by_key(
        log_df,
        "estimate_id",
        [*_ESTIMATOR_KEY, f"{actual_expr} as actual", f"{predicted_expr} as predicted"],
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each secondary-task regressor against the observed values."""
    estimates_df = _read_estimates(
        spark, data_dir, finite("actual_value"), finite("predicted_value")
    )
    return metrics.regression_metrics(estimates_df, _ESTIMATOR_KEY)


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each engagement classifier against the observed classes."""
    return metrics.multiclass_metrics(
        _read_estimates(spark, data_dir, "actual_class", "predicted_class"),
        _ESTIMATOR_KEY,
    )


def _evaluate_bundles(
    customers_df: DataFrame, bundles: Mapping[str, Bundle]
) -> DataFrame:
    outcomes_df = score_with_bundles(spread(customers_df), bundles).withColumnRenamed(
        LABEL_COLUMN, "label"
    )
    return metrics.classifier_metrics(outcomes_df, ["bundle"], "threshold").drop(
        "threshold"
    )


def _rank_bundles(metrics_df: DataFrame) -> DataFrame:
    return top_n_per_group(
        metrics_df.fillna(0.0, _SELECTION_METRICS),
        [*map(desc, _SELECTION_METRICS), "bundle"],
        MAX_BUNDLES,
        "model_rank",
    )


def select_best_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all customers with every stored candidate in one scan, and return the ranked candidates in long format."""
    candidates = {
        name: bundle
        for name, bundle in load_bundles(spark, model_dir or data_dir).items()
        if name != FINAL_BUNDLE_NAME
    }
    ranked_df = _rank_bundles(
        _evaluate_bundles(read_subscribers(spark, data_dir), candidates)
    )
    unpivoted_df = ranked_df.unpivot(
        ["bundle", "model_rank"], _SELECTION_METRICS, "metric", "score"
    )
    return unpivoted_df.selectExpr(
        "bundle", "metric", "score", "model_rank", "model_rank = 1 as selected"
    )


def model_catalog(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the available models with their thresholds and metrics: the default first, then candidates by rank.

    A model store written by a training job already contains ranks, families and test metrics, so no customer data
    is read. For any other store, the bundles are evaluated on all customers.
    """
    store_dir = model_dir or data_dir
    metric_names = [*metrics.SUMMARY_RATES, "roc_auc", "pr_auc"]
    catalog_df = read_catalog(spark, store_dir)
    has_test_metrics = dict(
        collect_bounded(
            catalog_df.selectExpr("bundle", "size(metrics) > 0"), MAX_BUNDLES, "bundles"
        )
    )
    require_final_bundle(has_test_metrics)
    if all(has_test_metrics.values()):
        count_exprs = [
            f"bigint(metrics.{name}) as {name}" for name in metrics.CONFUSION_COLUMNS
        ]
        metric_exprs = [
            *count_exprs,
            *(f"metrics.{name}" for name in metric_names),
            "family",
        ]
    else:
        metrics_df = materialize(
            _evaluate_bundles(
                read_subscribers(spark, data_dir), load_bundles(spark, store_dir)
            )
        )
        ranks_df = _rank_bundles(
            metrics_df.filter(col("bundle") != FINAL_BUNDLE_NAME)
        ).select("bundle", "model_rank")
        catalog_df = (
            catalog_df.drop("model_rank")
            .join(metrics_df, "bundle", "left")
            .join(ranks_df, "bundle", "left")
        )
        metric_exprs = [*metrics.CONFUSION_COLUMNS, *metric_names]
    metadata_exprs = [
        "bundle",
        "model_name",
        "model_label",
        "kind",
        "threshold",
        f"bundle = '{FINAL_BUNDLE_NAME}' as is_default",
    ]
    return catalog_df.selectExpr(
        *metadata_exprs, "model_rank as catalog_rank", *metric_exprs
    ).orderBy("catalog_rank")
