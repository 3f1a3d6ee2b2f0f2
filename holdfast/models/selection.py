"""Compare model families, tune the best model, and select classification thresholds.

Test rows are only used for scoring, never for preprocessing, fitting, tuning or threshold selection.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr

from holdfast.functions.sql import literal, string_array
from holdfast.models.model import Bundle, Model
from holdfast.models.scoring import FINAL_BUNDLE_NAME, argmax_class
from holdfast.models.specs import (
    CHURN,
    SEARCH_GRIDS,
    Forest,
    ModelSpec,
    PredictionTask,
    sample_param_grid,
)
from holdfast.models.training_sets import encode_target_expr
from holdfast.models.validation import (
    CV_METRICS,
    Experiment,
    Holdout,
    ValidationResult,
    with_label_and_score,
    build_fold_holdouts,
)
from holdfast.operators import metrics
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.splits import (
    EVALUATION_FOLDS,
    TUNING_FOLDS,
    VALIDATION_FRACTION,
    assign_splits,
)
from holdfast.operators.thresholds import best_f1_threshold
from holdfast.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_df,
)
from holdfast.schema import ID_COLUMN

TEST_HOLDOUT = {"test": Holdout("split != 'test'", "split = 'test'")}
VALIDATION_AND_TEST_HOLDOUTS = {
    "validation": Holdout("split = 'fit'", "split = 'validation'")
} | TEST_HOLDOUT
RANKING_METRICS = ("test_pr_auc", "test_f1", "test_recall", "cv_pr_auc_mean")
TEST_METRICS = (*metrics.SUMMARY_RATES, "roc_auc", "pr_auc", *metrics.CONFUSION_COLUMNS)
_SEARCH_GROUPS = 3


def split_for_selection(
    df: DataFrame, task: PredictionTask, key: str = ID_COLUMN
) -> DataFrame:
    """Return the labeled rows, checkpointed with ``split``, ``eval_fold`` and ``tune_fold`` columns.

    Classification splits are stratified. Only binary tasks, which need a threshold, get a validation split.
    """
    labeled_df = df.filter(f"{encode_target_expr(task)} is not null").select(
        key, *task.features, task.target
    )
    return materialize(
        assign_splits(
            labeled_df,
            key,
            stratify=task.target if task.classes else None,
            validation_share=VALIDATION_FRACTION if task.link == "logistic" else 0.0,
            folds={"eval_fold": EVALUATION_FOLDS, "tune_fold": TUNING_FOLDS},
        )
    )


def _union_predictions(results: Mapping[str, ValidationResult]) -> DataFrame:
    return reduce(DataFrame.union, [result.predictions for result in results.values()])


def _thresholded_metrics(predictions: DataFrame, num_models: int) -> DataFrame:
    """Compute metrics per model and holdout, using the validation threshold for test rows and 0.5 elsewhere."""
    scored_df = with_label_and_score(predictions)
    thresholds_df = best_f1_threshold(
        scored_df.filter("holdout = 'validation'"), ["name"]
    )
    cases = " ".join(
        f"when name = {literal(row['name'])} then {literal(row.threshold)}"
        for row in collect_bounded(thresholds_df, num_models, "thresholds")
    )
    default = literal(metrics.DEFAULT_THRESHOLD)
    threshold = expr(
        f"case when holdout != 'test' then {default} {cases} else {default} end"
    )
    eval_df = scored_df.filter("holdout != 'validation'").withColumn(
        "threshold", threshold
    )
    return metrics.classifier_metrics(eval_df, ["name", "holdout"], "threshold")


def _build_leaderboard(
    metrics_df: DataFrame,
    specs: Sequence[ModelSpec],
    results: Mapping[str, ValidationResult],
    test_columns: Sequence[str],
    cv_metrics: Sequence[str],
    rank_by: Sequence[str],
    tie_breaker: str,
) -> DataFrame:
    """Aggregate per-holdout metrics into one row per model, sorted by rank in a single partition."""
    spark = metrics_df.sparkSession
    metrics_df = materialize(metrics_df)
    specs_df = create_small_df(
        spark,
        (
            vars(spec)
            | {"listed": index, "cv_fit_time_mean": results[spec.name].seconds_per_fit}
            for index, spec in enumerate(specs)
        ),
        "name string, label string, family string, listed int, cv_fit_time_mean double",
    )
    cv_df = metrics.summarize_folds(
        metrics_df.filter("holdout != 'test'"), ["name"], cv_metrics
    )
    test_df = metrics_df.filter("holdout = 'test'").selectExpr("name", *test_columns)
    leaderboard = specs_df.join(cv_df, "name", "left").join(test_df, "name", "left")
    ranked_df = top_n_per_group(
        leaderboard,
        [*map(desc_nulls_last, rank_by), tie_breaker],
        len(specs),
        "model_rank",
    )
    ranked_df = ranked_df.drop("listed")
    return create_small_df(
        spark, (row.asDict() for row in ranked_df.collect()), ranked_df.schema
    ).coalesce(1)


def _alias_test_columns(names: Sequence[str]) -> list[str]:
    return [f"{name} as test_{name}" for name in names]


def extract_test_metrics(metrics_row: Mapping) -> dict[str, float | None]:
    """Extract the test metrics stored in a bundle from a ``classifier_metrics`` row."""
    return {
        name: None if metrics_row[name] is None else float(metrics_row[name])
        for name in TEST_METRICS
    }


def _build_bundle(
    spec: ModelSpec,
    model: Model,
    threshold: float,
    metrics_row: Mapping,
    params: Mapping,
) -> Bundle:
    string_params = {name: str(value) for name, value in params.items()}
    return Bundle(
        spec.name,
        spec.label,
        model,
        threshold,
        spec.family,
        extract_test_metrics(metrics_row),
        string_params,
    )


def prepare_churn_experiment(
    split_df: DataFrame, task: PredictionTask = CHURN
) -> Experiment:
    """Prepare the evaluation folds and the validation and test holdouts from ``split_for_selection`` output."""
    return Experiment.prepare(
        split_df,
        task,
        build_fold_holdouts("eval_fold", EVALUATION_FOLDS)
        | VALIDATION_AND_TEST_HOLDOUTS,
    )


def compare_classifiers(
    experiment: Experiment,
    specs: Sequence[ModelSpec],
    rank_by: Sequence[str] = RANKING_METRICS,
) -> tuple[DataFrame, dict[str, Bundle]]:
    """Return the leaderboard and bundles of the binary classifiers, both ordered best first.

    ``experiment`` should come from ``prepare_churn_experiment``.
    """
    results = experiment.run_each(specs)
    test_columns = [
        "threshold",
        "positives + negatives as test_rows",
        *_alias_test_columns(TEST_METRICS),
    ]
    metrics_df = _thresholded_metrics(_union_predictions(results), len(specs))
    leaderboard = _build_leaderboard(
        metrics_df, specs, results, test_columns, CV_METRICS, rank_by, "name"
    )
    specs_by_name = {spec.name: spec for spec in specs}
    bundles = {}
    for row in leaderboard.collect():
        name = row["name"]
        test_metrics = {metric: row[f"test_{metric}"] for metric in TEST_METRICS}
        bundles[name] = _build_bundle(
            specs_by_name[name],
            results[name].models[0]["test"],
            row.threshold,
            test_metrics,
            {},
        )
    return leaderboard, bundles


@dataclass
class SearchResult:
    """The hyperparameter combinations tried by a search, and each one's mean cross-validated average precision."""

    trials: Sequence[Mapping]
    scores: list[float | None]

    @property
    def best(self) -> int:
        """The index of the highest-scoring trial. Ties go to the earliest trial."""
        return max(range(len(self.trials)), key=lambda trial: self.scores[trial] or 0.0)


def random_search(
    split_df: DataFrame,
    spec: ModelSpec,
    trials: Sequence[Mapping] | None = None,
    task: PredictionTask = CHURN,
) -> SearchResult:
    """Cross-validate the given ``trials``, or a sample of the family's parameter grid, on the same tuning folds."""
    trials = (
        sample_param_grid(SEARCH_GRIDS[type(spec.settings)])
        if trials is None
        else trials
    )
    experiment = Experiment.prepare(
        split_df, task, build_fold_holdouts("tune_fold", TUNING_FOLDS)
    )

    def run_trials(trial_ids: Sequence[int]) -> DataFrame:
        result = experiment.run(
            [spec.tuned(**trials[trial_id]) for trial_id in trial_ids]
        )
        return result.predictions.withColumn("trial", col("variant") + trial_ids[0])

    if isinstance(spec.settings, Forest):
        # Forests are large and do not benefit from shared data passes, so hold only one trial's models at a time.
        predictions = [run_trials([trial_id]) for trial_id in range(len(trials))]
    else:
        # Run groups concurrently to keep the executors busy while one group's statistics are being evaluated.
        groups = batched(range(len(trials)), math.ceil(len(trials) / _SEARCH_GROUPS))
        predictions = run_concurrently(
            split_df.sparkSession, *[partial(run_trials, group) for group in groups]
        )
    fold_metrics_df = metrics.ranking_metrics(
        with_label_and_score(reduce(DataFrame.union, predictions)), ["trial", "holdout"]
    )
    mean_scores = dict(
        collect_bounded(
            fold_metrics_df.groupBy("trial").avg("pr_auc"), len(trials), "trials"
        )
    )
    return SearchResult(
        trials, [mean_scores.get(trial) for trial in range(len(trials))]
    )


def fit_final_bundle(
    experiment: Experiment, spec: ModelSpec, params: Mapping | None = None
) -> Bundle:
    """Select a threshold for the model configured with ``params``, then refit it and evaluate it on the test split.

    See ``VALIDATION_AND_TEST_HOLDOUTS`` for the rows used in each step.
    """
    result = experiment.run([spec.tuned(**params or {})])
    test_metrics = (
        _thresholded_metrics(result.predictions, 1).filter("holdout = 'test'").first()
    )
    return _build_bundle(
        spec,
        result.models[0]["test"],
        test_metrics.threshold,
        test_metrics,
        params or {},
    )


def fit_bundles_without_refit(
    split_df: DataFrame, specs: Sequence[ModelSpec], task: PredictionTask = CHURN
) -> dict[str, Bundle]:
    """Train each model on the fit split, select its threshold on the validation split, and test it without refitting.

    Bundles are ordered by descending test average precision. The best is also returned under ``FINAL_BUNDLE_NAME``.
    """
    experiment = Experiment.prepare(
        split_df, task, {"fit": Holdout("split = 'fit'", "split != 'fit'")}
    )
    results = experiment.run_each(specs, keep=["split"])
    predictions = _union_predictions(results).withColumn("holdout", col("split"))
    metric_rows = collect_bounded(
        _thresholded_metrics(predictions, len(specs)), len(specs), "tested models"
    )
    metrics_by_name = {row["name"]: row for row in metric_rows}
    bundles = [
        _build_bundle(
            spec,
            results[spec.name].models[0]["fit"],
            metrics_by_name[spec.name].threshold,
            metrics_by_name[spec.name],
            {},
        )
        for spec in specs
    ]
    ranked = sorted(
        bundles,
        key=lambda bundle: (-(bundle.metrics["pr_auc"] or 0.0), bundle.model_name),
    )
    return {bundle.model_name: bundle for bundle in ranked} | {
        FINAL_BUNDLE_NAME: ranked[0]
    }


def _run_cross_validation(
    split_df: DataFrame, task: PredictionTask, specs: Sequence[ModelSpec]
) -> dict[str, ValidationResult]:
    holdouts = build_fold_holdouts("eval_fold", EVALUATION_FOLDS) | TEST_HOLDOUT
    return Experiment.prepare(split_df, task, holdouts).run_each(specs)


def _select_best_model(
    leaderboard: DataFrame, results: Mapping[str, ValidationResult]
) -> tuple[DataFrame, Model]:
    return (
        leaderboard.selectExpr("*", "model_rank = 1 as is_best"),
        results[leaderboard.first()["name"]].models[0]["test"],
    )


def compare_regressors(
    split_df: DataFrame, task: PredictionTask, specs: Sequence[ModelSpec]
) -> tuple[DataFrame, Model]:
    """Return the leaderboard ranked by test R-squared, and the best model fitted on all training rows."""
    results = _run_cross_validation(split_df, task, specs)
    predictions = _union_predictions(results).selectExpr(
        "*", "target as actual", "prediction[0] as predicted"
    )
    metrics_df = metrics.regression_metrics(predictions, ["name", "holdout"])
    test_columns = [
        "estimates as test_rows",
        *_alias_test_columns(["rmse", "mae", "r2"]),
    ]
    leaderboard = _build_leaderboard(
        metrics_df, specs, results, test_columns, ["rmse", "r2"], ["test_r2"], "listed"
    )
    return _select_best_model(leaderboard, results)


def compare_multiclass(
    split_df: DataFrame, task: PredictionTask, specs: Sequence[ModelSpec]
) -> tuple[DataFrame, Model]:
    """Return the leaderboard ranked by test macro F1, and the best model fitted on all training rows."""
    results = _run_cross_validation(split_df, task, specs)
    predictions = _union_predictions(results).selectExpr(
        "*",
        f"{string_array(task.classes)}[int(target)] as actual",
        f"{argmax_class('prediction', task.classes)} as predicted",
    )
    metrics_df = metrics.multiclass_metrics(predictions, ["name", "holdout"])
    metric_names = ["accuracy", "f1_macro"]
    test_columns = ["estimates as test_rows", *_alias_test_columns(metric_names)]
    leaderboard = _build_leaderboard(
        metrics_df,
        specs,
        results,
        test_columns,
        metric_names,
        ["test_f1_macro"],
        "listed",
    )
    return _select_best_model(leaderboard, results)
