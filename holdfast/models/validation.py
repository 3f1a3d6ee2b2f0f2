"""Holdout evaluation shared by cross-validation, model selection and backtesting."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, string_array
from holdfast.models.fitting import fit_model_variants, predict_held_out
from holdfast.models.model import Model
from holdfast.models.specs import CHURN, ModelSpec, PredictionTask
from holdfast.models.training_sets import TrainingSets
from holdfast.operators.metrics import classifier_metrics, summarize_folds
from holdfast.operators.splits import EVALUATION_FOLDS, assign_folds
from holdfast.operators.temporal import WalkForward
from holdfast.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_df,
)
from holdfast.schema import ID_COLUMN

_log = logging.getLogger(__name__)

CV_METRICS = ("roc_auc", "pr_auc", "f1", "recall", "precision")
MAX_BACKTEST_FOLDS = 10_000
_BACKTEST_FOLDS_PER_FIT = 16


class Holdout(NamedTuple):
    """SQL predicates that select the training rows (``fit``) and the evaluation rows (``score``)."""

    fit: str
    score: str


def build_fold_holdouts(fold_col: str, num_folds: int) -> dict[str, Holdout]:
    """Build one holdout per fold. Rows with a null fold are excluded."""
    return {
        f"fold {fold}": Holdout(f"{fold_col} != {fold}", f"{fold_col} = {fold}")
        for fold in range(num_folds)
    }


@dataclass
class ValidationResult:
    """Holdout predictions and fitted models for the variants of one model.

    ``predictions`` has the model's ``name``, the ``variant`` number, the ``holdout`` name, the ``target`` and the
    ``prediction`` array. ``models`` holds each variant's models, keyed by holdout. Fits share passes over the data,
    so ``seconds_per_fit`` is the total time divided by the number of fits.
    """

    predictions: DataFrame
    models: list[dict[str, Model]]
    seconds_per_fit: float


@dataclass
class Experiment:
    """A dataset with named holdouts that can be reused to evaluate any number of models."""

    rows: DataFrame
    holdouts: Mapping[str, Holdout]
    sets: TrainingSets

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        task: PredictionTask,
        holdouts: Mapping[str, Holdout],
        key: str = ID_COLUMN,
    ) -> "Experiment":
        """Fit each holdout's preprocessing, class weights and oversampling on its training rows only."""
        train_filters = {name: holdout.fit for name, holdout in holdouts.items()}
        return cls(df, holdouts, TrainingSets(df, task, key, train_filters))

    def only(self, names: Sequence[str]) -> "Experiment":
        """Return this experiment restricted to the named holdouts."""
        return Experiment(
            self.rows,
            {name: self.holdouts[name] for name in names},
            self.sets.only(names),
        )

    def run(
        self, variants: Sequence[ModelSpec], keep: Sequence[str] = ()
    ) -> ValidationResult:
        """Fit and score variants of one model on every holdout. ``keep`` columns pass through to the predictions."""
        start_time = time.perf_counter()
        models = fit_model_variants(self.sets, variants)
        seconds_per_fit = (time.perf_counter() - start_time) / (
            len(variants) * len(self.holdouts)
        )
        _log.info(
            "Fitted %s for %s in %.1f s per fit.",
            variants[0].name,
            self.sets.task.target,
            seconds_per_fit,
        )
        scorers = [
            (fitted[name], holdout.score)
            for fitted in models
            for name, holdout in self.holdouts.items()
        ]
        predictions = predict_held_out(
            self.rows, self.sets.task, scorers, keep
        ).selectExpr(
            *keep,
            f"{literal(variants[0].name)} as name",
            f"int(model_no div {len(self.holdouts)}) as variant",
            f"{string_array(self.holdouts)}[model_no % {len(self.holdouts)}] as holdout",
            "target",
            "prediction",
        )
        return ValidationResult(predictions, models, seconds_per_fit)

    def run_each(
        self, specs: Sequence[ModelSpec], keep: Sequence[str] = ()
    ) -> dict[str, ValidationResult]:
        """Evaluate models of different families concurrently."""
        results = run_concurrently(
            self.sets.spark, *[partial(self.run, [spec], keep) for spec in specs]
        )
        return {spec.name: result for spec, result in zip(specs, results)}


def with_label_and_score(predictions: DataFrame) -> DataFrame:
    """Add the ``label`` and ``score`` columns required by the binary classification metrics."""
    return predictions.selectExpr(
        "*", "bigint(target) as label", "prediction[0] as score"
    )


def cross_validate(
    customers: DataFrame,
    spec: ModelSpec,
    num_folds: int = EVALUATION_FOLDS,
    task: PredictionTask = CHURN,
    key: str = ID_COLUMN,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fold``, ``label`` and out-of-fold ``score``, and a one-row summary across folds."""
    folds_df = materialize(
        assign_folds(customers, key, {"fold": num_folds}, task.target)
    )
    result = Experiment.prepare(
        folds_df, task, build_fold_holdouts("fold", num_folds), key
    ).run([spec], [key, "fold"])
    scored_df = with_label_and_score(result.predictions).select(
        key, "fold", "label", "score"
    )
    summary_df = summarize_folds(
        classifier_metrics(scored_df, ["fold"]), [], CV_METRICS
    )
    return scored_df, summary_df.selectExpr(
        "*", f"{literal(result.seconds_per_fit)} as cv_fit_time_mean"
    )


def backtest(
    df: DataFrame,
    splitter: WalkForward,
    spec: ModelSpec,
    key: str,
    task: PredictionTask = CHURN,
) -> DataFrame:
    """Refit a binary model on each fold's training window and evaluate it on the next period at a 0.5 threshold.

    Only labelled rows are used. Folds with no test rows, or with only one class in the training rows, are skipped.
    """
    is_negative, is_positive = (
        f"{task.target} = {literal(value)}" for value in task.classes
    )
    labelled_df = materialize(df.filter(f"{is_negative} or {is_positive}"))
    sizes_df = splitter.summary(labelled_df, {"positives": is_positive}).filter(
        "train_positives between 1 and train_rows - 1"
    )
    sizes_df = sizes_df.select("fold", "train_rows", "test_rows")
    folds = sorted(collect_bounded(sizes_df, MAX_BACKTEST_FOLDS, "walk-forward folds"))

    scored_dfs = [
        create_small_df(df.sparkSession, [], "fold int, label bigint, score double")
    ]
    for fold_batch in batched(folds, _BACKTEST_FOLDS_PER_FIT):
        holdouts = {
            str(row.fold): Holdout(splitter.trains(row.fold), splitter.tests(row.fold))
            for row in fold_batch
        }
        predictions = (
            Experiment.prepare(labelled_df, task, holdouts, key).run([spec]).predictions
        )
        scored_dfs.append(
            with_label_and_score(predictions).selectExpr(
                "int(holdout) as fold", "label", "score"
            )
        )
    metrics_df = classifier_metrics(reduce(DataFrame.union, scored_dfs), ["fold"])
    fold_sizes_df = create_small_df(
        df.sparkSession, (row.asDict() for row in folds), sizes_df.schema
    )
    return fold_sizes_df.join(
        metrics_df.select("fold", "roc_auc", "precision", "recall", "f1"), "fold"
    )
