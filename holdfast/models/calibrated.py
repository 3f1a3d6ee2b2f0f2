"""Binary classifiers with probabilities calibrated by cross-fitting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from holdfast.models.fitting import fit_model_variants, predict_held_out
from holdfast.models.model import Model, apply_link
from holdfast.models.preparation import Records
from holdfast.models.specs import CHURN, ModelSpec, PredictionTask
from holdfast.models.validation import (
    Experiment,
    with_label_and_score,
    build_fold_holdouts,
)
from holdfast.operators.calibration import fit_isotonic, fit_sigmoid
from holdfast.operators.splits import assign_folds
from holdfast.runtime import collect_bounded, run_concurrently, materialize
from holdfast.schema import ID_COLUMN

CALIBRATION_FOLDS = 5
# An isotonic fit on n rows has roughly n^(1/3) levels.
MAX_ISOTONIC_LEVELS = 1_000_000


@dataclass
class CalibrationMap:
    """Maps margins to probabilities by interpolating ``margins`` and ``levels``, or by a sigmoid if they are empty."""

    slope: float = 0.0
    intercept: float = 0.0
    margins: Sequence[float] = ()
    levels: Sequence[float] = ()

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        if self.levels:
            return np.interp(margins, self.margins, self.levels)
        return apply_link("logistic", self.slope * margins + self.intercept)


def _mean_calibrated_probability(
    maps: Sequence[CalibrationMap], *margins: np.ndarray
) -> np.ndarray:
    return np.mean(
        [calibrate(fold_margins) for calibrate, fold_margins in zip(maps, margins)],
        axis=0,
    )


@dataclass
class CalibratedModel:
    """An ensemble that calibrates each fold model's margin with that fold's map and averages the probabilities."""

    members: Sequence[Model]
    maps: Sequence[CalibrationMap]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw input columns used by any member model."""
        return tuple(
            dict.fromkeys(name for model in self.members for name in model.inputs)
        )

    @property
    def combine(self) -> Callable[..., np.ndarray]:
        """The function that combines the members' margins into probabilities."""
        return partial(_mean_calibrated_probability, self.maps)

    def predict(self, records: Records) -> np.ndarray:
        """Return calibrated probabilities as an array of shape (1, number of records)."""
        return self.combine(*(model.margin(records) for model in self.members))


def _fit_sigmoid_maps(scored: DataFrame, folds: int) -> dict[int, CalibrationMap]:
    rows = collect_bounded(fit_sigmoid(scored, ["model_no"]), folds, "calibration maps")
    return {row.model_no: CalibrationMap(row.slope, row.intercept) for row in rows}


def _fit_isotonic_maps(scored: DataFrame, folds: int) -> dict[int, CalibrationMap]:
    levels_df = fit_isotonic(scored, ["model_no"])
    curves: dict[int, dict[float, float]] = {}
    for fold, low, high, level in sorted(
        collect_bounded(levels_df, MAX_ISOTONIC_LEVELS * folds, "isotonic levels")
    ):
        curves.setdefault(fold, {}).update({low: level, high: level})
    return {
        fold: CalibrationMap(margins=list(curve), levels=list(curve.values()))
        for fold, curve in curves.items()
    }


_CALIBRATION_METHODS = {"sigmoid": _fit_sigmoid_maps, "isotonic": _fit_isotonic_maps}


def fit_calibrated(
    df: DataFrame,
    spec: ModelSpec,
    methods: Sequence[str] = tuple(_CALIBRATION_METHODS),
    folds: int = CALIBRATION_FOLDS,
    task: PredictionTask = CHURN,
    key: str = ID_COLUMN,
) -> dict[str, CalibratedModel]:
    """For each stratified fold, train on the other folds and fit one calibration map per method on the held-out fold."""
    if unknown := [method for method in methods if method not in _CALIBRATION_METHODS]:
        raise ValueError(
            f"Unknown calibration method {unknown}; choose from {list(_CALIBRATION_METHODS)}."
        )
    folds_df = materialize(assign_folds(df, key, {"fold": folds}, task.target))
    holdouts = build_fold_holdouts("fold", folds)
    (fitted,) = fit_model_variants(
        Experiment.prepare(folds_df, task, holdouts, key).sets, [spec]
    )
    margin_models = [
        (replace(fitted[name], link="identity"), holdout.score)
        for name, holdout in holdouts.items()
    ]
    scored = with_label_and_score(predict_held_out(folds_df, task, margin_models))
    models = list(fitted.values())
    fitted_maps = run_concurrently(
        df.sparkSession,
        *(partial(_CALIBRATION_METHODS[method], scored, folds) for method in methods),
    )
    return {
        method: CalibratedModel(
            [models[fold] for fold in sorted(maps)],
            [maps[fold] for fold in sorted(maps)],
        )
        for method, maps in zip(methods, fitted_maps)
    }
