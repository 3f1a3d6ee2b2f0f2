"""Fit models of any family on training sets, and score the rows that each of them has not seen."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.sql import quoted
from holdfast.models.boosting import fit_boosting
from holdfast.models.forest import fit_forest
from holdfast.models.linear import fit_linear
from holdfast.models.model import Model, Predictor, columns_to_list_array, fits_a_task
from holdfast.models.network import fit_network
from holdfast.models.scoring import Scorer, share
from holdfast.models.specs import (
    BoostingSpec,
    Forest,
    LinearSpec,
    ModelSpec,
    NetworkSpec,
    PredictionTask,
)
from holdfast.models.training_sets import (
    FitSpec,
    TrainingSets,
    matching_indices_expr,
    encode_target_expr,
)
from holdfast.runtime import materialize
from holdfast.schema import ID_COLUMN, SEED

_TRAINERS = {
    LinearSpec: fit_linear,
    Forest: fit_forest,
    BoostingSpec: fit_boosting,
    NetworkSpec: fit_network,
}


def fit_model_variants(
    sets: TrainingSets, specs: Sequence[ModelSpec]
) -> list[dict[str, Model]]:
    """Fit variants of one model on every set, in shared passes. Returns each variant's models by set name."""
    first = specs[0]
    if any(
        (type(spec.settings), spec.balance) != (type(first.settings), first.balance)
        for spec in specs
    ):
        raise ValueError(
            "Models that share passes must have the same family and class balancing."
        )
    fits = [
        FitSpec(spec.settings, subset)
        for spec in specs
        for subset in range(len(sets.names))
    ]
    cores = iter(_TRAINERS[type(first.settings)](sets, fits, first.balance))
    link = sets.task.link
    if isinstance(first.settings, Forest):
        link = "shares" if sets.task.outputs > 1 else "identity"
    return [
        {
            name: Model(preparation, next(cores), link)
            for name, preparation in zip(sets.names, sets.preparations)
        }
        for _ in specs
    ]


def fit_model(
    rows: DataFrame,
    task: PredictionTask,
    spec: ModelSpec,
    key: str = ID_COLUMN,
    seed: int = SEED,
) -> Model:
    """Fit one model, preparation included, on all rows that have a target."""
    return fit_model_variants(
        TrainingSets(rows, task, key, {"all": "true"}, seed), [spec]
    )[0]["all"]


def predict_held_out(
    rows: DataFrame,
    task: PredictionTask,
    models: Sequence[tuple[Predictor, str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score with each model the rows that meet its SQL condition: in one scan, if all models fit a task.

    Returns the columns ``keep``, the ``target`` as ``target_value`` gives it, the ``model_no`` and the array
    ``prediction``. The result is checkpointed, so that the models can leave the executors at once.
    """
    tagged = rows.selectExpr(
        *map(quoted, dict.fromkeys([*keep, *task.features])),
        f"{encode_target_expr(task)} as target",
        f"{matching_indices_expr([condition for _, condition in models])} as _models",
    ).filter("target is not null and size(_models) > 0")
    carried = [*keep, "target"]
    features = task.features
    if not all(fits_a_task(model) for model, _ in models):
        parts = (
            Scorer(rows.sparkSession, [model])
            .all_outputs(
                tagged.filter(f"array_contains(_models, {number})"), "prediction"
            )
            .selectExpr(*map(quoted, carried), f"{number} as model_no", "prediction")
            for number, (model, _) in enumerate(models)
        )
        return materialize(reduce(DataFrame.union, parts))
    shared = share(rows.sparkSession, [model for model, _ in models])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["_models"].flatten().to_numpy()
            owners = pc.list_parent_indices(batch["_models"])
            for number in np.unique(numbers):
                own = batch.drop_columns("_models").take(
                    owners.filter(numbers == number)
                )
                predicted = shared.value[number].predict(
                    {name: own[name] for name in features}
                )
                added = {
                    "model_no": np.full(len(own), number),
                    "prediction": columns_to_list_array(predicted),
                }
                yield pa.record_batch({name: own[name] for name in carried} | added)

    schema = tagged.selectExpr(
        *map(quoted, carried), "0 as model_no", "array(0D) as prediction"
    ).schema
    try:
        return materialize(tagged.mapInArrow(score, schema.toNullable()))
    finally:
        shared.destroy()
