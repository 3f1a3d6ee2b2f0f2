"""Score batch and streaming DataFrames with fitted models.

For a broadcastable model, scoring is a narrow, Arrow-batched projection with no shuffle.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit

from holdfast.functions.sql import literal
from holdfast.models.model import (
    Bundle,
    Model,
    Predictor,
    Trees,
    as_columns,
    columns_to_list_array,
    fits_a_task,
)
from holdfast.operators.portfolio import with_actions, with_exposure
from holdfast.runtime import ship_package
from holdfast.schema import FEATURES

FINAL_BUNDLE_NAME = "final"
RESPONSE_TYPES = {
    "model_name": "string",
    "model_label": "string",
    "threshold": "double",
    "churn_probability": "double",
    "predicted_class": "int",
    "risk_level": "string",
    "expected_monthly_loss": "double",
    "expected_revenue_at_risk": "double",
    "recommended_action": "string",
}


class UnknownModelError(LookupError):
    """Raised when the model store is empty or has no bundle with the requested name."""


def require_final_bundle(names: Collection[str]) -> None:
    """Raise unless ``names`` includes the final bundle, the default for requests that specify no model."""
    if FINAL_BUNDLE_NAME not in names:
        raise UnknownModelError(
            f"There is no bundle {FINAL_BUNDLE_NAME!r} among {list(names)}; tune and save one first."
        )


def share(spark: SparkSession, models) -> Broadcast:
    """Broadcast models to the executors. Ensemble sizes are checked upstream; see ``TreeTable.of``."""
    ship_package(spark)
    return spark.sparkContext.broadcast(models)


def prediction(spark: SparkSession, model: Predictor) -> Column:
    """Return a column with the regression estimate or positive-class probability. The model must be broadcastable."""
    broadcast_model = share(spark, model)

    @arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.predict(
                dict(zip(broadcast_model.value.inputs, columns))
            )[0]
        )

    return predict(*model.inputs)


def predictions(spark: SparkSession, models: Sequence[Predictor]) -> Column:
    """Return an array column with all outputs of all ``models``. Each model must be broadcastable."""
    broadcast_models = share(spark, models)
    input_cols = list(dict.fromkeys(name for model in models for name in model.inputs))

    @arrow_udf("array<double>")
    def predict(*columns: pa.Array) -> pa.Array:
        return columns_to_list_array(
            np.vstack(
                [
                    model.predict(dict(zip(input_cols, columns)))
                    for model in broadcast_models.value
                ]
            )
        )

    return predict(*input_cols)


def _with_margin(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    if fits_a_task(model):
        return df.withColumn(
            output_col, predictions(df.sparkSession, [replace(model, link="identity")])
        )
    return model.core.with_sums(
        df, model.preparation, Trees.margin, model.core.base, output_col
    )


def _with_distributed_predictions(
    df: DataFrame, model: Predictor, output_col: str
) -> DataFrame:
    combine = model.combine
    margin_cols = [f"_margin_{i}" for i in range(len(model.members))]

    @arrow_udf("array<double>")
    def combine_margins(*columns: pa.Array) -> pa.Array:
        return columns_to_list_array(combine(*map(as_columns, columns)))

    for member, margin_col in zip(model.members, margin_cols):
        df = _with_margin(df, member, margin_col)
    return df.withColumn(output_col, combine_margins(*margin_cols)).drop(*margin_cols)


class Scorer:
    """Applies models of any size. In-memory models are broadcast once and reused across DataFrames."""

    def __init__(self, spark: SparkSession, models: Sequence[Predictor]):
        self._steps: list[Column | Predictor] = []
        for in_memory, group in groupby(models, fits_a_task):
            self._steps += [predictions(spark, list(group))] if in_memory else group

    def all_outputs(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with every output of every model."""
        step_cols = [f"_outputs_{i}" for i in range(len(self._steps))]
        for step, step_col in zip(self._steps, step_cols):
            df = (
                df.withColumn(step_col, step)
                if isinstance(step, Column)
                else _with_distributed_predictions(df, step, step_col)
            )
        return df.withColumn(output_col, concat(*step_cols)).drop(*step_cols)

    def first_output(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the first model's regression estimate or positive-class probability."""
        return self.all_outputs(df, output_col).withColumn(
            output_col, col(output_col)[0]
        )


def argmax_class(probabilities: str, classes: Sequence[str]) -> str:
    """Return a SQL expression for the class with the highest probability, breaking ties alphabetically."""
    candidates = ", ".join(
        f"(-{probabilities}[{i}] as cost, {literal(c)} as class)"
        for i, c in enumerate(classes)
    )
    return f"array_min(array({candidates})).class"


def score_customers(
    customers: DataFrame, bundle: Bundle, scorer: Scorer | None = None
) -> DataFrame:
    """Add ``churn_probability``, the bundle's ``threshold``, the predicted churn flag and the expected losses.

    When scoring many DataFrames, reuse one ``scorer`` built from the bundle's model to avoid rebroadcasting it.
    """
    scored_df = (scorer or Scorer(customers.sparkSession, [bundle.model])).first_output(
        customers, "churn_probability"
    )
    return with_exposure(scored_df.withColumn("threshold", lit(bundle.threshold)))


def score_with_bundles(df: DataFrame, bundles: Mapping[str, Bundle]) -> DataFrame:
    """Return one row per input row and ``bundle``, with that bundle's ``threshold`` and ``score``."""
    scored_df = Scorer(
        df.sparkSession, [bundle.model for bundle in bundles.values()]
    ).all_outputs(df, "_scores")
    bundle_structs = ", ".join(
        f"({literal(name)} as bundle, {literal(bundle.threshold)} as threshold, _scores[{i}] as score)"
        for i, (name, bundle) in enumerate(bundles.items())
    )
    return scored_df.selectExpr("*", f"inline(array({bundle_structs}))").drop("_scores")


def make_request_scorer(
    spark: SparkSession, bundles: Mapping[str, Bundle]
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that scores a DataFrame of requests, given a SQL condition that selects the accepted ones.

    The function adds ``bundle``, the ``RESPONSE_TYPES`` columns and ``input_record``. Each accepted request is scored
    by the bundle named in its ``requested_model``, defaulting to the final bundle. Other requests get a null response.
    """
    require_final_bundle(bundles)
    in_memory_models = {
        name: bundle.model
        for name, bundle in bundles.items()
        if fits_a_task(bundle.model)
    }
    broadcast_models = share(spark, in_memory_models)

    @arrow_udf("double")
    def predict(bundle_names: pa.Array, *columns: pa.Array) -> pa.Array:
        probabilities = np.full(len(bundle_names), np.nan)
        for name, model in broadcast_models.value.items():
            row_indices = pc.indices_nonzero(pc.equal(bundle_names, name))
            features = {
                feature: column.take(row_indices)
                for feature, column in zip(FEATURES, columns)
            }
            probabilities[row_indices.to_numpy()] = model.predict(features)[0]
        return pa.array(probabilities, from_pandas=True)

    metadata_cases = " ".join(
        f"when {literal(name)} then ({literal(bundle.model_name)} as model_name, "
        f"{literal(bundle.label)} as model_label, {literal(bundle.threshold)} as threshold)"
        for name, bundle in bundles.items()
    )

    def score_requests(requests_df: DataFrame, accept_condition: str) -> DataFrame:
        bundle_expr = f"if({accept_condition}, coalesce(requested_model, '{FINAL_BUNDLE_NAME}'), null) as bundle"
        remaining_df = requests_df.selectExpr("*", bundle_expr)
        scored_dfs = []
        for name in bundles.keys() - in_memory_models.keys():
            matches_bundle = col("bundle").eqNullSafe(name)
            scored_dfs.append(
                Scorer(spark, [bundles[name].model]).first_output(
                    remaining_df.where(matches_bundle), "churn_probability"
                )
            )
            remaining_df = remaining_df.where(~matches_bundle)
        scored_dfs.append(
            remaining_df.withColumn("churn_probability", predict("bundle", *FEATURES))
        )
        scored_df = reduce(DataFrame.union, scored_dfs).selectExpr(
            "*", f"case bundle {metadata_cases} end as details"
        )
        scored_df = scored_df.select("*", "details.*").drop("details")
        responses_df = with_actions(with_exposure(scored_df)).withColumnRenamed(
            "predicted_churn", "predicted_class"
        )
        return responses_df.selectExpr(
            "*", f"struct({', '.join(FEATURES)}) as input_record"
        )

    return score_requests
