"""Feature preprocessing as a ``pyspark.ml`` stage that can precede any MLlib estimator in a ``Pipeline``."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from holdfast.models.model import columns_to_list_array
from holdfast.models.preparation import MAX_SLOTS, Preparation, Slot
from holdfast.models.scoring import share
from holdfast.operators.features import fit_slots
from holdfast.runtime import collect_bounded
from holdfast.schema import FEATURES


class FeaturePreparerModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Appends the feature vector column. Fitted state is stored in a ``Param``, so default ML persistence works."""

    slots = Param(
        Params._dummy(), "slots", "the slot table as JSON", TypeConverters.toString
    )

    def preparation(self) -> Preparation:
        """Return the fitted ``Preparation``, whose ``slots`` describe the elements of the feature vector."""
        return Preparation(
            Slot(*values) for values in json.loads(self.getOrDefault(self.slots))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preparation = self.preparation()
        broadcast = share(dataset.sparkSession, preparation)

        @arrow_udf("array<double>")
        def encode(*columns: pa.Array) -> pa.Array:
            return columns_to_list_array(
                broadcast.value.encode(dict(zip(broadcast.value.inputs, columns)))
            )

        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(encode(*preparation.inputs))
        )


class FeaturePreparer(
    Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits feature derivation, imputation, standardization and encoding for the input columns."""

    derived = Param(
        Params._dummy(),
        "derived",
        "whether to add the business features",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = FEATURES,
        outputCol: str = "features",
        derived: bool = True,
    ):
        super().__init__()
        self._set(inputCols=inputCols, outputCol=outputCol, derived=derived)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        slots_df = fit_slots(
            dataset, self.getInputCols(), self.getOrDefault(self.derived)
        )
        slots = collect_bounded(
            slots_df.select(*Slot._fields), MAX_SLOTS, "model inputs"
        )
        return FeaturePreparerModel()._set(
            slots=json.dumps(slots), outputCol=self.getOutputCol()
        )
