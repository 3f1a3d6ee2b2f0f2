import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array

from holdfast.models.fitting import fit_model
from holdfast.models.scoring import prediction
from holdfast.models.specs import CHURN, CHURN_MODELS
from holdfast.models.stages import FeaturePreparer
from holdfast.operators.profile import class_balance
from holdfast.sources.tables import read_subscribers


def test_mllib_pipeline_with_feature_preparer_matches_holdfast_logistic_model(
    spark, small_dir, tmp_path
):
    customers_df = read_subscribers(spark, small_dir)
    weighted_df = customers_df.join(class_balance(customers_df, "churn"), "churn")
    estimator = LogisticRegression(
        labelCol="churn",
        weightCol="class_weight",
        regParam=1 / 500,
        standardization=False,
        maxIter=500,
        tol=1e-12,
    )
    Pipeline(stages=[FeaturePreparer(), estimator]).fit(weighted_df).save(
        str(tmp_path / "model")
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(customers_df)
    holdfast_col = prediction(
        spark, fit_model(customers_df, CHURN, CHURN_MODELS["logistic_regression"])
    )
    mllib_probs, holdfast_probs = np.transpose(
        scored_df.select(vector_to_array("probability")[1], holdfast_col).collect()
    )
    np.testing.assert_allclose(mllib_probs, holdfast_probs, atol=1e-3)
