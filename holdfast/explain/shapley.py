"""Dispatch to Tree SHAP or Kernel SHAP based on the model type."""

from pyspark.sql import DataFrame

from holdfast.explain.attributions import Attributions
from holdfast.explain.kernel import kernel_attributions
from holdfast.explain.trees import is_tree_model, tree_attributions
from holdfast.models.model import Predictor


def compute_attributions(
    df: DataFrame,
    model: Predictor,
    key: str,
    background: DataFrame | None = None,
    output: int = 0,
) -> Attributions:
    """Compute exact Shapley values for tree models of any size, or Kernel SHAP estimates for other models.

    Kernel SHAP requires a ``background``. ``output`` selects the class to explain for a multiclass model.
    """
    if is_tree_model(model):
        return tree_attributions(df, model, key, output)
    return kernel_attributions(df, model, key, background, output=output)
