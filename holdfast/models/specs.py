"""Model specifications, hyperparameter search grids and prediction tasks."""

import dataclasses
import itertools
import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from holdfast.functions.business import ENGAGEMENT_CATEGORIES, ENGAGEMENT_WEIGHTS
from holdfast.schema import FEATURES, LABEL_COLUMN, SEED, USAGE_FEATURES

# Node IDs double at each level and are stored in 32 bits, so this depth is used to mean "unlimited".
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class LinearSpec:
    """Hyperparameters for logistic or ridge regression.

    The objective is ``c`` times the total loss plus half the squared L2 norm of the coefficients.
    """

    c: float = 1.0
    max_iterations: int = 1500


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest, which averages deep trees trained on bootstrap samples."""

    trees: int
    max_depth: int = MAX_TREE_DEPTH
    min_leaf: int = 2
    inputs_per_split: Literal["sqrt", "log2", "all"] = "sqrt"


@dataclass(frozen=True)
class BoostingSpec:
    """Hyperparameters for gradient boosting, which fits shallow trees to residuals on a random row ``subsample``."""

    stages: int
    learning_rate: float = 0.05
    max_depth: int = 3
    subsample: float = 0.85
    min_leaf: int = 1


@dataclass(frozen=True)
class NetworkSpec:
    """Hyperparameters for a ReLU MLP trained with Adam. Early stopping holds out 10% of the training rows."""

    layers: tuple[int, ...] = (128, 64, 32)
    l2: float = 5e-4
    learning_rate: float = 8e-4
    max_passes: int = 500
    early_stopping: bool = True
    batch_rows: int = 128


@dataclass(frozen=True)
class ModelSpec:
    """A named model with its hyperparameters and class balancing strategy.

    With "bootstrap weights", a forest recomputes the class weights for each tree's bootstrap sample.
    """

    name: str
    label: str
    family: str
    settings: LinearSpec | Forest | BoostingSpec | NetworkSpec
    balance: Literal["weights", "bootstrap weights", "oversample"] | None = None

    def tuned(self, **overrides) -> "ModelSpec":
        """Return a copy of this spec with the given hyperparameters overridden."""
        return dataclasses.replace(
            self, settings=dataclasses.replace(self.settings, **overrides)
        )


@dataclass(frozen=True)
class PredictionTask:
    """A target column and its feature columns. ``classes`` lists the class labels and is empty for regression.

    ``usage_weights`` are the weights used to compute the derived engagement score feature.
    """

    target: str
    features: tuple[str, ...]
    classes: tuple = ()
    derived_features: bool = False
    usage_weights: Mapping[str, float] = dataclasses.field(
        default_factory=ENGAGEMENT_WEIGHTS.copy, hash=False
    )

    def __post_init__(self):
        if self.usage_weights.keys() != ENGAGEMENT_WEIGHTS.keys():
            raise ValueError(
                f"Engagement weights are needed for exactly {list(ENGAGEMENT_WEIGHTS)}."
            )

    @property
    def outputs(self) -> int:
        """The number of model outputs per row: one per class for multiclass tasks, otherwise one."""
        return len(self.classes) if len(self.classes) > 2 else 1

    @property
    def link(self) -> str:
        """The name of the inverse link function that maps a model's raw margin to its prediction."""
        return (
            "softmax"
            if self.outputs > 1
            else "logistic" if self.classes else "identity"
        )


def _features_without(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in FEATURES if name not in excluded)


def _index_by_name(*specs: ModelSpec) -> Mapping[str, ModelSpec]:
    return {spec.name: spec for spec in specs}


CHURN = PredictionTask(LABEL_COLUMN, FEATURES, classes=(0, 1), derived_features=True)
REVENUE_AT_RISK = PredictionTask("expected_monthly_loss", FEATURES)
LIFETIME_VALUE = PredictionTask("total_revenue", _features_without("total_revenue"))
ENGAGEMENT_SCORE = PredictionTask(
    "engagement_score", _features_without(*USAGE_FEATURES)
)
ENGAGEMENT_CATEGORY = PredictionTask(
    "category", _features_without(*USAGE_FEATURES), classes=ENGAGEMENT_CATEGORIES
)

CHURN_MODELS = _index_by_name(
    ModelSpec(
        "logistic_regression", "Logistic Regression", "linear", LinearSpec(), "weights"
    ),
    ModelSpec(
        "random_forest", "Random Forest", "bagged trees", Forest(trees=350), "weights"
    ),
    ModelSpec(
        "gradient_boosting",
        "Gradient Boosting",
        "boosted trees",
        BoostingSpec(stages=250),
        "oversample",
    ),
    ModelSpec(
        "mlp_classifier",
        "MLP Classifier",
        "neural network",
        NetworkSpec(),
        "oversample",
    ),
)
REGRESSION_MODELS = _index_by_name(
    ModelSpec("ridge", "Ridge", "linear", LinearSpec()),
    ModelSpec(
        "random_forest",
        "Random Forest",
        "bagged trees",
        Forest(trees=200, inputs_per_split="all"),
    ),
    ModelSpec(
        "gradient_boosting",
        "Gradient Boosting",
        "boosted trees",
        BoostingSpec(stages=200),
    ),
    ModelSpec("mlp_regressor", "MLP Regressor", "neural network", NetworkSpec()),
)
MULTICLASS_MODELS = _index_by_name(
    ModelSpec(
        "logistic_regression",
        "Logistic Regression",
        "linear",
        LinearSpec(max_iterations=2000),
        "weights",
    ),
    ModelSpec(
        "random_forest", "Random Forest", "bagged trees", Forest(trees=200), "weights"
    ),
    ModelSpec(
        "gradient_boosting",
        "Gradient Boosting",
        "boosted trees",
        BoostingSpec(stages=200),
    ),
    ModelSpec(
        "mlp_classifier",
        "MLP Classifier",
        "neural network",
        NetworkSpec(early_stopping=False),
    ),
)

# Random search space for each model family.
SEARCH_GRIDS = {
    LinearSpec: {"c": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)},
    Forest: {
        "trees": (200, 300, 400, 500),
        "max_depth": (10, 20, MAX_TREE_DEPTH),
        "min_leaf": (1, 2, 4),
        "inputs_per_split": ("sqrt", "log2"),
    },
    BoostingSpec: {
        "stages": (100, 150, 200, 250, 300),
        "learning_rate": (0.01, 0.05, 0.1, 0.15),
        "max_depth": (3, 4, 5, 6),
        "subsample": (0.7, 0.8, 0.85, 0.9, 1.0),
        "min_leaf": (1, 2, 4),
    },
    NetworkSpec: {
        "layers": ((64, 32), (128, 64), (128, 64, 32), (256, 128, 64)),
        "l2": (1e-4, 5e-4, 1e-3, 5e-3),
        "learning_rate": (5e-4, 8e-4, 1e-3, 2e-3),
    },
}
SEARCH_TRIALS = 20


def sample_param_grid(
    grid: Mapping[str, tuple], num_samples: int = SEARCH_TRIALS, seed: int = SEED
) -> list[dict]:
    """Sample up to ``num_samples`` parameter combinations from the grid, without replacement."""
    combinations = [
        dict(zip(grid, values)) for values in itertools.product(*grid.values())
    ]
    return random.Random(seed).sample(combinations, min(num_samples, len(combinations)))


def resolve_churn_model(model: str | ModelSpec) -> ModelSpec:
    """Look up a built-in churn model by name, or return a custom ``ModelSpec`` unchanged."""
    if isinstance(model, str) and model not in CHURN_MODELS:
        raise ValueError(
            f"Unknown churn model {model!r}; choose from {list(CHURN_MODELS)}."
        )
    return CHURN_MODELS[model] if isinstance(model, str) else model
