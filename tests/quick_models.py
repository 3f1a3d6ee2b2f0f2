"""Lightweight versions of the standard models, for testing job wiring rather than predictive accuracy."""

from holdfast.models import specs

_QUICK_OVERRIDES = {
    specs.LinearSpec: {},
    specs.Forest: {"trees": 16},
    specs.BoostingSpec: {"stages": 12, "learning_rate": 0.3},
    specs.NetworkSpec: {"layers": (16, 8), "max_passes": 6, "learning_rate": 0.01},
}


def _apply_quick_overrides(models):
    return {
        name: spec.tuned(**_QUICK_OVERRIDES[type(spec.settings)])
        for name, spec in models.items()
    }


QUICK_CHURN_MODELS = _apply_quick_overrides(specs.CHURN_MODELS)
QUICK_REGRESSION_MODELS = _apply_quick_overrides(specs.REGRESSION_MODELS)
QUICK_MULTICLASS_MODELS = _apply_quick_overrides(specs.MULTICLASS_MODELS)
