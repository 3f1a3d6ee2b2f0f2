import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.explain import kernel, trees
from holdfast.models.fitting import fit_model_variants
from holdfast.models.model import DenseLayers, Model
from holdfast.models.preparation import Preparation, Slot
from holdfast.models.specs import (
    BoostingSpec,
    Forest,
    ModelSpec,
    NetworkSpec,
    PredictionTask,
)
from holdfast.models.training_sets import TrainingSets
from holdfast.sources.model_store import load_bundle

TASK = PredictionTask("y", ("a", "b", "c", "kind"))


@pytest.fixture(scope="module")
def table(spark):
    features_df = spark.range(400).selectExpr(
        "id",
        "sin(id) as a",
        "if(id % 11 = 0, null, cos(3 * id)) as b",
        "id % 4 as c",
        "if(id % 3 = 0, 'x', 'y') as kind",
    )
    return features_df.selectExpr(
        "*", "a * coalesce(b, 0) * c + if(kind = 'x', a, 0) as y"
    )


@pytest.fixture(scope="module")
def models(table):
    settings = {
        "boosting": BoostingSpec(stages=6, learning_rate=0.5),
        "forest": Forest(trees=2, min_leaf=4, inputs_per_split="all"),
        "network": NetworkSpec(layers=(8,), max_passes=3),
    }
    sets = TrainingSets(table, TASK, "id", {"all": "true"})
    return {
        name: fit_model_variants(sets, [ModelSpec(name, name, "test", spec)])[0]["all"]
        for name, spec in settings.items()
    }


def to_record_batch(df) -> pa.RecordBatch:
    return pa.concat_batches(df.toArrow().to_batches())


def tree_coalition_value(ensemble, values, coalition) -> float:
    def expected_value(node):
        left = ensemble.left[node]
        if left == node:
            return float(ensemble.value[0, node])
        if ensemble.slot[node] in coalition:
            return expected_value(
                left + (values[ensemble.slot[node]] > ensemble.cut[node])
            )
        return sum(
            int(ensemble.cover[child]) * expected_value(child)
            for child in (left, left + 1)
        ) / int(ensemble.cover[node])

    return ensemble.base[0] + sum(map(expected_value, range(ensemble.count))) / (
        ensemble.count if ensemble.averaged else 1
    )


def brute_force_shapley(value_fn, players, player) -> float:
    other_players = [other for other in players if other != player]
    return sum(
        (value_fn({*coalition, player}) - value_fn(set(coalition)))
        / (len(players) * math.comb(len(other_players), size))
        for size in range(len(players))
        for coalition in combinations(other_players, size)
    )


@pytest.mark.parametrize("name", ["boosting", "forest"])
def test_tree_shap_values_match_brute_force(table, models, name):
    model = models[name]
    attributions = trees.tree_attributions(table, model, "id")
    records = to_record_batch(attributions.frame.orderBy("id"))
    np.testing.assert_allclose(records["output"], model.margin(records)[0], atol=1e-12)
    inputs = model.preparation.encode(records)
    slots = {slot.slot: slot.slot_no for slot in model.preparation.slots}
    assert attributions.base_value == pytest.approx(
        tree_coalition_value(model.core, None, set())
    )
    for row_index in (0, 1, 7):
        values = inputs[:, row_index]
        expected = [
            brute_force_shapley(
                lambda coalition: tree_coalition_value(model.core, values, coalition),
                list(slots.values()),
                slots[player],
            )
            for player in attributions.players
        ]
        assert records["shap"][row_index].as_py() == pytest.approx(expected, abs=1e-12)


def test_shap_interactions_match_brute_force(table, models):
    model = models["boosting"]
    sample_df = table.filter("id < 5")
    slots = {slot.slot: slot.slot_no for slot in model.preparation.slots}

    def compute_interaction(values, first, second):
        def marginal_contribution(coalition):
            return tree_coalition_value(
                model.core, values, coalition | {second}
            ) - tree_coalition_value(model.core, values, coalition)

        return (
            brute_force_shapley(
                marginal_contribution,
                [slot for slot in slots.values() if slot != second],
                first,
            )
            / 2
        )

    strengths = trees.compute_interaction_strengths(sample_df, model).collect()
    inputs = model.preparation.encode(to_record_batch(sample_df))
    for slot, partner, strength in strengths:
        magnitudes = [
            abs(compute_interaction(values, slots[slot], slots[partner]))
            for values in inputs.T
        ]
        assert strength == pytest.approx(np.mean(magnitudes), abs=1e-12)
    for slot, _, strength in trees.find_strongest_interactions(
        sample_df, model
    ).collect():
        assert strength == pytest.approx(
            max((row[2] for row in strengths if row.slot == slot), default=0)
        )


@pytest.mark.parametrize("name", ["network", "forest"])
def test_kernel_shap_is_exact_when_budget_covers_all_coalitions(table, models, name):
    model = models[name]
    background_df = table.filter("id between 10 and 12")
    attributions = kernel.kernel_attributions(
        table.filter("id < 4"), model, "id", background_df
    )
    background = to_record_batch(background_df)
    for row in attributions.frame.collect():

        def coalition_value(coalition, row=row):
            masked = {
                n: (
                    pa.array([row[n]] * 3, background[n].type)
                    if n in coalition
                    else background[n]
                )
                for n in TASK.features
            }
            return model.predict(masked).mean()

        assert row.shap == pytest.approx(
            [
                brute_force_shapley(coalition_value, TASK.features, p)
                for p in attributions.players
            ],
            abs=1e-6,
        )


def test_explainers_reject_unsupported_inputs(table, models):
    for background_df in (None, table.limit(0)):
        with pytest.raises(ValueError, match="background"):
            kernel.kernel_attributions(table, models["network"], "id", background_df)
    with pytest.raises(ValueError, match="need a tree model"):
        trees.tree_attributions(table, models["network"], "id")


def make_identity_model(feature: str) -> Model:
    slot = Slot(
        feature,
        0,
        feature,
        "",
        "number",
        "",
        fill=0.0,
        center=0.0,
        spread=1.0,
        low=0.0,
        high=1.0,
    )
    return Model(
        Preparation([slot]), DenseLayers([np.ones((1, 1))], [np.zeros(1)]), "identity"
    )
