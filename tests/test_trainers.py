"""Validate each trainer on small synthetic tables using closed-form solutions, brute force or gradient checks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, rand

from holdfast.models import blocks, forest, linear
from holdfast.models.fitting import fit_model_variants, fit_model
from holdfast.models.model import DenseLayers, link_loss
from holdfast.models.network import L2_REFERENCE_ROWS, backpropagate
from holdfast.models.specs import (
    BoostingSpec,
    Forest,
    LinearSpec,
    ModelSpec,
    NetworkSpec,
    PredictionTask,
)
from holdfast.models.training_sets import FitSpec, TrainingSets
from holdfast.operators.partials import unpacked
from tests.helpers import r_squared, roc_auc

INPUTS = ("x", "steps", "colour", "constant")
TASKS = {
    "regression": PredictionTask("amount", INPUTS),
    "binary": PredictionTask("flag", INPUTS, classes=(0, 1)),
    "multiclass": PredictionTask("band", INPUTS, classes=("low", "middle", "high")),
}


def generate_batch(num_rows: int, seed: int) -> pa.RecordBatch:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=num_rows)
    steps = rng.integers(0, 6, num_rows)
    colour = rng.choice(
        np.array(["red", "green", "", None], object), num_rows, p=[0.5, 0.3, 0.1, 0.1]
    )
    amount = (
        500
        + 30 * x
        + 40 * (steps > 2)
        + 50 * (colour == "green")
        + rng.normal(size=num_rows)
    )
    return pa.record_batch(
        {
            "id": np.arange(num_rows),
            "x": np.where(np.arange(num_rows) % 200 == 0, np.inf, x),
            "steps": pa.array(steps, mask=np.arange(num_rows) % 300 == 1),
            "colour": colour,
            "constant": np.ones(num_rows),
            "amount": amount,
            "flag": (amount + rng.normal(0, 10, num_rows) > 585).astype(int),
            "band": np.array(TASKS["multiclass"].classes)[
                np.digitize(amount + rng.normal(0, 5, num_rows), [510, 580])
            ],
        }
    )


TRAINING = generate_batch(3_200, seed=1)
NEW = generate_batch(1_000, seed=2)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(pa.Table.from_batches([TRAINING]))


@pytest.fixture(scope="module")
def sets(table):
    return {
        kind: TrainingSets(table, task, "id", {"all": "true"})
        for kind, task in TASKS.items()
    }


def fitted(training_sets, settings, balance=None):
    return fit_model_variants(
        training_sets, [ModelSpec("model", "Model", "test", settings, balance)]
    )[0]["all"]


def one_hot_labels(batch, task):
    return np.array(
        [np.array(batch[task.target].to_pylist()) == name for name in task.classes],
        float,
    )


def test_ridge_matches_closed_form_solution(sets):
    model = fitted(sets["regression"], LinearSpec())
    features = model.preparation.encode(TRAINING)
    target = TRAINING["amount"].to_numpy()
    centred = features - features.mean(axis=1, keepdims=True)
    weights = np.linalg.solve(
        centred @ centred.T + np.eye(len(features)), centred @ target
    )
    np.testing.assert_allclose(
        model.predict(TRAINING)[0], weights @ centred + target.mean(), rtol=1e-10
    )


@pytest.mark.parametrize("kind", ["binary", "multiclass"])
def test_logistic_regression_converges_to_zero_gradient(sets, kind):
    model = fitted(sets[kind], LinearSpec(c=0.5), "weights")
    labels = one_hot_labels(TRAINING, TASKS[kind])
    sample_weights = len(TRAINING) / (len(labels) * labels.sum(axis=1)) @ labels
    errors = (model.predict(TRAINING) - labels[-TASKS[kind].outputs :]) * sample_weights
    np.testing.assert_allclose(
        0.5 * errors @ model.preparation.encode(TRAINING).T,
        -model.core.weights[0],
        atol=1e-7,
    )
    np.testing.assert_allclose(errors.sum(axis=1), 0, atol=1e-7)


def test_first_boosting_stump_minimizes_squared_error(table):
    task = PredictionTask("amount", ("steps", "colour"))
    settings = BoostingSpec(stages=1, learning_rate=1.0, max_depth=1, subsample=1.0)
    model = fit_model(table, task, ModelSpec("stump", "Stump", "test", settings), "id")
    features = model.preparation.encode(TRAINING)
    target = TRAINING["amount"].to_numpy()
    stumps = [
        np.where(
            feature <= threshold,
            target[feature <= threshold].mean(),
            target[feature > threshold].mean(),
        )
        for feature in features
        for threshold in np.unique(feature)[:-1]
    ]
    best_stump = min(stumps, key=lambda stump: ((stump - target) ** 2).sum())
    np.testing.assert_allclose(model.predict(TRAINING)[0], best_stump, rtol=1e-6)


def test_boosting_matches_reference_implementation(spark):
    columns = [
        f"pmod(xxhash64(id, {seed}), 12) as {name}" for seed, name in enumerate("abc")
    ]
    df = (
        spark.range(2_000)
        .selectExpr("id", *columns)
        .selectExpr("*", "a * sin(b) + abs(c - 4) + sin(id) as amount")
    )
    settings = BoostingSpec(stages=6, learning_rate=0.8, max_depth=3, subsample=1.0)
    model = fit_model(
        df,
        PredictionTask("amount", tuple("abc")),
        ModelSpec("model", "Model", "test", settings),
        "id",
    )
    batch = pa.concat_batches(df.toArrow().to_batches())
    features = model.preparation.encode(batch)
    target = batch["amount"].to_numpy()

    def fit_predict_tree(residuals, node_mask, depth):
        splits = [
            node_mask & (feature <= threshold)
            for feature in features
            for threshold in np.unique(feature[node_mask])[:-1]
        ]
        if not (depth and splits):
            return node_mask * residuals[node_mask].mean()
        left_mask = max(
            splits,
            key=lambda split: sum(
                residuals[child].sum() ** 2 / child.sum()
                for child in (split, node_mask & ~split)
            ),
        )
        return fit_predict_tree(residuals, left_mask, depth - 1) + fit_predict_tree(
            residuals, node_mask & ~left_mask, depth - 1
        )

    predictions = np.full(len(target), target.mean())
    for leaves in model.core.leaves(features, np.arange(settings.stages)):
        step = settings.learning_rate * fit_predict_tree(
            target - predictions, np.ones(len(target), bool), settings.max_depth
        )
        np.testing.assert_allclose(model.core.value[0, leaves], step, atol=1e-5)
        predictions += step


def test_boosting_leaf_values_are_newton_steps_from_previous_stages(sets):
    model = fitted(
        sets["binary"],
        BoostingSpec(stages=70, learning_rate=0.1, subsample=1.0, min_leaf=5),
    )
    trees = model.core
    target = TRAINING["flag"].to_numpy()
    margins = np.full(len(target), np.log(target.mean() / (1 - target.mean())))
    for leaves in trees.leaves(
        model.preparation.encode(TRAINING), np.arange(trees.count)
    ):
        p = 1 / (1 + np.exp(-margins))
        for leaf in np.unique(leaves):
            leaf_mask = leaves == leaf
            assert trees.cover[leaf] == leaf_mask.sum() >= 5
            step = (target - p)[leaf_mask].sum() / (p * (1 - p))[leaf_mask].sum()
            assert trees.value[0, leaf] == pytest.approx(0.1 * step, abs=1e-6)
        margins += trees.value[0, leaves]
    np.testing.assert_allclose(model.margin(TRAINING)[0], margins)


def test_boosting_is_unaffected_by_cache_eviction(spark, sets, monkeypatch):
    settings = BoostingSpec(stages=20)
    baseline = fitted(sets["binary"], settings, "oversample")
    original_total = blocks.Passes.total

    def total_after_eviction(passes, statistics):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_total(passes, statistics)

    monkeypatch.setattr(blocks.Passes, "total", total_after_eviction)
    np.testing.assert_array_equal(
        fitted(sets["binary"], settings, "oversample").predict(NEW),
        baseline.predict(NEW),
    )


@pytest.mark.parametrize("kind", TASKS)
@pytest.mark.parametrize(
    "settings",
    [
        Forest(trees=30),
        BoostingSpec(stages=40, learning_rate=0.2),
        NetworkSpec(layers=(32, 16), learning_rate=0.01, max_passes=15),
    ],
    ids=lambda settings: type(settings).__name__,
)
def test_models_generalize_to_held_out_data(sets, kind, settings):
    predictions = fitted(
        sets[kind], settings, "oversample" if kind == "binary" else None
    ).predict(NEW)
    if kind == "regression":
        assert r_squared(NEW["amount"], predictions[0]) > 0.9
    elif kind == "binary":
        assert roc_auc(NEW["flag"], predictions[0]) > 0.96
    else:
        np.testing.assert_allclose(predictions.sum(axis=0), 1, rtol=1e-12)
        assert (
            np.mean(
                predictions.argmax(axis=0)
                == one_hot_labels(NEW, TASKS[kind]).argmax(axis=0)
            )
            > 0.88
        )


def test_distributed_and_local_tree_building_produce_same_forest(sets):
    fit_spec = FitSpec(
        Forest(trees=5, max_depth=4, min_leaf=20, inputs_per_split="all"), 0
    )
    (preparation,) = sets["regression"].preparations
    local_margins, hybrid_margins, distributed_margins = (
        forest.fit_forest(sets["regression"], [fit_spec], None, subtree_rows)[0].margin(
            preparation.encode(NEW)
        )
        for subtree_rows in (10_000, 600, 0)
    )
    np.testing.assert_allclose(hybrid_margins, local_margins, rtol=1e-6)
    np.testing.assert_allclose(distributed_margins, local_margins, rtol=1e-6)


def test_forest_trees_are_bootstrapped_and_respect_depth_and_leaf_limits(sets):
    (trees,) = forest.fit_forest(
        sets["binary"],
        [FitSpec(Forest(trees=8, min_leaf=3, max_depth=6), 0)],
        "weights",
        1_200,
    )
    nodes = np.arange(len(trees.left))
    is_internal = trees.left != nodes
    assert trees.cover[~is_internal].min() >= 3
    left_children = trees.left[is_internal]
    np.testing.assert_array_equal(
        trees.cover[is_internal],
        trees.cover[left_children] + trees.cover[left_children + 1],
    )
    np.testing.assert_allclose(
        trees.cover[:8] / len(TRAINING), 1 - np.exp(-1), atol=0.03
    )
    depth = np.zeros(len(nodes), int)
    for node in nodes[is_internal]:
        depth[trees.left[node] : trees.left[node] + 2] = depth[node] + 1
    assert depth.max() == 6


def test_bootstrap_weights_balance_classes_in_every_tree(sets):
    (trees,) = forest.fit_forest(
        sets["multiclass"],
        [FitSpec(Forest(trees=6, max_depth=2), 0)],
        "bootstrap weights",
    )
    np.testing.assert_allclose(trees.value[:, :6], 1 / 3, rtol=1e-5)


def test_fit_is_independent_of_cluster_size(spark, table, monkeypatch):
    def fit_and_predict(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        spark.conf.set("spark.sql.shuffle.partitions", num_cores)
        training_sets = TrainingSets(table, TASKS["binary"], "id", {"all": "true"})
        model_settings = (
            BoostingSpec(stages=3),
            Forest(trees=90),
            NetworkSpec(layers=(8,), max_passes=2),
        )
        return np.vstack(
            [
                fitted(training_sets, settings, "oversample").predict(NEW)
                for settings in model_settings
            ]
        )

    np.testing.assert_array_equal(fit_and_predict(1), fit_and_predict(8))


def test_conjugate_gradient_matches_full_hessian_solution(sets, monkeypatch):
    hessian_model = fitted(sets["multiclass"], LinearSpec(), "weights")
    monkeypatch.setattr(linear, "DENSE_SLOTS", 4)
    cg_model = fitted(sets["multiclass"], LinearSpec(), "weights")
    np.testing.assert_allclose(
        cg_model.predict(NEW), hessian_model.predict(NEW), atol=1e-7
    )


def test_trainers_handle_high_cardinality_categorical_feature(spark):
    df = spark.range(12_000).selectExpr(
        "id", "string(if(id < 10000, id, 7)) as city", "sin(id) as x"
    )
    df = df.selectExpr("*", "x + if(city = '7', 3, 0) as amount")
    training_sets = TrainingSets(
        df, PredictionTask("amount", ("city", "x")), "id", {"all": "true"}
    )
    batch = pa.concat_batches(df.filter("id % 4 = 0").toArrow().to_batches())
    assert len(training_sets.preparations[0].slots) == 10_001
    for settings in (
        LinearSpec(),
        Forest(trees=2, max_depth=5, inputs_per_split="all"),
        BoostingSpec(stages=2, learning_rate=1.0),
        NetworkSpec(layers=(8,), learning_rate=0.03, max_passes=3),
    ):
        assert (
            r_squared(
                batch["amount"], fitted(training_sets, settings).predict(batch)[0]
            )
            > 0.9
        )


@pytest.mark.parametrize(
    ("link", "outputs"), [("identity", 1), ("logistic", 1), ("softmax", 3)]
)
def test_backpropagation_matches_finite_differences(link, outputs):
    rng = np.random.default_rng(4)
    shapes = [(6, 4), (5, 6), (outputs, 5)]
    network = DenseLayers(
        [rng.normal(size=shape) for shape in shapes],
        [rng.normal(size=n) for n, _ in shapes],
    )
    gradient = DenseLayers(
        [np.empty(shape) for shape in shapes], [np.empty(n) for n, _ in shapes]
    )
    features = rng.normal(size=(4, 9))
    sample_weights = rng.random(9)
    targets = np.eye(3)[:outputs, rng.integers(0, 3, 9)]
    backpropagate(network, link, 2.0, (features, targets, sample_weights), gradient)

    def compute_loss():
        penalty = (
            sum((matrix**2).sum() for matrix in network.weights) / L2_REFERENCE_ROWS
        )
        return (
            np.mean(sample_weights * link_loss(link, network.margin(features), targets))
            + penalty
        )

    for params, grads in zip(
        network.weights + network.biases, gradient.weights + gradient.biases
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], rel=1e-3, abs=1e-4
            )
            params[index] -= 1e-7


def test_fit_is_independent_of_row_order_and_held_out_rows(table):
    def fit_and_predict(df):
        training_sets = TrainingSets(df, TASKS["binary"], "id", {"all": "id < 2000"})
        model_settings = (
            BoostingSpec(stages=5),
            Forest(trees=4),
            NetworkSpec(layers=(8,), max_passes=2),
        )
        return np.vstack(
            [
                fitted(training_sets, settings, "oversample").predict(NEW)
                for settings in model_settings
            ]
        )

    modified_df = table.withColumns(
        {"x": expr("if(id < 2000, x, 1e6D)"), "flag": expr("if(id < 2000, flag, 1)")}
    )
    np.testing.assert_array_equal(
        fit_and_predict(modified_df.orderBy(rand(1)).repartition(3)),
        fit_and_predict(table),
    )


def test_oversampling_keeps_all_rows_and_balances_classes_exactly(spark, sets):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    try:
        block_table = sets["multiclass"].block_table({0: len}, "oversample").toArrow()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    sampled_blocks = list(unpacked(block_table.to_batches()))
    assert (
        len(sampled_blocks) > 4
        and min(block.copies.min() for block in sampled_blocks) == 1
    )
    assert (
        list(sum(block.targets @ block.copies for block in sampled_blocks))
        == [sets["multiclass"].class_counts.max()] * 3
    )


def test_fit_succeeds_on_tiny_single_class_dataset(table):
    tiny_sets = TrainingSets(
        table.filter("flag = 0").limit(3), TASKS["binary"], "id", {"all": "true"}
    )
    for settings in (
        LinearSpec(),
        Forest(trees=40),
        BoostingSpec(stages=3),
        NetworkSpec(layers=(4,), max_passes=3),
    ):
        assert np.isfinite(fitted(tiny_sets, settings, "oversample").predict(NEW)).all()


def test_empty_training_set_is_rejected(table):
    with pytest.raises(ValueError, match="'late' has no row"):
        TrainingSets(table, TASKS["binary"], "id", {"all": "true", "late": "id < 0"})
