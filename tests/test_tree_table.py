"""Tests that a forest stored as a distributed table behaves exactly like the same forest in memory."""

import numpy as np
import pytest
from holdfast.explain.trees import compute_interaction_strengths
from holdfast.models import forest, tree_table
from holdfast.models.calibrated import CalibratedModel, CalibrationMap
from holdfast.models.fitting import fit_model_variants, predict_held_out
from holdfast.models.forest import fit_forest
from holdfast.models.model import Bundle, fits_a_task
from holdfast.models.scoring import Scorer
from holdfast.models.specs import Forest, ModelSpec, PredictionTask
from holdfast.models.training_sets import FitSpec, TrainingSets
from holdfast.models.tree_table import NodeRows
from holdfast.runtime import get_shuffle_partitions
from holdfast.sources.model_store import load_bundle, save_bundles
from tests.disk_use import measure_new_shuffle_bytes
from tests.helpers import assert_same_rows

TASK = PredictionTask("y", ("a", "b", "kind"), classes=(0, 1))
SPEC = ModelSpec("forest", "Forest", "test", Forest(trees=6))


@pytest.fixture(scope="module")
def table(spark):
    feature_exprs = "sin(id) as a", "cos(3 * id) as b", "string(id % 3) as kind"
    features_df = spark.range(600, numPartitions=2).selectExpr("id", *feature_exprs)
    return features_df.selectExpr("*", "int(a * b + sin(id * id) / 2 > 0) as y")


@pytest.fixture(scope="module")
def sets(table):
    return TrainingSets(table, TASK, "id", {"all": "true"})


@pytest.fixture(scope="module")
def in_memory(sets):
    return fit_model_variants(sets, [SPEC])[0]["all"]


@pytest.fixture
def distributed(sets, in_memory, monkeypatch):
    """Fit the same forest with a per-task node budget too small to hold even one tree."""
    monkeypatch.setattr(tree_table, "MAX_TASK_NODES", 60)
    return fit_model_variants(sets, [SPEC])[0]["all"]


def scores(table, models):
    scored_df = Scorer(table.sparkSession, models).all_outputs(table, "p")
    return np.array([row.p for row in scored_df.orderBy("id").collect()]).T


@pytest.mark.parametrize("budget", [60, 800])
def test_node_budget_does_not_change_model_or_scores(
    table, sets, in_memory, monkeypatch, budget
):
    monkeypatch.setattr(tree_table, "MAX_TASK_NODES", budget)
    model = fit_model_variants(sets, [SPEC])[0]["all"]
    assert fits_a_task(in_memory) and not fits_a_task(model)
    collected_trees = NodeRows.of_chunks(model.core.chunks.toArrow()).as_trees(
        model.core.base, averaged=True
    )
    np.testing.assert_equal(vars(collected_trees), vars(in_memory.core))
    section_sizes = model.core.per_section(lambda trees: len(trees.left))
    assert (
        collected_trees.cover.min() == 2
        and len(section_sizes) > 1
        and max(section_sizes) < 200 + budget
    )
    np.testing.assert_allclose(*scores(table, [model, in_memory]), atol=1e-12)


def test_fit_forest_cleans_up_row_and_histogram_shuffle_files(spark, sets):
    assert (
        measure_new_shuffle_bytes(
            spark, lambda: fit_forest(sets, [FitSpec(Forest(trees=20), 0)], None, 200)
        )
        < 5_000
    )


def test_large_forest_trains_in_small_batches_with_identical_trees(
    spark, sets, monkeypatch
):
    original_subtrees = forest._Job.subtrees
    task_counts = []
    fit_specs = [
        FitSpec(Forest(trees=4 * get_shuffle_partitions(spark), max_depth=2), 0)
    ]

    def subtrees_spy(job, blocks, task_by_group):
        task_counts.append(len(set(task_by_group[list(job.groups)])))
        return original_subtrees(job, blocks, task_by_group)

    monkeypatch.setattr(forest, "_CELLS_PER_GROUP", 1)
    (expected,) = fit_forest(sets, fit_specs, None)
    monkeypatch.setattr(forest, "TASK_ROWS", 380)
    monkeypatch.setattr(forest._Job, "subtrees", subtrees_spy)
    np.testing.assert_equal(vars(fit_forest(sets, fit_specs, None)[0]), vars(expected))
    assert len(task_counts) > 1 and max(task_counts) <= 3 * get_shuffle_partitions(
        spark
    )


def test_parallel_forest_fits_limit_shuffle_concurrency(sets, monkeypatch):
    original_materialize = forest.materialize
    in_flight = []
    concurrency_levels = []

    def materialize_spy(df):
        in_flight.append(None)
        concurrency_levels.append(len(in_flight))
        materialized_df = original_materialize(df)
        in_flight.pop()
        return materialized_df

    monkeypatch.setattr(forest, "materialize", materialize_spy)
    fit_forest(sets, [FitSpec(Forest(trees=2), 0)] * 5, None)
    assert len(concurrency_levels) == 5 and max(concurrency_levels) <= 2


def test_scoring_sends_records_to_sections_in_batches(
    table, in_memory, distributed, monkeypatch
):
    original_sum = tree_table.TreeTable.summed_over_sections
    batch_counts = []

    def sum_spy(core, batches_df, *args):
        batch_counts.append(batches_df.count())
        return original_sum(core, batches_df, *args)

    monkeypatch.setattr(tree_table.TreeTable, "summed_over_sections", sum_spy)
    np.testing.assert_allclose(*scores(table, [distributed, in_memory]), atol=1e-12)
    assert batch_counts[0] <= 2 * distributed.core.section_count < table.count()
    assert not scores(table.filter("id < 0"), [distributed]).size


def test_node_serialization_is_compact_and_lossless():
    node_ids = np.arange(1, 1 << 14, dtype=np.int32)
    rng = np.random.default_rng(0)
    thresholds = np.where(
        node_ids < 1 << 13, rng.integers(0, 50, len(node_ids)) / 7, np.inf
    ).astype(np.float32)
    values = (rng.integers(0, 4, (len(node_ids), 3)) / 3).astype(np.float32)
    nodes = NodeRows(
        np.full_like(node_ids, 9),
        node_ids,
        node_ids % 20,
        thresholds,
        values,
        (1 << 33) // node_ids.astype(int),
    )
    chunk = nodes.as_chunk(np.float32)
    np.testing.assert_equal(NodeRows.of_chunks(chunk), nodes)
    assert chunk.nbytes < 10 * len(node_ids)


def test_multi_pass_scoring_matches_single_pass_and_cleans_up_shuffle_files(
    spark, table, distributed, monkeypatch
):
    single_pass_scores = scores(table, [distributed])
    monkeypatch.setattr(tree_table, "_RECORDS_PER_COPY", 100)
    monkeypatch.setattr(tree_table, "_MAX_WAVES", 3)
    multi_pass_scores = []
    leftover_bytes = measure_new_shuffle_bytes(
        spark, lambda: multi_pass_scores.append(scores(table, [distributed]))
    )
    np.testing.assert_array_equal(multi_pass_scores[0], single_pass_scores)
    assert leftover_bytes < 100_000


def test_distributed_forest_can_be_saved_calibrated_and_validated(
    spark, table, in_memory, distributed, tmp_path
):
    calibration_maps = [CalibrationMap(3.0, -1.0)]
    save_bundles(
        spark,
        str(tmp_path),
        {
            "final": Bundle(
                "forest",
                "Forest",
                CalibratedModel([distributed], calibration_maps),
                0.5,
            )
        },
    )
    loaded_model = load_bundle(spark, str(tmp_path)).model
    assert not fits_a_task(loaded_model)
    models = loaded_model, CalibratedModel([in_memory], calibration_maps)
    prediction_dfs = (
        predict_held_out(table, TASK, [(model, "id < 99")], ["id"]) for model in models
    )
    assert_same_rows(
        *(
            df.selectExpr("id", "target", "model_no", "prediction[0]").collect()
            for df in prediction_dfs
        )
    )
