"""Tests that overlapping training sets share materialized rows."""

import numpy as np
from pyspark.sql.functions import spark_partition_id

from holdfast.models import training_sets
from holdfast.models.specs import PredictionTask
from holdfast.operators.partials import unpacked
from holdfast.runtime import materialize

TASK = PredictionTask("y", ("x",))
EXPANDING_FOLDS = {f"fold {fold}": f"id < {300 * fold}" for fold in range(1, 5)}


def table(spark):
    return spark.range(1_500).selectExpr("id", "sin(id) as x", "double(id) as y")


def test_rows_in_overlapping_sets_are_materialized_once(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(training_sets, "materialize", materialize_spy)
    sets = training_sets.TrainingSets(table(spark), TASK, "id", EXPANDING_FOLDS)
    rows_df, batches_df = materialized_dfs
    assert sets.sizes.tolist() == [300, 600, 900, 1_200]
    assert (
        rows_df.count()
        == sum(map(len, unpacked(batches_df.toArrow().to_batches())))
        == 1_200
    )


def test_each_partition_holds_one_sorted_shard_of_one_set(spark):
    sets = training_sets.TrainingSets(table(spark), TASK, "id", EXPANDING_FOLDS).only(
        ["fold 3", "fold 1"]
    )
    block_table = (
        sets.block_table({0: len, 1: len}, None)
        .withColumn("partition", spark_partition_id())
        .toArrow()
    )
    blocks = list(unpacked(block_table.to_batches()))
    assert block_table["partition"].to_pylist() == [0, 1, 2, 3] and [
        block.subset for block in blocks
    ] == [0, 0, 1, 1]
    assert all((np.diff(block.hashes) > 0).all() for block in blocks)
    for subset, size in enumerate([900, 300]):
        assert sorted(
            np.hstack([block.targets[0] for block in blocks if block.subset == subset])
        ) == list(range(size))


def test_trainers_read_serialized_shards_without_row_conversion(spark, capsys):
    training_sets.TrainingSets(table(spark), TASK, "id", EXPANDING_FOLDS).block_table(
        {0: len, 3: len}, None
    ).explain()
    assert "_target" not in capsys.readouterr().out
