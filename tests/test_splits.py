import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, desc, lit, rand

from holdfast.operators.splits import (
    assign_folds,
    assign_splits,
    with_oversampling_counts,
    repeat_rows,
)
from holdfast.operators.temporal import WalkForward, temporal_split
from holdfast.plans import splits
from holdfast.sources.tables import read_subscribers


def group_size_range(values) -> int:
    sizes = Counter(values).values()
    return max(sizes) - min(sizes)


@pytest.mark.parametrize("sizes", [(1, 0), (2, 1), (12, 3), (139, 11), (50, 31, 2)])
def test_splits_have_exact_sizes_and_preserve_class_proportions(spark, sizes):
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(labels)), "id long, y long")
    rows = assign_splits(
        df, "id", "y", validation_share=0.25, folds={"fold": 4}
    ).collect()
    remaining = rows
    for split_name, divisor in (("test", 5), ("validation", 4)):
        split_rows = [row for row in remaining if row.split == split_name]
        assert len(split_rows) == math.ceil(len(remaining) / divisor)
        for label, size in Counter(row.y for row in remaining).items():
            assert (
                abs(
                    sum(row.y == label for row in split_rows)
                    - size * len(split_rows) / len(remaining)
                )
                < 1
            )
        remaining = [row for row in remaining if row.split != split_name]
    assert {row.split for row in remaining} <= {"fit"}
    assert all((row.fold is None) == (row.split == "test") for row in rows)


def test_stratified_split_is_60_20_20_and_independent_of_row_order(spark, small_dir):
    rows = splits.stratified_split(spark, small_dir).collect()
    assert Counter(row.split for row in rows) == {
        "fit": 300,
        "validation": 100,
        "test": 100,
    }
    reordered_df = (
        read_subscribers(spark, small_dir)
        .select("customer_id", "churn")
        .orderBy(rand(1))
        .repartition(3)
    )
    assert sorted(
        assign_splits(
            reordered_df, "customer_id", "churn", validation_share=0.25
        ).collect()
    ) == sorted(rows)


def test_fold_sizes_are_balanced_overall_and_per_class(spark, small_dir):
    rows = splits.stratified_kfold(spark, small_dir).collect()
    for fold_col, num_folds in (("eval_fold", 4), ("tune_fold", 3)):
        assert {row[fold_col] for row in rows} == set(range(num_folds))
        for classes in ({0}, {1}, {0, 1}):
            assert (
                group_size_range(row[fold_col] for row in rows if row.churn in classes)
                <= 1
            )


def test_regression_split_assigns_folds_only_to_training_rows(spark, small_dir):
    sizes = Counter(
        row[1:] for row in splits.random_split_kfold(spark, small_dir).collect()
    )
    assert sizes == {("test", None): 100, **{("train", fold): 100 for fold in range(4)}}


def test_oversampling_draws_independently_up_to_majority_class_size(spark):
    df = spark.range(6_000).selectExpr("id", "int(id < 600) as y")
    rows = sorted(with_oversampling_counts(df, "id", "y").collect())
    extra_copies = np.array([row.copies - 1 for row in rows if row.y])
    assert {row.copies for row in rows if not row.y} == {1}
    assert extra_copies.min() >= 0 and extra_copies.sum() == 4_800
    assert 0.8 < extra_copies.var() / extra_copies.mean() < 1.2
    assert (
        sorted(
            with_oversampling_counts(
                df.orderBy(desc("id")).repartition(3), "id", "y"
            ).collect()
        )
        == rows
    )


def test_oversampling_balances_per_group_and_is_noop_for_single_class(spark):
    df = spark.range(90).selectExpr(
        "id", "id div 30 as g", "int(id % 30 < array(0, 15, 4)[int(id div 30)]) as y"
    )
    totals_df = (
        with_oversampling_counts(df, "id", "y", ["g"]).groupBy("g", "y").sum("copies")
    )
    assert sorted(totals_df.collect()) == [
        (0, 0, 30),
        (1, 0, 15),
        (1, 1, 15),
        (2, 0, 26),
        (2, 1, 26),
    ]
    assert (
        with_oversampling_counts(df.filter("g = 0"), "id", "y")
        .filter("copies = 1")
        .count()
        == 30
    )


def test_repeat_rows_expands_large_counts_in_chunks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 10), ("c", 25)], "name string, copies long"
    )
    assert Counter(row.name for row in repeat_rows(df, chunk=10).collect()) == {
        "a": 1,
        "b": 10,
        "c": 25,
    }


def test_balanced_table_contains_exact_copies_of_source_rows(
    spark, small_dir, tmp_path
):
    copy_counts_df = splits.oversample_minority(spark, small_dir, str(tmp_path)).select(
        "customer_id", "copies"
    )
    balanced_df = spark.read.parquet(str(tmp_path / "balanced"))
    assert sorted(balanced_df.groupBy("customer_id").count().collect()) == sorted(
        copy_counts_df.collect()
    )
    assert balanced_df.subtract(read_subscribers(spark, small_dir)).isEmpty()


def create_daily_df(spark, days, time_type="timestamp_ntz"):
    rows = [
        (day, str(datetime(2024, 1, 1) + timedelta(days=day)), day % 2)
        for day in reversed(days)
    ]
    time_string = concat("at", lit("Z")) if time_type == "timestamp" else col("at")
    return spark.createDataFrame(rows, "id long, at string, y long").withColumn(
        "at", time_string.cast(time_type)
    )


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date"])
def test_temporal_split_takes_gap_from_test_rows(spark, kind):
    rows = sorted(
        temporal_split(
            create_daily_df(spark, range(10), kind),
            "at",
            "id",
            test_share=0.5,
            gap_days=2,
        ).collect()
    )
    assert [row.split for row in rows] == ["train"] * 5 + ["test"] * 5
    assert [row.split_with_gap for row in rows] == ["train"] * 5 + ["gap"] * 3 + [
        "test"
    ] * 2


def test_temporal_split_rejects_unknown_time_column(spark):
    with pytest.raises(ValueError, match="no time column"):
        temporal_split(create_daily_df(spark, range(3)), "when", "id")


def test_walk_forward_uses_expanding_window_and_keeps_labels_aligned(spark):
    df = create_daily_df(spark, range(241))
    walk_forward = WalkForward.over(df, "at")
    sizes = sorted(
        walk_forward.summary(df).select("fold", "train_rows", "test_rows").collect()
    )
    assert sizes == [(0, 181, 30), (1, 196, 30), (2, 211, 30)]
    records = walk_forward.records(df).collect()
    assert all(row.y == row.id % 2 for row in records)
    for fold, train_rows, _ in sizes:
        roles = {row.id: row.role for row in records if row.fold == fold}
        assert roles == {
            day: "train" if day < train_rows else "test"
            for day in range(train_rows + 30)
        }


def test_folds_without_test_rows_are_skipped_without_renumbering(spark):
    df = create_daily_df(spark, [0, 185, 290, 300])
    walk_forward = WalkForward.over(df, "at")
    assert sorted(row.fold for row in walk_forward.summary(df).collect()) == [0, 6]
    assert {row.fold for row in walk_forward.records(df).collect()} == {0, 6}
    short_df = create_daily_df(spark, [0, 209])
    assert WalkForward.over(short_df, "at").summary(short_df).isEmpty()


def test_large_table_gets_same_folds_across_more_partitions(spark, monkeypatch):
    df = spark.range(6_000).selectExpr("id", "int(id % 5 = 0) as label")
    expected = sorted(assign_folds(df, "id", {"fold": 5}, "label").collect())
    monkeypatch.setattr("holdfast.operators.ordering.SORTED_ROWS", 300)
    actual = (
        assign_folds(df, "id", {"fold": 5}, "label")
        .selectExpr("*", "spark_partition_id() as task")
        .collect()
    )
    assert sorted(row[:3] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < 400
