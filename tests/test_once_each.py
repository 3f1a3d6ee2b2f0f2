"""Tests for deduplicating redelivered records in tables of any size, using synthetic data."""

import pytest

from holdfast.runtime import estimate_input_bytes, partition_count
from holdfast.sources import tables
from tests.test_query_plans import operators, get_physical_plan


def parquet_round_trip(spark, path, num_rows, key_expr):
    spark.range(num_rows).selectExpr(
        f"{key_expr} as key", "sin(key) as value"
    ).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_partition_size_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch, capsys
):
    small_df, large_df = (
        parquet_round_trip(spark, tmp_path / str(n), n + 100, f"id % {n}")
        for n in (40_000, 160_000)
    )
    monkeypatch.setattr(
        tables,
        "DISTINCT_BYTES",
        estimate_input_bytes(small_df) // (2 * spark.sparkContext.defaultParallelism),
    )
    max_partition_sizes = []
    for df, num_keys in ((small_df, 40_000), (large_df, 160_000)):
        deduplicated_df = tables.deduplicate_by_key(df, "key", ["value"])
        plan_operators = operators(get_physical_plan(deduplicated_df, capsys))
        partition_sizes = [
            row[1]
            for row in deduplicated_df.selectExpr("spark_partition_id() as task")
            .groupBy("task")
            .count()
            .collect()
        ]
        assert (
            plan_operators.index("Exchange") < plan_operators.index("HashAggregate")
            and sum(partition_sizes) == num_keys
        )
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 1.3 * max_partition_sizes[0]


@pytest.mark.parametrize("frequent", ["7", "null"])
def test_hot_key_is_deduplicated_before_shuffle(
    spark, tmp_path, monkeypatch, capsys, frequent
):
    df = parquet_round_trip(
        spark, tmp_path / "table", 30_000, f"if(id % 10 = 0, id % 20000, {frequent})"
    )
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        tables, "DISTINCT_BYTES", estimate_input_bytes(df) // (2 * parallelism)
    )
    monkeypatch.setattr(tables, "_FREQUENT_COPIES", 1_000)
    deduplicated_df = tables.deduplicate_by_key(df, "key", ["value"])
    assert (
        "Union" in operators(get_physical_plan(deduplicated_df, capsys))
        and partition_count(deduplicated_df) >= 2 * parallelism
    )
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(
        df.distinct().collect(), key=repr
    )
