import numpy as np
from pyspark.sql.functions import desc

from holdfast.operators.ordering import (
    BUCKET_COLUMN,
    with_random_positions,
    assign_range_buckets,
    running_sums,
    with_sorted_positions,
    top_n_per_group,
)


def test_running_sums_across_buckets(spark, many_buckets):
    rng = np.random.default_rng(1)
    rows = [
        (["hot", "hot", "other", None][n % 4], float(key), n % 5)
        for n, key in enumerate(rng.normal(size=600))
    ]
    df = spark.createDataFrame(
        [*rows, ("alone", 0.0, 7)], "g string, key double, amount long"
    )
    result = running_sums(df, ["g"], ["key"], ["amount"], previous="key").collect()
    assert len(result) == 601
    for group in ("hot", "other", None, "alone"):
        group_rows = sorted(
            (row for row in result if row.g == group), key=lambda row: row.key
        )
        assert [row.amount_so_far for row in group_rows] == list(
            np.cumsum([row.amount for row in group_rows])
        )
        assert {row.amount_total for row in group_rows} == {
            group_rows[-1].amount_so_far
        }
        assert [row.previous_key for row in group_rows] == [
            None,
            *(row.key for row in group_rows[:-1]),
        ]


def test_skewed_group_with_closely_spaced_keys_is_split_across_buckets(
    spark, many_buckets
):
    df = spark.range(20_000).selectExpr(
        "if(id % 10 = 0, id, -1) as g", "0.5D + id * 1e-13D as key"
    )
    bucket_sizes = [
        row["count"]
        for row in assign_range_buckets(df, ["g"], ["key"])
        .groupBy(BUCKET_COLUMN)
        .count()
        .collect()
    ]
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 4_500


def test_sorted_positions_support_mixed_sort_directions(spark, many_buckets):
    df = spark.range(100).selectExpr("id % 3 as major", "string(id) as minor")
    rows = with_sorted_positions(df, [], [desc("major"), "minor"]).collect()
    assert [
        row.position for row in sorted(rows, key=lambda row: (-row.major, row.minor))
    ] == list(range(100))


def test_random_positions_are_independent_of_row_order_and_partitioning(spark):
    df = spark.range(500).selectExpr("id", "id % 7 = 0 as g")
    baseline = sorted(with_random_positions(df, "id", ["g"]).collect())
    assert sorted(row.position for row in baseline if row.g) == list(range(72))
    assert (
        abs(
            np.corrcoef(
                [(row.id, row.position) for row in baseline if not row.g], rowvar=False
            )[0, 1]
        )
        < 0.15
    )
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert (
            sorted(
                with_random_positions(
                    df.orderBy(desc("id")).repartition(5), "id", ["g"]
                ).collect()
            )
            == baseline
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert sorted(with_random_positions(df, "id", ["g"], seed=1).collect()) != baseline


def test_top_n_per_group_and_overall(spark):
    df = spark.range(10).selectExpr("id", "id % 2 as g")
    per_group_df = top_n_per_group(df, [desc("id")], 2, "rank", ["g"])
    assert sorted(per_group_df.collect()) == [
        (6, 0, 2),
        (7, 1, 2),
        (8, 0, 1),
        (9, 1, 1),
    ]
    assert top_n_per_group(df, ["g", desc("id")], 2, "rank").collect() == [
        (8, 0, 1),
        (6, 0, 2),
    ]
