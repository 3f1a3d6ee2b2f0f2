import math

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast import runtime
from holdfast.functions.sql import bucket_index, finite, literal
from holdfast.sources.sinks import overwrite_partitions, write_csv, write_json
from holdfast.sources.tables import read_subscribers
from tests.awkward_tables import EDGE_CASE_TEXTS


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(runtime.TooLargeError, match="at most 4 rows"):
        runtime.collect_bounded(spark.range(5), 4, "rows")


def test_each_run_gets_unique_output_dir_in_shared_storage(spark):
    first_dir, second_dir = (runtime.resolve_output_dir(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        runtime.get_shared_dir(spark)
    )
    assert runtime.resolve_output_dir(spark, "job", "given/") == "given"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_single_file_is_repartitioned_to_default_parallelism(spark, small_dir):
    partition_ids_df = (
        runtime.spread(read_subscribers(spark, small_dir))
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def test_single_file_with_many_full_splits_is_not_shuffled(spark, small_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 256)
    try:
        customers_df = read_subscribers(spark, small_dir)
        assert runtime.spread(customers_df) is customers_df
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        *EDGE_CASE_TEXTS,
        "霧🙂",
        "${spark.master}",
        "\\u0041",
        0.1 + 0.2,
        5e-324,
        -math.inf,
        2**62,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_non_finite_values_become_null(spark):
    df = spark.createDataFrame(
        [(1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)], "`odd name` double"
    )
    assert [row[0] for row in df.selectExpr(finite("odd name")).collect()] == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_bucket_index_with_inclusive_and_exclusive_edges(spark):
    buckets_df = spark.range(5).selectExpr(
        bucket_index("id", [1, 2, 3], True), bucket_index("id", [1, 2, 3], False)
    )
    assert list(map(tuple, buckets_df.collect())) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_reports_round_trip_and_overwrite_previous_output(spark, tmp_path, write):
    rows = [
        (n, text, 0.1 * n / 3)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, None, '"', '""', "霧🙂", "x" * 20_000]
        )
    ]
    df = spark.createDataFrame(
        [*rows, (99, None, None)], "n long, text string, value double"
    )
    write(df.limit(3), str(tmp_path / "report"))
    assert sorted(write(df, str(tmp_path / "report")).collect()) == sorted(df.collect())


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_partitions(
        spark.createDataFrame([(1, "old"), (2, "old")], "part int, text string"),
        path,
        "part",
    )
    stored_df = overwrite_partitions(
        spark.createDataFrame([(2, "new")], "part int, text string"), path, "part"
    )
    assert sorted(stored_df.collect()) == [(1, "old"), (2, "new")]


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
