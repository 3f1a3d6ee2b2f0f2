"""Running sums and ranks that scale to large or skewed groups.

A window partitioned by group processes a whole group in one task. To avoid that, each group is split into
ordered buckets. The bucket totals, a few rows per group, give every bucket one offset row that holds the
sum of all preceding buckets, and the window then runs within each bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    first,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from holdfast.functions.sql import quoted
from holdfast.runtime import materialize, partition_count
from holdfast.schema import SEED

BUCKET_COLUMN = "_bucket"
_HASH_BUCKETS_PER_PARTITION = 4
SORTED_ROWS = 100_000


def assign_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``BUCKET_COLUMN``: range partitions of similar size that follow ``order_by`` within each group.

    Spark picks the range bounds from a sample, so the result is checkpointed: every reader, and every
    retried task, must see the same buckets.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            BUCKET_COLUMN, spark_partition_id()
        )
    )


def _compute_bucket_offsets(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
    previous: str | None,
) -> DataFrame:
    """Return one row per group and bucket with the preceding buckets' sums and last key, and the group totals."""
    last_key_exprs = [F.max(previous).alias(previous)] if previous else []
    bucket_totals_df = bucketed_df.groupBy(*group_cols, BUCKET_COLUMN).agg(
        *[F.sum(name).alias(name) for name in sum_cols], *last_key_exprs
    )
    group_window = Window.partitionBy(*group_cols).orderBy(BUCKET_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_exprs = {name: F.sum(name).over(preceding_window) for name in sum_cols}
    offset_exprs |= {
        f"{name}_total": F.sum(name).over(unbounded_window) for name in sum_cols
    }
    return bucket_totals_df.withColumns(
        offset_exprs
        | ({previous: F.max(previous).over(preceding_window)} if previous else {})
    )


def bucketed_running_sums(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
    previous: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compute ``running_sums`` for rows that already have a deterministic ``BUCKET_COLUMN`` following ``order_by``.

    If the number of ``buckets`` is given and bucket IDs start at 0, each bucket is processed in its own task.
    """
    bucket_window = Window.partitionBy(BUCKET_COLUMN, *group_cols).orderBy(
        asc_nulls_first("_is_row"), *order_by
    )
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_exprs = {
        f"{name}_so_far": F.sum(name).over(cumulative_window) for name in sum_cols
    }
    if previous:
        window_exprs[f"previous_{previous}"] = lag(previous).over(bucket_window)

    combined_df = bucketed_df.withColumn("_is_row", lit(True))
    if buckets == 1:
        unbounded_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs |= {
            f"{name}_total": F.sum(name).over(unbounded_window) for name in sum_cols
        }
    else:
        window_exprs |= {
            f"{name}_total": first(f"{name}_total").over(cumulative_window)
            for name in sum_cols
        }
        combined_df = combined_df.unionByName(
            _compute_bucket_offsets(bucketed_df, group_cols, sum_cols, previous),
            allowMissingColumns=True,
        )
        combined_df = (
            combined_df.repartitionById(buckets, BUCKET_COLUMN)
            if buckets
            else combined_df
        )
    return (
        combined_df.withColumns(window_exprs)
        .filter("_is_row")
        .drop("_is_row", BUCKET_COLUMN)
    )


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
    previous: str | None = None,
) -> DataFrame:
    """Add ``<column>_so_far`` (including the current row) and ``<column>_total`` within each group.

    ``order_by`` must be unique within a group; aggregate ties first. If ``previous`` names the ascending
    sort column, ``previous_<name>`` holds its value in the preceding row.
    """
    bucketed_df = assign_range_buckets(df, group_cols, order_by)
    return bucketed_running_sums(
        bucketed_df,
        group_cols,
        order_by,
        sum_cols,
        previous,
        partition_count(bucketed_df),
    )


def _counts_to_positions(running_counts_df: DataFrame) -> DataFrame:
    indexed_df = running_counts_df.selectExpr(
        "*", "_row_so_far - 1 as position", "_row_total as group_size"
    )
    return indexed_df.drop("_row", "_row_so_far", "_row_total")


def with_sorted_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the zero-based row index within each group sorted by ``order_by``, and ``group_size``."""
    return _counts_to_positions(
        running_sums(df.withColumn("_row", lit(1)), group_cols, order_by, ["_row"])
    )


def with_random_positions(
    df: DataFrame,
    key_col: str,
    group_cols: Sequence[str] = (),
    seed: int = SEED,
    row_count: int = 0,
) -> DataFrame:
    """Add ``position``, a zero-based random permutation of each group, and ``group_size``.

    Rows are sorted by a seeded hash of the unique ``key_col``, so the result does not depend on row order,
    partitioning or cluster size, and equal-width hash ranges give balanced buckets without sampling.
    If ``row_count`` is given, each task sorts about ``SORTED_ROWS`` rows regardless of table size.
    """
    spark = df.sparkSession
    num_tasks = row_count // SORTED_ROWS + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )
    num_buckets = num_tasks or shuffle_partitions * _HASH_BUCKETS_PER_PARTITION
    hashed_df = df.selectExpr(
        "*",
        f"xxhash64({seed}, {', '.join(map(quoted, [*group_cols, key_col]))}) as _hash",
        "1 as _row",
    )
    bucket_expr = f"int(shiftright((shiftright(_hash, 32) + {1 << 31}) * {num_buckets}, 32)) as {BUCKET_COLUMN}"
    running_counts_df = bucketed_running_sums(
        hashed_df.selectExpr("*", bucket_expr),
        group_cols,
        ["_hash", key_col],
        ["_row"],
        buckets=num_tasks,
    )
    return _counts_to_positions(running_counts_df).drop("_hash")


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in ``rank_col``.

    Spark keeps at most ``n`` rows per group in each task before the shuffle.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(n)
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n) if group_cols else ranked_df
