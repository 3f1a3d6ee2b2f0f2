"""Pearson correlations over pairwise-complete rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from holdfast.functions.sql import finite, quoted, string_array
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.profile import feature_name_expr, unpivot_numeric_columns
from holdfast.runtime import ship_package

# Statistics of a pair's first column over the rows where both are non-null. Squares and products are mean-centred.
_MOMENTS = ("rows", "mean", "squares", "products", "low", "high")


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENTS`` as pairwise matrices from a columns-by-rows array in which NaN marks missing values."""
    present = ~np.isnan(values)
    mask = present.astype(float)
    shift = (np.nansum(values, axis=1) / np.maximum(mask.sum(axis=1), 1))[:, None]
    centred = np.where(present, values - shift, 0.0)
    counts, sums = mask @ mask.T, centred @ mask.T
    means = sums / np.maximum(counts, 1)
    squares = centred**2 @ mask.T - sums * means
    products = centred @ centred.T - sums * means.T

    # The min and max give an exact check for whether a column is constant over a pair's complete rows.
    nan_mask = np.where(present, 0.0, np.nan)
    mins = np.empty_like(counts)
    maxs = np.empty_like(counts)
    for index, column in enumerate(values):
        masked = column + nan_mask
        mins[index], maxs[index] = np.fmin.reduce(masked, axis=1), np.fmax.reduce(
            masked, axis=1
        )
    return np.stack([counts, shift + means, squares, products, mins, maxs])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    counts = left[0] + right[0]
    delta = right[1] - left[1]
    right_weight = right[0] / np.maximum(counts, 1)
    squares = left[2] + right[2] + delta * delta * left[0] * right_weight
    products = left[3] + right[3] + delta * delta.T * left[0] * right_weight
    mins = np.fmin(left[4], right[4])
    maxs = np.fmax(left[5], right[5])
    return np.stack(
        [counts, left[1] + delta * right_weight, squares, products, mins, maxs]
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _compute_batch_moments(
            np.stack([column.to_numpy(zero_copy_only=False) for column in batch])
        )
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.indices(total.shape[1:], dtype=np.int32)
        columns, has_rows = {"a": a, "b": b}, total[0] > 0
        columns |= {f"{name}_a": matrix for name, matrix in zip(_MOMENTS, total)}
        columns |= {f"{name}_b": matrix.T for name, matrix in zip(_MOMENTS, total)}
        yield pa.record_batch(
            {name: matrix[has_rows] for name, matrix in columns.items()}
        )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``r`` and ``pair_rows`` for every ordered pair of ``columns``; ``r`` is null if either is constant.

    Each partition reduces its rows to moments with a few matrix products, and only the moments are shuffled.
    """
    spark = df.sparkSession
    ship_package(spark)
    schema = "a int, b int, " + ", ".join(
        f"{name}_{side} double" for side in "ab" for name in _MOMENTS
    )
    values_df = df.selectExpr(
        *[f"{finite(name)} as {quoted(name)}" for name in columns]
    )
    # Add a placeholder row per pair so that pairs with no complete rows still appear in the result.
    all_pairs_df = spark.range(len(columns) ** 2, numPartitions=1).selectExpr(
        f"int(id div {len(columns)}) as a", f"int(id % {len(columns)}) as b"
    )
    partials_df = values_df.mapInArrow(_compute_partition_moments, schema).unionByName(
        all_pairs_df, allowMissingColumns=True
    )
    offsets_df = partials_df.selectExpr(
        "*",
        *[
            f"mean_{side} - sum(rows_a * mean_{side}) over (partition by a, b)"
            f" / sum(rows_a) over (partition by a, b) as offset_{side}"
            for side in "ab"
        ],
    )
    r_expr = """try_divide(sum((products_a + products_b) / 2 + rows_a * (offset_a * offset_b)),
        sqrt(sum(squares_a + rows_a * offset_a * offset_a)) * sqrt(sum(squares_b + rows_a * offset_b * offset_b)))"""
    pairs_df = offsets_df.groupBy("a", "b").agg(
        expr("bigint(coalesce(sum(rows_a), 0)) as pair_rows"),
        expr("min(low_a) < max(high_a) and min(low_b) < max(high_b) as varies"),
        expr(f"{r_expr} as r"),
    )
    names_expr = string_array(columns)
    return pairs_df.selectExpr(
        f"{names_expr}[a] as feature_a",
        f"{names_expr}[b] as feature_b",
        "pair_rows",
        "case when varies then case when a = b or r > 1 then 1D when r < -1 then -1D else r end end as r",
    )


def top_target_correlations(
    df: DataFrame, columns: Sequence[str], target: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` columns by absolute correlation with ``target``, excluding undefined correlations."""
    unpivoted_df = unpivot_numeric_columns(
        df, columns, [f"{finite(target)} as target"]
    ).dropna()
    correlations_df = (
        unpivoted_df.groupBy("feature_no")
        .agg(
            expr("min(value) < max(value) and min(target) < max(target) as varies"),
            expr(
                "abs(try_divide(covar_pop(value, target), stddev_pop(value) * stddev_pop(target))) as abs_r"
            ),
        )
        .filter("varies")
        .selectExpr(f"{feature_name_expr(columns)} as feature", "abs_r")
    )
    ranked_df = top_n_per_group(
        correlations_df, [desc("abs_r"), "feature"], top_n, "feature_rank"
    )
    return ranked_df.select("feature", "feature_rank", "abs_r")
