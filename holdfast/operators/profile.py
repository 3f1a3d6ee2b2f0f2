"""Data profiling: ranges, exact medians, category counts, missing values and label rates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from holdfast.functions.sql import typed_array, finite, literal, quoted, string_array
from holdfast.operators.ordering import with_sorted_positions
from holdfast.operators.summaries import summarize_numeric_columns
from holdfast.runtime import collect_bounded, run_concurrently, create_small_df


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``columns`` into numeric (non-string) and text columns, preserving their order."""
    dtypes = dict(df.dtypes)
    return [c for c in columns if dtypes[c] != "string"], [
        c for c in columns if dtypes[c] == "string"
    ]


def feature_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps the ``feature_no`` index to its name in ``columns``."""
    return f"{string_array(columns)}[feature_no]"


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` into ``feature_no`` and ``value`` rows, with null for missing values."""
    return df.selectExpr(
        *group_cols,
        f"posexplode({typed_array(map(finite, columns), 'double')}) as (feature_no, value)",
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of every non-null ``category`` of each ``feature``."""
    unpivoted_df = df.selectExpr(
        *group_cols,
        f"posexplode({typed_array(map(quoted, columns), 'string')}) as (feature_no, category)",
    )
    counts_df = (
        unpivoted_df.filter("category is not null")
        .groupBy(*group_cols, "feature_no", "category")
        .count()
    )
    return counts_df.selectExpr(
        *group_cols, f"{feature_name_expr(columns)} as feature", "category", "count"
    )


def summarize_text_columns(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``category_counts`` into each feature's non-null count, cardinality and mode (the smallest on ties)."""
    return counts_df.groupBy(*group_cols, "feature").agg(
        F.expr("sum(count) as present"),
        F.expr("count(*) as categories"),
        F.expr("min(struct(-count, category)).category as mode"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> list[dict]:
    """Return each column's missing count, plus its range and median if numeric, or cardinality and mode if text."""
    numeric_cols, text_cols = split_columns_by_type(df, columns)
    numeric_summaries, text_summaries, row_count = run_concurrently(
        df.sparkSession,
        lambda: summarize_numeric_columns(df, numeric_cols),
        lambda: collect_bounded(
            summarize_text_columns(category_counts(df, text_cols)),
            len(text_cols),
            "text columns",
        ),
        df.count,
    )
    profiles = {
        name: {"missing_count": row_count, "category_count": 0} for name in text_cols
    }
    for row in text_summaries:
        profiles[row.feature] = {
            "missing_count": row_count - row.present,
            "category_count": row.categories,
            "default_text": row.mode,
        }
    for (name,), summary in numeric_summaries.items():
        profiles[name] = {
            "missing_count": row_count - summary.present,
            "min_value": summary.low or 0.0,
            "max_value": summary.high or 0.0,
            "default_number": summary.median,
        }
    return [{"feature": name} | profiles[name] for name in columns]


def build_profile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the result of ``profile_columns`` as a DataFrame with one row per column."""
    schema = (
        "feature string, missing_count bigint, min_value double, max_value double, default_number double, "
        "category_count bigint, default_text string"
    )
    return create_small_df(df.sparkSession, profile_columns(df, columns), schema)


def compute_fill_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | str | None]:
    """Return each column's imputation value: the median if numeric (0 if all values are missing), else the mode."""
    return {
        profile["feature"]: profile.get("default_number", profile.get("default_text"))
        for profile in profile_columns(df, columns)
    }


def approximate_numeric_profile(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact counts and ranges, and an approximate median within ``rank_error``, in a single pass."""
    accuracy = math.ceil(2 / rank_error)
    stats_structs = ", ".join(
        f"""({literal(name)} as feature, count({quoted_name}) as present_count,
            coalesce(min({quoted_name}), 0D) as min_value, coalesce(max({quoted_name}), 0D) as max_value,
            coalesce(percentile_approx({quoted_name}, 0.5D, {accuracy}), 0D) as approx_median)"""
        for name, quoted_name in zip(columns, map(quoted, columns))
    )
    finite_df = df.selectExpr(
        *group_cols, *[f"{finite(name)} as {quoted(name)}" for name in columns]
    )
    return (
        finite_df.groupBy(*group_cols)
        .agg(F.expr(f"array({stats_structs}) as cells"))
        .selectExpr(*group_cols, "inline(cells)")
    )


def dataset_summary(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, columns and missing (null or non-finite) values."""
    value_exprs = [
        finite(name) if dtype in ("float", "double") else quoted(name)
        for name, dtype in df.dtypes
    ]
    missing_count_expr = " + ".join(f"int({expr} is null)" for expr in value_exprs)
    return df.selectExpr(
        "count(*) as row_count",
        f"{len(value_exprs)} as column_count",
        f"coalesce(sum({missing_count_expr}), 0) as missing_cells",
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count, share and balanced class weight, which gives all classes equal total weight."""
    global_window = Window.partitionBy()
    counts_df = df.groupBy(label_col).agg(count("*").alias("customers"))
    total_count = F.sum("customers").over(global_window)
    class_size = col("customers")
    return counts_df.withColumns(
        {
            "share": class_size / total_count,
            "class_weight": total_count / (count("*").over(global_window) * class_size),
        }
    )


def label_rate_by_category(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return the churn rate of each category in the text ``columns``, ranked within its feature."""
    rates_df = (
        category_counts(df, columns, [label_col])
        .groupBy("feature", "category")
        .agg(
            F.expr("sum(count) as customers"),
            F.expr(f"sum(count * {quoted(label_col)}) as churners"),
        )
        .selectExpr("*", "churners / customers as churn_rate")
    )
    ranked_df = with_sorted_positions(
        rates_df, ["feature"], [desc("churn_rate"), "category"]
    )
    return ranked_df.selectExpr(*rates_df.columns, "int(position + 1) as rate_rank")
