"""Data drift detection: compare each feature of every batch of current records with a baseline table.

Every operator tests all features and all batches in one job and returns one row per batch and feature that
has non-missing values on both sides. ``batch`` names the column of ``current`` that identifies the batch.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    expr,
    lit,
    udf,
    when,
)

from holdfast.functions.distributions import (
    chi_square_tail,
    exact_ks_tail,
    kolmogorov_sf,
    clamp_p_value,
)
from holdfast.functions.sql import typed_array, finite, literal, quoted
from holdfast.operators.ordering import running_sums
from holdfast.operators.profile import (
    category_counts,
    feature_name_expr,
    unpivot_numeric_columns,
    split_columns_by_type,
)
from holdfast.runtime import collect_bounded, ship_package, get_shuffle_partitions

SIGNIFICANCE = 0.05
WASSERSTEIN_THRESHOLD = 0.1
NUMERIC_METHODS = ("ks", "wasserstein")
P_VALUE_METHODS = ("asymptotic", "exact")
MAX_BATCHES = 10_000
_BATCHES_PER_PASS = 32


def _compute_cdf_distances_for_batches(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    batch: str,
    batch_ids: Sequence,
) -> DataFrame:
    """Compute CDF distances for a few batches, pivoting their counts into columns so that they share one sort."""
    batch_array = array(*map(lit, batch_ids)).cast(
        f"array<{dict(current.dtypes)[batch]}>"
    )
    combined_df = baseline.select(lit(0).alias("side"), *columns).unionByName(
        current.select(
            array_position(batch_array, col(batch)).alias("side"), *columns
        ).filter("side > 0")
    )
    count_cols = [f"n{side}" for side in range(len(batch_ids) + 1)]
    counts_df = (
        unpivot_numeric_columns(combined_df, columns, ["side"])
        .filter("value is not null")
        .groupBy("feature_no", "value")
        .agg(
            *[
                expr(f"count_if(side = {side}) as {name}")
                for side, name in enumerate(count_cols)
            ]
        )
    )
    cumulative_df = running_sums(
        counts_df, ["feature_no"], ["value"], count_cols, previous="value"
    )

    def previous_cdf_diff_expr(name: str) -> str:
        return f"abs(try_divide(n0_so_far - n0, n0_total) - try_divide({name}_so_far - {name}, {name}_total))"

    batch_structs = ", ".join(
        f"""({side} as side, sum({name}) as current_count, max({previous_cdf_diff_expr(name)}) as largest_gap,
            coalesce(sum({previous_cdf_diff_expr(name)} * (value - previous_value)), 0D) as area)"""
        for side, name in enumerate(count_cols[1:], start=1)
    )
    return (
        cumulative_df.groupBy("feature_no")
        .agg(
            expr("sum(n0) as baseline_count"),
            expr(f"array({batch_structs}) as batches"),
        )
        .selectExpr(
            f"{feature_name_expr(columns)} as feature",
            "baseline_count",
            "inline(batches)",
        )
        .filter("baseline_count > 0 and current_count > 0")
        .select(element_at(batch_array, col("side")).alias(batch), "*")
        .drop("side")
    )


def compute_cdf_distances(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], batch: str
) -> DataFrame:
    """Compute the exact maximum distance (``largest_gap``) and ``area`` between the two empirical CDFs."""
    rows = collect_bounded(
        current.select(batch).dropna().distinct(), MAX_BATCHES, "batches"
    )
    groups = batched(sorted(row[0] for row in rows) or [None], _BATCHES_PER_PASS)
    return reduce(
        DataFrame.union,
        [
            _compute_cdf_distances_for_batches(baseline, current, columns, batch, group)
            for group in groups
        ],
    )


def kolmogorov_smirnov(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    batch: str,
    significance: float = SIGNIFICANCE,
    p_value_method: str | None = None,
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on numeric ``columns``.

    The p-value is asymptotic unless ``p_value_method`` is ``"exact"``, which is valid at any sample size.
    If ``p_value_method`` is given, it is also returned as a column.
    """
    if p_value_method not in (None, *P_VALUE_METHODS):
        raise ValueError(
            f"Unknown p-value method {p_value_method!r}; choose one of {P_VALUE_METHODS}."
        )
    results_df = compute_cdf_distances(baseline, current, columns, batch).drop("area")
    results_df = results_df.withColumnRenamed("largest_gap", "statistic")
    if p_value_method == "exact":
        ship_package(baseline.sparkSession)
        # There are few rows but each is expensive, so repartition to stop Spark coalescing them into one task.
        results_df = results_df.repartition(
            get_shuffle_partitions(baseline.sparkSession)
        )
        p_value = udf(exact_ks_tail, "double", useArrow=True)(
            "statistic", "baseline_count", "current_count"
        )
    else:
        p_value = kolmogorov_sf(
            "statistic * sqrt(double(baseline_count) * current_count / (baseline_count + current_count))"
        )
    if p_value_method:
        results_df = results_df.withColumn("p_value_method", lit(p_value_method))
    results_df = results_df.withColumn("p_value", clamp_p_value(p_value))
    return results_df.withColumn("drift_detected", col("p_value") < significance)


def wasserstein(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    batch: str,
    limit: float = WASSERSTEIN_THRESHOLD,
) -> DataFrame:
    """Compute the 1-Wasserstein distance of numeric ``columns`` in their own units, flagging drift above ``limit``."""
    distances_df = compute_cdf_distances(baseline, current, columns, batch).drop(
        "largest_gap"
    )
    return distances_df.withColumnRenamed("area", "statistic").withColumn(
        "drift_detected", col("statistic") > limit
    )


def approximate_ks_statistic(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    batch: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov ``statistic`` within ``tolerance``, using one scan and no sort.

    Each side is summarized by evenly spaced quantiles. Their spacing shifts its CDF by at most a quarter
    of the tolerance, and the quantile sketch by at most a tenth.
    """
    num_quantiles = round(2 / tolerance)
    accuracy = round(10 / tolerance)
    probabilities = f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"

    def compute_quantiles(df: DataFrame, side: str, group_cols: list[str]) -> DataFrame:
        values_df = unpivot_numeric_columns(df, columns, group_cols).filter(
            "value is not null"
        )
        return values_df.groupBy(*group_cols, "feature_no").agg(
            expr(f"count(*) as {side}_count"),
            expr(f"percentile_approx(value, {probabilities}, {accuracy}) as {side}"),
        )

    steps_expr = """sort_array(concat(transform(baseline, x -> (x as value, 1 as step)),
        transform(current, x -> (x as value, -1 as step))))"""
    # Check the cumulative difference only between distinct values, so that ties count as a single step.
    max_diff_expr = f"""aggregate({steps_expr}, (double(null) as value, 0 as height, 0 as highest),
        (seen, next) -> (next.value as value, seen.height + next.step as height,
            if(next.value > seen.value, greatest(seen.highest, abs(seen.height)), seen.highest) as highest)
        ).highest"""
    joined_df = compute_quantiles(current, "current", [batch]).join(
        compute_quantiles(baseline, "baseline", []), "feature_no"
    )
    return joined_df.selectExpr(
        quoted(batch),
        f"{feature_name_expr(columns)} as feature",
        "baseline_count",
        "current_count",
        f"{max_diff_expr} / {num_quantiles} as statistic",
    )


def _compare_category_counts(
    baseline: DataFrame,
    current: DataFrame,
    batch: str,
    of_batch: Sequence[str],
    of_baseline: Sequence[str] = (),
) -> DataFrame:
    """Join and aggregate two ``category_counts`` tables, where ``b`` and ``c`` are the baseline and current counts.

    The baseline is not replicated per batch: the ``of_batch`` aggregates see only the categories present in a
    batch, and the missing categories are accounted for through the baseline totals.
    """
    expected_df = baseline.selectExpr("feature", "category", "count as b")
    baseline_totals_df = expected_df.groupBy("feature").agg(
        *map(
            expr,
            ["sum(b) as baseline_count", "count(*) as baseline_cells", *of_baseline],
        )
    )
    observed_df = current.selectExpr(quoted(batch), "feature", "category", "count as c")
    totals_df = (
        observed_df.groupBy(batch, "feature")
        .agg(expr("sum(c) as current_count"))
        .join(baseline_totals_df, "feature")
    )
    counts_df = observed_df.join(expected_df, ["feature", "category"], "left").fillna(
        0, ["b"]
    )
    return (
        counts_df.join(totals_df, [batch, "feature"])
        .groupBy(*totals_df.columns)
        .agg(*map(expr, ["baseline_cells + count_if(b = 0) as cells", *of_batch]))
    )


def chi_square_from_counts(
    baseline: DataFrame,
    current: DataFrame,
    batch: str,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run ``chi_square`` on two ``category_counts`` tables, with ``current`` counted per batch."""
    ship_package(baseline.sparkSession)
    cross_diff_expr = "(double(b) * current_count - double(c) * baseline_count)"
    contingency_df = _compare_category_counts(
        baseline,
        current,
        batch,
        [
            "sum(if(b = 0, c, 0)) as unseen_count",
            f"max(abs({cross_diff_expr})) / (baseline_count + current_count) as deviation",
            f"""sum(pow({cross_diff_expr}, 2) / (b + c)) / baseline_count / current_count
                + (baseline_count - sum(b)) / baseline_count * current_count as pearson""",
        ],
    )
    # All four cells of a 2 x 2 table deviate equally, so Yates' continuity correction is one common factor.
    yates_expr = "if(deviation > 0.5D, pearson * pow(1 - 0.5D / deviation, 2), 0D)"
    results_df = contingency_df.selectExpr(
        quoted(batch),
        "feature",
        "baseline_count",
        "current_count",
        "unseen_count",
        f"if(cells = 2, {yates_expr}, pearson) as statistic",
        "int(cells - 1) as dof",
    )
    p_value_udf = udf(chi_square_tail, "double", useArrow=True)
    results_df = results_df.withColumn(
        "p_value", clamp_p_value(p_value_udf("statistic", "dof"))
    )
    return results_df.withColumn("drift_detected", col("p_value") < significance)


def chi_square(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    batch: str,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run the chi-square test on categorical ``columns``, over the union of both sides' categories.

    Yates' correction applies when there are exactly two categories. ``unseen_count`` is the number of current
    values whose category is absent from the baseline.
    """
    counts = category_counts(baseline, columns), category_counts(
        current, columns, [batch]
    )
    return chi_square_from_counts(*counts, batch, significance)


def kl_divergence(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    batch: str,
    bins: int = 10,
    epsilon: float = 1e-10,
) -> DataFrame:
    """Compute the Kullback-Leibler divergence of the baseline from each batch, over aligned histograms.

    Categorical columns use one bin per category. Numeric columns use ``bins`` equal-width bins over the baseline's
    range, with the outer bins open-ended. ``epsilon`` is added to every count for smoothing.
    """
    numeric_cols, categorical_cols = split_columns_by_type(baseline, columns)
    bound_exprs = [
        typed_array((f"{agg}({finite(name)})" for name in numeric_cols), "double")
        for agg in ("min", "max")
    ]
    bounds = baseline.selectExpr(*bound_exprs).first()
    low, high = (
        f"{typed_array(map(literal, values), 'double')}[feature_no]"
        for values in bounds
    )
    bin_index = expr(
        f"int(least({bins - 1}, greatest(0, try_divide({bins} * (value - {low}), {high} - {low}))))"
    )

    def build_histograms(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        values_df = unpivot_numeric_columns(df, numeric_cols, group_cols).filter(
            "value is not null"
        )
        counts_df = values_df.groupBy(
            *group_cols, "feature_no", bin_index.alias("cell")
        ).count()
        numeric_counts_df = counts_df.selectExpr(
            *group_cols,
            f"{feature_name_expr(numeric_cols)} as feature",
            "string(cell) as category",
            "count",
        )
        return numeric_counts_df.union(
            category_counts(df, categorical_cols, group_cols)
        )

    smoothing = literal(epsilon)

    def kl_term_expr(count_expr: str) -> str:
        return f"(b + {smoothing}) * (ln(b + {smoothing}) - ln({count_expr} + {smoothing}))"

    sums_df = _compare_category_counts(
        build_histograms(baseline, []),
        build_histograms(current, [batch]),
        batch,
        of_batch=[f"sum({kl_term_expr('c')} - {kl_term_expr('0')}) as observed"],
        of_baseline=[f"sum({kl_term_expr('0')}) as if_empty"],
    )
    total_smoothing = (
        when(col("feature").isin(numeric_cols), bins).otherwise(col("cells")) * epsilon
    )
    return sums_df.withColumn("added", total_smoothing).selectExpr(
        quoted(batch),
        "feature",
        """(if_empty + observed) / (baseline_count + added)
            + ln((current_count + added) / (baseline_count + added)) as kl_divergence""",
    )


def drift_verdicts(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    batch: str,
    numeric_method: str = "ks",
    significance: float = SIGNIFICANCE,
    distance_threshold: float = WASSERSTEIN_THRESHOLD,
) -> DataFrame:
    """Return one drift test result per batch and feature, with the ``method`` and ``threshold`` used."""
    if numeric_method not in NUMERIC_METHODS:
        raise ValueError(
            f"Unknown drift method {numeric_method!r}; choose from {list(NUMERIC_METHODS)}."
        )
    numeric_cols, categorical_cols = split_columns_by_type(baseline, columns)
    tests_by_method = {
        "ks": (kolmogorov_smirnov, numeric_cols, significance),
        "wasserstein": (wasserstein, numeric_cols, distance_threshold),
        "chi_square": (chi_square, categorical_cols, significance),
    }
    result_dfs = []
    for method in (numeric_method, "chi_square"):
        test_fn, test_cols, threshold = tests_by_method[method]
        if test_cols:
            result_dfs.append(
                test_fn(baseline, current, test_cols, batch, threshold).selectExpr(
                    quoted(batch),
                    "feature",
                    f"{literal(method)} as method",
                    "statistic",
                    "double(null) as p_value" if method == "wasserstein" else "p_value",
                    f"{literal(threshold)} as threshold",
                    "drift_detected",
                )
            )
    return reduce(DataFrame.union, result_dfs)
