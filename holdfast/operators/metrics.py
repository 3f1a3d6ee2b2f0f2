"""Evaluation metrics for classifiers and regressors, computed for any number of groups in one job.

Binary metrics read a 0/1 ``label`` and a ``score``; the others read ``actual`` and ``predicted``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from holdfast.functions.sql import literal, safe_divide
from holdfast.operators.ordering import running_sums
from holdfast.runtime import materialize

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
RATE_EXPRS = {
    "accuracy": safe_divide("tp + tn", "tp + tn + fp + fn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "specificity": safe_divide("tn", "tn + fp"),
    "sensitivity": safe_divide("tp", "tp + fn"),
}
SUMMARY_RATES = ("accuracy", "precision", "recall", "f1")

# Aggregates over a score curve: one row per score, with its class counts and cumulative tp and fp at or above it.
_RANKING_EXPRS = {
    "positives": "sum(positives)",
    "negatives": "sum(negatives)",
    "roc_auc": "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives))",
    "pr_auc": "try_divide(sum(positives * (tp / (tp + fp))), sum(positives))",
}
_BINS_PER_LOG_ODDS = 512
_MAX_LOG_ODDS = 20


def _alias_exprs(exprs: dict[str, str]) -> list:
    return [F.expr(f"{expr} as {name}") for name, expr in exprs.items()]


def _threshold_expr(threshold: float | str) -> str:
    return threshold if isinstance(threshold, str) else literal(float(threshold))


def _confusion_count_exprs(
    threshold: float | str, positives_expr: str, negatives_expr: str
) -> dict[str, str]:
    is_predicted_positive = f"score >= {_threshold_expr(threshold)}"
    return {
        "tn": f"sum(if({is_predicted_positive}, 0, {negatives_expr}))",
        "fp": f"sum(if({is_predicted_positive}, {negatives_expr}, 0))",
        "fn": f"sum(if({is_predicted_positive}, 0, {positives_expr}))",
        "tp": f"sum(if({is_predicted_positive}, {positives_expr}, 0))",
    }


def with_rates(counts_df: DataFrame, rates: Sequence[str] = SUMMARY_RATES) -> DataFrame:
    """Add the named rates from ``RATE_EXPRS`` to rows of confusion counts. A zero denominator gives 0."""
    return counts_df.selectExpr(
        "*", *[f"{RATE_EXPRS[name]} as {name}" for name in rates]
    )


def confusion_counts(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float | str = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp``, predicting positive at or above ``threshold`` (a number or a column)."""
    return scored_df.groupBy(*group_cols).agg(
        *_alias_exprs(_confusion_count_exprs(threshold, "label", "1 - label"))
    )


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Reshape confusion counts into one row per actual class and one column per predicted class."""
    return counts_df.selectExpr(
        *group_cols,
        "stack(2, 0, tn, fp, 1, fn, tp) as (actual, predicted_0, predicted_1)",
    )


def class_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` in each group."""
    return scored_df.groupBy(*group_cols).agg(
        *_alias_exprs({"positives": "sum(label)", "negatives": "sum(1 - label)"})
    )


def score_curve(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct score's class counts, cumulative ``tp`` and ``fp`` at or above it, and class totals."""
    counts_df = class_counts(scored_df, [*group_cols, "score"])
    curve_df = running_sums(
        counts_df, group_cols, [desc("score")], ["positives", "negatives"]
    )
    return curve_df.withColumnsRenamed(
        {"positives_so_far": "tp", "negatives_so_far": "fp"}
    )


def precision_recall_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall using each distinct score as the ``threshold``."""
    return score_curve(scored_df, group_cols).selectExpr(
        *group_cols,
        "score as threshold",
        "tp",
        "fp",
        "tp / (tp + fp) as precision",
        f"{safe_divide('tp', 'positives_total')} as recall",
    )


def ranking_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count half) and average precision ``pr_auc``; null where undefined."""
    return (
        score_curve(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(*_alias_exprs(_RANKING_EXPRS))
    )


def classifier_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float | str = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute ranking metrics, confusion counts and summary rates in a single pass over the scores.

    A threshold column must be constant within each group.
    """
    group_keys = (
        [*group_cols, threshold] if isinstance(threshold, str) else list(group_cols)
    )
    agg_exprs = _RANKING_EXPRS | _confusion_count_exprs(
        threshold, "positives", "negatives"
    )
    return with_rates(
        score_curve(scored_df, group_keys)
        .groupBy(*group_keys)
        .agg(*_alias_exprs(agg_exprs))
    )


def _binned_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ranking metrics and their error bounds, treating scores in the same log-odds bin as ties."""
    log_odds = (
        f"coalesce(ln(score) - ln(1 - score), sign(score - 0.5D) * {_MAX_LOG_ODDS})"
    )
    clipped_log_odds = f"greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, {log_odds}))"
    bins_df = scored_df.groupBy(
        *group_cols, F.expr(f"floor({clipped_log_odds} * {_BINS_PER_LOG_ODDS}) as bin")
    ).agg(
        *_alias_exprs(
            {
                "positives": "sum(label)",
                "negatives": "sum(1 - label)",
                "mixed": "min(score) < max(score)",
            }
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    curve_df = bins_df.withColumns(
        {
            "tp": F.sum("positives").over(cumulative_window),
            "fp": F.sum("negatives").over(cumulative_window),
        }
    )

    # Within a bin, precision is highest if its positives rank first and lowest if its negatives do.
    max_precision = "tp / (tp + fp - negatives)"
    min_precision = "(tp - positives + 1) / (tp - positives + 1 + fp)"
    error_exprs = {
        "roc_error": safe_divide(
            "sum(if(mixed, positives / 2 * negatives, 0))",
            "double(sum(positives)) * sum(negatives)",
        ),
        "pr_error": safe_divide(
            f"sum(if(mixed and positives > 0, positives * ({max_precision} - {min_precision}), 0))",
            "sum(positives)",
        ),
    }
    return curve_df.groupBy(*group_cols).agg(
        *_alias_exprs(_RANKING_EXPRS | error_exprs)
    )


def approximate_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Approximate ``ranking_metrics`` for probabilities within guaranteed tolerances, using bounded histograms.

    Each group's histogram also gives an error bound. Groups whose scores are too tightly clustered to meet
    the tolerances fall back to the exact computation.
    """
    binned_df = materialize(_binned_ranking_metrics(scored_df, group_cols))
    within_tolerance = (col("roc_error") <= roc_tolerance) & (
        col("pr_error") <= pr_tolerance
    )
    accepted_df = binned_df.filter(within_tolerance).select(
        *group_cols, *_RANKING_EXPRS
    )
    fallback_df = binned_df.filter(~within_tolerance)
    if fallback_df.isEmpty():
        return accepted_df
    if group_cols:
        fallback_keys_df = fallback_df.select(struct(*group_cols).alias("_group"))
        scored_df = scored_df.join(
            fallback_keys_df, struct(*group_cols) == col("_group"), "left_semi"
        )
    return accepted_df.unionByName(ranking_metrics(scored_df, group_cols))


def regression_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2``.

    ``r2`` is null for a single row. For a constant target it is 1 if every prediction is exact, otherwise 0.
    """
    mse_expr = "avg((predicted - actual) * (predicted - actual))"
    r2_expr = f"""case when count(*) < 2 then null
        when min(actual) = max(actual) then double(bool_and(predicted = actual))
        else 1 - try_divide({mse_expr}, var_pop(actual)) end"""
    agg_exprs = {
        "estimates": "count(*)",
        "rmse": f"sqrt({mse_expr})",
        "mae": "avg(abs(predicted - actual))",
        "r2": r2_expr,
    }
    return predictions_df.groupBy(*group_cols).agg(*_alias_exprs(agg_exprs))


def multiclass_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy`` and ``f1_macro``, the unweighted mean F1 over all actual and predicted classes."""
    exploded_df = predictions_df.selectExpr(
        *group_cols,
        "actual = predicted as hit",
        "explode(array(actual, predicted)) as class",
    )
    per_class_df = exploded_df.groupBy(*group_cols, "class").agg(
        *_alias_exprs({"mentions": "count(*)", "hits": "count_if(hit)"})
    )
    agg_exprs = {
        "estimates": "sum(mentions) div 2",
        "classes": "int(count(*))",
        "accuracy": "sum(hits) / sum(mentions)",
        "f1_macro": "avg(hits / mentions)",
    }
    return per_class_df.groupBy(*group_cols).agg(*_alias_exprs(agg_exprs))


def summarize_folds(
    fold_metrics_df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute ``cv_<metric>_mean`` and ``cv_<metric>_std`` (population standard deviation) over each group's folds."""
    agg_exprs = {}
    for metric in metrics:
        agg_exprs |= {
            f"cv_{metric}_mean": f"avg({metric})",
            f"cv_{metric}_std": f"stddev_pop({metric})",
        }
    return fold_metrics_df.groupBy(*group_cols).agg(*_alias_exprs(agg_exprs))
