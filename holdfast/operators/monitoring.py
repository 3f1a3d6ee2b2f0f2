"""Performance drift detection: compare the metrics of each batch of scored outcomes with their baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.sql import finite, literal
from holdfast.operators.metrics import DEFAULT_THRESHOLD

MONITORED_METRICS = ("f1", "precision", "recall", "roc_auc")
DEGRADATION_LIMIT_PCT = 10.0


def degradation_pct(metric: str) -> str:
    """Return SQL for a metric's percentage drop from its ``baseline_`` column; null for a missing or zero baseline."""
    baseline_expr = finite(f"baseline_{metric}")
    return f"try_divide({baseline_expr} - {metric}, {baseline_expr}) * 100"


def is_degraded_expr(metric: str, limit_pct: float = DEGRADATION_LIMIT_PCT) -> str:
    """Return a SQL predicate for a metric dropping by more than ``limit_pct``; false if the drop is undefined."""
    return f"coalesce({degradation_pct(metric)} > {literal(limit_pct)}, false)"


def with_thresholds(
    scores_df: DataFrame, settings_df: DataFrame, join_key: str = "model_release"
) -> DataFrame:
    """Add each release's decision ``threshold``; a release without settings gets the default."""
    return scores_df.join(
        settings_df.select(join_key, "threshold"), join_key, "left"
    ).fillna(DEFAULT_THRESHOLD, ["threshold"])


def with_baselines(
    metrics_df: DataFrame, settings_df: DataFrame, join_key: str = "model_release"
) -> DataFrame:
    """Add each release's ``baseline_`` columns, null for a release without settings."""
    return metrics_df.join(settings_df.drop("threshold"), join_key, "left")


def metric_degradation(
    comparison_df: DataFrame,
    group_cols: Sequence[str],
    limit_pct: float = DEGRADATION_LIMIT_PCT,
) -> DataFrame:
    """Return ``degradation_pct`` and a ``degraded`` flag per batch and metric that has a value and a baseline."""
    metric_structs = ", ".join(
        f"""({literal(metric)} as metric, {finite(f"baseline_{metric}")} as baseline_value,
            {metric} as current_value, {degradation_pct(metric)} as degradation_pct,
            {is_degraded_expr(metric, limit_pct)} as degraded)"""
        for metric in MONITORED_METRICS
    )
    return comparison_df.selectExpr(
        *group_cols, f"inline(array({metric_structs}))"
    ).dropna(subset=["baseline_value", "current_value"])


def with_drift_flags(
    comparison_df: DataFrame, limit_pct: float = DEGRADATION_LIMIT_PCT
) -> DataFrame:
    """Add ``drift_degraded_metrics``, a comma-separated list, and ``drift_detected``, true if it is non-empty."""
    degraded_name_exprs = ", ".join(
        f"if({is_degraded_expr(metric, limit_pct)}, '{metric}', null)"
        for metric in MONITORED_METRICS
    )
    drift_df = comparison_df.selectExpr(
        "*", f"concat_ws(',', {degraded_name_exprs}) as drift_degraded_metrics"
    )
    return drift_df.withColumn("drift_detected", col("drift_degraded_metrics") != "")
