"""Monitor deployed models for monthly performance drift.

Jobs that write a table accept ``months``, a list of month start dates such as ``2024-07-01``, to reprocess only
those partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from holdfast.functions.sql import literal, month_start
from holdfast.models.scoring import score_customers
from holdfast.operators import monitoring
from holdfast.operators.metrics import classifier_metrics
from holdfast.operators.portfolio import EXPOSURE_TYPES, to_outcomes
from holdfast.runtime import run_concurrently, resolve_output_dir
from holdfast.schema import FEATURES, ID_COLUMN, LABEL_COLUMN
from holdfast.sources.model_store import load_bundle
from holdfast.sources.sinks import overwrite_partitions, write_parquet
from holdfast.sources.tables import (
    deduplicate_by_key,
    read_outcomes,
    read_subscribers,
    read_table,
)

_BATCH_KEY = ("model_release", "batch_month")
_REPORTED_METRICS = ("roc_auc", "f1", "recall", "precision")


def _filter_months(df: DataFrame, months: Sequence[str] | None) -> DataFrame:
    return (
        df
        if months is None
        else df.filter(col("batch_month").isin([to_date(lit(m)) for m in months]))
    )


def _compute_monthly_metrics(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Compute each release's monthly metrics at its configured threshold and join its baselines."""
    settings = read_table(spark, data_dir, "monitor_settings")
    outcomes = monitoring.with_thresholds(
        _filter_months(read_outcomes(spark, data_dir, _BATCH_KEY), months), settings
    )
    return monitoring.with_baselines(
        classifier_metrics(outcomes, _BATCH_KEY, "threshold"), settings
    )


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degradation of each release's monthly metrics relative to their baselines."""
    return monitoring.metric_degradation(
        _compute_monthly_metrics(spark, data_dir), _BATCH_KEY
    )


def monitoring_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write each release's monthly metrics and drift flags to ``monitoring_history`` and return the full history.

    Stored rows include the run timestamp. Reprocessing a month, e.g. for late-arriving outcomes, overwrites its
    partition.
    """
    path = f"{resolve_output_dir(spark, 'monitoring_history', output_dir)}/monitoring_history"
    monthly_metrics = monitoring.with_drift_flags(
        _compute_monthly_metrics(spark, data_dir, months)
    ).selectExpr(
        *_BATCH_KEY,
        "positives + negatives as scores",
        *_REPORTED_METRICS,
        "drift_detected",
        "drift_degraded_metrics",
        "current_timestamp() as measured_at",
    )
    return overwrite_partitions(monthly_metrics, path, "batch_month").drop(
        "measured_at"
    )


def score_and_monitor_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Score monthly snapshot batches and flag drift against baseline metrics computed on the customer table.

    Scores are written to ``scored_records``, partitioned by month. Records with a null timestamp are written to
    ``undated_records``.
    """
    output_path = resolve_output_dir(spark, "score_and_monitor_batches", output_dir)
    bundle = load_bundle(spark, model_dir or data_dir)
    snapshots = read_table(spark, data_dir, "subscriber_snapshots")
    dated_snapshots = snapshots.filter("snapshot_at is not null").withColumn(
        "batch_month", expr(month_start("snapshot_at"))
    )
    passthrough_columns = [ID_COLUMN, "snapshot_at", "batch_month", LABEL_COLUMN]
    records = deduplicate_by_key(
        _filter_months(dated_snapshots, months),
        "snapshot_id",
        [*passthrough_columns, *FEATURES],
    )
    scores = score_customers(records, bundle).select(
        "snapshot_id", *passthrough_columns, *EXPOSURE_TYPES
    )
    baseline_outcomes = to_outcomes(
        score_customers(read_subscribers(spark, data_dir), bundle)
    )
    scored_records, baseline_metrics, _ = run_concurrently(
        spark,
        lambda: overwrite_partitions(
            scores, f"{output_path}/scored_records", "batch_month"
        ),
        lambda: classifier_metrics(
            baseline_outcomes, threshold=bundle.threshold
        ).first(),
        lambda: write_parquet(
            snapshots.filter("snapshot_at is null").distinct(),
            f"{output_path}/undated_records",
        ),
    )

    batch_counts = scored_records.groupBy("batch_month").agg(
        expr("count(*) as scored_rows"),
        expr("count_if(predicted_churn = 1) as flagged_rows"),
        expr(f"count_if({LABEL_COLUMN} in (0, 1)) as labelled_rows"),
    )
    monthly_metrics = classifier_metrics(
        to_outcomes(scored_records, "batch_month"), ["batch_month"], bundle.threshold
    )
    metrics_with_baselines = batch_counts.join(
        monthly_metrics, "batch_month", "left"
    ).selectExpr(
        "*",
        *[
            f"{literal(baseline_metrics[metric])} as baseline_{metric}"
            for metric in _REPORTED_METRICS
        ],
    )
    return monitoring.with_drift_flags(metrics_with_baselines).select(
        *batch_counts.columns, *_REPORTED_METRICS, "drift_detected"
    )
