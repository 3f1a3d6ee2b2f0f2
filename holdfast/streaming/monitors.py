"""Continuous monitoring: daily classification metrics per model release and weekly categorical feature drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.sql import month_start, week_start
from holdfast.operators.drift import chi_square_from_counts
from holdfast.operators.metrics import CONFUSION_COLUMNS, confusion_counts, with_rates
from holdfast.operators.monitoring import (
    is_degraded_expr,
    with_baselines,
    with_thresholds,
)
from holdfast.operators.profile import category_counts
from holdfast.runtime import materialize, resolve_output_dir
from holdfast.schema import TEXT_FEATURES, to_ddl
from holdfast.sources.sinks import overwrite_partitions
from holdfast.sources.tables import (
    EVALUABLE_SCORE_FILTER,
    read_subscribers,
    read_table,
    stream_table,
)
from holdfast.streaming import batches

_DAILY_RATES = ("precision", "recall", "f1")
_DAILY_METRIC_TYPES = {
    "model_release": "string",
    "batch_day": "date",
    **dict.fromkeys(CONFUSION_COLUMNS, "bigint"),
    **dict.fromkeys(_DAILY_RATES, "double"),
    "f1_degraded": "boolean",
}
_DRIFT_RESULT_TYPES = {
    "batch_week": "date",
    "feature": "string",
    "current_count": "bigint",
    "unseen_count": "bigint",
    "statistic": "double",
    "dof": "int",
    "p_value": "double",
    "drift_detected": "boolean",
}


def track_daily_metrics(
    score_log_df: DataFrame,
    settings_df: DataFrame,
    output_dir: str,
    trigger: Mapping = batches.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update ``daily_metrics`` by adding each micro-batch's confusion counts to the daily totals."""
    group_keys = ["model_release", "batch_day", "batch_month"]

    def compute_metrics(counts_df: DataFrame) -> DataFrame:
        metrics_df = with_baselines(with_rates(counts_df, _DAILY_RATES), settings_df)
        return metrics_df.withColumn(
            "f1_degraded", expr(is_degraded_expr("f1"))
        ).select(*_DAILY_METRIC_TYPES, "batch_month")

    def merge_daily_metrics(daily_df: DataFrame) -> DataFrame:
        return compute_metrics(
            daily_df.groupBy(*group_keys).agg(
                *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS]
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = confusion_counts(
            with_thresholds(batch_df, settings_df), group_keys, "threshold"
        )
        batches.merge_into(
            compute_metrics(counts_df),
            batch_id,
            f"{output_dir}/daily_metrics",
            "batch_month",
            merge_daily_metrics,
        )

    outcomes_df = score_log_df.filter(EVALUABLE_SCORE_FILTER).selectExpr(
        "score_id",
        "model_release",
        "date(scored_at) as batch_day",
        f"{month_start('scored_at')} as batch_month",
        "outcome as label",
        "probability as score",
    )
    return batches.start_deduplicated(
        outcomes_df, "score_id", output_dir, process_batch, trigger
    )


def batch_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available scored outcomes and return each release's daily metrics and F1 degradation flag."""
    output_path = resolve_output_dir(spark, "batch_metrics_stream", output_dir)
    score_log_df = stream_table(spark, data_dir, "score_log", files_per_batch)
    track_daily_metrics(
        score_log_df, read_table(spark, data_dir, "monitor_settings"), output_path
    ).awaitTermination()
    return batches.read_or_empty(
        spark, f"{output_path}/daily_metrics", to_ddl(_DAILY_METRIC_TYPES)
    ).select(*_DAILY_METRIC_TYPES)


def track_category_drift(
    baseline_df: DataFrame,
    snapshots_df: DataFrame,
    output_dir: str,
    features: Sequence[str] = TEXT_FEATURES,
    trigger: Mapping = batches.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update the weekly ``category_counts`` and their chi-square drift results in ``verdicts``."""
    baseline_counts_df = materialize(category_counts(baseline_df, features))
    columns_with_month = ["*", f"{month_start('batch_week')} as batch_month"]

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*counts_df.drop("count").columns).agg(
            F.sum("count").alias("count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = category_counts(batch_df, features, ["batch_week"]).selectExpr(
            *columns_with_month
        )
        merged_counts_df = batches.merge_into(
            counts_df,
            batch_id,
            f"{output_dir}/category_counts",
            "batch_month",
            sum_counts,
        )
        drift_df = chi_square_from_counts(
            baseline_counts_df, merged_counts_df, "batch_week"
        ).select(*_DRIFT_RESULT_TYPES)
        overwrite_partitions(
            drift_df.selectExpr(*columns_with_month),
            f"{output_dir}/verdicts",
            "batch_month",
        )

    timestamped_df = snapshots_df.filter("snapshot_at is not null")
    weekly_df = timestamped_df.selectExpr(
        "snapshot_id", f"{week_start('snapshot_at')} as batch_week", *features
    )
    return batches.start_deduplicated(
        weekly_df, "snapshot_id", output_dir, process_batch, trigger
    )


def category_drift_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available customer snapshots and return the weekly drift result for each categorical feature."""
    output_path = resolve_output_dir(spark, "category_drift_stream", output_dir)
    snapshots_df = stream_table(
        spark, data_dir, "subscriber_snapshots", files_per_batch
    )
    track_category_drift(
        read_subscribers(spark, data_dir), snapshots_df, output_path
    ).awaitTermination()
    return batches.read_or_empty(
        spark, f"{output_path}/verdicts", to_ddl(_DRIFT_RESULT_TYPES)
    ).select(*_DRIFT_RESULT_TYPES)
