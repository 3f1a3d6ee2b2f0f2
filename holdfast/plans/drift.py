"""Detect feature drift between monthly customer snapshots and the training baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from holdfast.operators import drift
from holdfast.runtime import materialize, resolve_output_dir
from holdfast.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from holdfast.sources.sinks import write_parquet
from holdfast.sources.tables import read_monthly_snapshots, read_subscribers


def _by_month(spark: SparkSession, data_dir: str, features: Sequence[str]) -> tuple:
    """Return the leading arguments shared by drift operators: baseline, current data, features and batch column."""
    return (
        read_subscribers(spark, data_dir),
        read_monthly_snapshots(spark, data_dir, features),
        features,
        "batch_month",
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test for each numeric feature and month."""
    return drift.kolmogorov_smirnov(*_by_month(spark, data_dir, NUMERIC_FEATURES))


def drift_ks_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov tests with exact p-values, regardless of sample size."""
    return drift.kolmogorov_smirnov(
        *_by_month(spark, data_dir, NUMERIC_FEATURES), p_value_method="exact"
    )


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's Kolmogorov-Smirnov statistic to within 0.005, without a sort."""
    return drift.approximate_ks_statistic(*_by_month(spark, data_dir, NUMERIC_FEATURES))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance for each numeric feature and month, in the feature's own units."""
    return drift.wasserstein(*_by_month(spark, data_dir, NUMERIC_FEATURES))


def drift_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kullback-Leibler divergence for each feature and month, using aligned histograms."""
    return drift.kl_divergence(*_by_month(spark, data_dir, FEATURES))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test for each categorical feature and month."""
    return drift.chi_square(*_by_month(spark, data_dir, TEXT_FEATURES)).drop(
        "unseen_count"
    )


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numeric_method: str = "ks",
) -> DataFrame:
    """Report the features that drifted in each month, and write the per-feature results to ``drift_verdicts``."""
    output_path = resolve_output_dir(spark, "drift_report", output_dir)
    baseline_df = read_subscribers(spark, data_dir)
    current_df = materialize(read_monthly_snapshots(spark, data_dir, FEATURES))
    results_df = drift.drift_verdicts(
        baseline_df, current_df, FEATURES, "batch_month", numeric_method
    )
    saved_results_df = write_parquet(results_df, f"{output_path}/drift_verdicts")
    batch_counts_df = current_df.groupBy("batch_month").agg(
        count("*").alias("batch_rows")
    )
    return (
        batch_counts_df.join(saved_results_df, "batch_month", "left")
        .groupBy("batch_month", "batch_rows")
        .agg(
            expr("int(count(feature)) as features_tested"),
            expr("int(count_if(drift_detected)) as features_drifted"),
            expr(
                "concat_ws(',', sort_array(collect_list(if(drift_detected, feature, null)))) as drifted_features"
            ),
        )
        .withColumn("drift_detected", col("features_drifted") > 0)
    )
