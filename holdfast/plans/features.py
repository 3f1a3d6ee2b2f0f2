"""Fit feature preprocessing on the customer table and apply it to incoming snapshots."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.business import account_ratio_exprs
from holdfast.operators import features
from holdfast.operators.profile import compute_fill_values
from holdfast.runtime import resolve_output_dir
from holdfast.schema import FEATURES, ID_COLUMN, USAGE_FEATURES
from holdfast.sources.sinks import write_parquet
from holdfast.sources.tables import read_snapshots, read_subscribers


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive business features for snapshots, scaling usage with the training table's bounds."""
    account_cols = [
        "tenure_months",
        "support_tickets",
        "total_revenue",
        "payment_failures",
        "monthly_fee",
    ]
    snapshots_df = read_snapshots(spark, data_dir, [*account_cols, *USAGE_FEATURES])
    features_df = features.with_business_features(
        snapshots_df, features.compute_usage_bounds(read_subscribers(spark, data_dir))
    )
    return features_df.select(
        "snapshot_id",
        *account_ratio_exprs(),
        *[f"{c}_norm" for c in USAGE_FEATURES],
        "engagement_score",
    )


def engagement_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's usage-based engagement score and its category (low, medium or high)."""
    return features.with_engagement(read_subscribers(spark, data_dir)).select(
        ID_COLUMN, "engagement_score", "category"
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in snapshots with the training table's medians and modes."""
    fill_values = compute_fill_values(read_subscribers(spark, data_dir), FEATURES)
    return features.fill_missing(read_snapshots(spark, data_dir), fill_values)


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode snapshots as model inputs, and write the fitted preprocessing parameters to ``slots`` for reuse."""
    output_path = resolve_output_dir(spark, "design_matrix", output_dir)
    slots_df = features.fit_slots(read_subscribers(spark, data_dir), FEATURES).drop(
        "quantiles"
    )
    saved_slots_df = write_parquet(slots_df, f"{output_path}/slots")
    return features.design_matrix(
        read_snapshots(spark, data_dir), saved_slots_df, "snapshot_id", FEATURES
    )
