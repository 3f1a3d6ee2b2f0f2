"""Build train, validation and test splits and cross-validation folds from customers and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import splits, temporal
from holdfast.runtime import materialize, resolve_output_dir
from holdfast.schema import FEATURES, ID_COLUMN, LABEL_COLUMN
from holdfast.sources.sinks import write_parquet
from holdfast.sources.tables import read_snapshots, read_subscribers, read_table

LEAKAGE_GAP_DAYS = 7


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 60/20/20 into fit, validation and test sets, stratified by churn label."""
    customers = read_subscribers(spark, data_dir).select(ID_COLUMN, LABEL_COLUMN)
    return splits.assign_splits(
        customers, ID_COLUMN, LABEL_COLUMN, validation_share=splits.VALIDATION_FRACTION
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four evaluation folds and three tuning folds, stratified by churn label."""
    fold_counts = {
        "eval_fold": splits.EVALUATION_FOLDS,
        "tune_fold": splits.TUNING_FOLDS,
    }
    return splits.assign_folds(
        read_subscribers(spark, data_dir).select(ID_COLUMN, LABEL_COLUMN),
        ID_COLUMN,
        fold_counts,
        LABEL_COLUMN,
    )


def random_split_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 80/20 without stratification, for regression models, and assign training rows to folds."""
    customers = read_subscribers(spark, data_dir).select(ID_COLUMN)
    return splits.assign_splits(
        customers, ID_COLUMN, folds={"fold": splits.EVALUATION_FOLDS}
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the churn classes by oversampling the minority class, and return the copy count per customer.

    The oversampled table, with one row per copy, is written to ``balanced``.
    """
    output_path = resolve_output_dir(spark, "oversample_minority", output_dir)
    customers_with_counts = materialize(
        splits.with_oversampling_counts(
            read_subscribers(spark, data_dir), ID_COLUMN, LABEL_COLUMN
        )
    )
    write_parquet(splits.repeat_rows(customers_with_counts), f"{output_path}/balanced")
    return customers_with_counts.select(ID_COLUMN, LABEL_COLUMN, "copies")


def temporal_split(
    spark: SparkSession, data_dir: str, gap_days: int = LEAKAGE_GAP_DAYS
) -> DataFrame:
    """Split snapshots chronologically into training and test sets, with and without a leakage gap."""
    snapshots = read_snapshots(spark, data_dir, ["snapshot_at"])
    return temporal.temporal_split(
        snapshots, "snapshot_at", "snapshot_id", gap_days=gap_days
    )


def _load_walk_forward_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[temporal.WalkForward, DataFrame]:
    splitter = temporal.WalkForward.over(
        read_table(spark, data_dir, "subscriber_snapshots"), "snapshot_at"
    )
    return splitter, read_snapshots(
        spark, data_dir, [ID_COLUMN, "snapshot_at", *FEATURES, LABEL_COLUMN]
    )


def walk_forward_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build walk-forward folds over the snapshots and return the row and churner counts per fold.

    Each record is written once to ``fold_records`` with its fold range. Fold ``k`` trains on records with
    ``train_from_fold <= k`` and tests on those with ``test_from_fold <= k < train_from_fold``.
    """
    splitter, snapshots = _load_walk_forward_inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, 'walk_forward_folds', output_dir)}/fold_records"
    return splitter.summary(
        write_parquet(splitter.with_fold_ranges(snapshots), path),
        {"churners": f"{LABEL_COLUMN} = 1"},
    )


def walk_forward_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test records of every walk-forward fold, for backtesting with external tools."""
    splitter, snapshots = _load_walk_forward_inputs(spark, data_dir)
    return splitter.records(materialize(snapshots))
