"""Readers for the input tables. Each is stored at ``<data_dir>/<name>.parquet``, as a file or a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from holdfast.functions.sql import month_start
from holdfast.runtime import (
    collect_bounded,
    estimate_input_bytes,
    path_exists,
    create_small_df,
)
from holdfast.schema import FEATURES, SEED, STANDARD_CATALOG, TABLE_SCHEMAS
from holdfast.sources.exports import read_customer_csv

BATCH_BYTES_PER_CORE = 256 << 20
# Target on-disk bytes per deduplication task. The rows take 10-20 times as much space in memory.
DISTINCT_BYTES = 4 << 20
# A key with roughly _FREQUENT_COPIES duplicates is a hot key: its rows all shuffle to one task, making it a straggler.
_FREQUENT_COPIES = 200_000
_SAMPLED_COPIES = 50
_MAX_FREQUENT_KEYS = 1_000_000
VALID_PROBABILITY_FILTER = "probability between 0 and 1"
EVALUABLE_SCORE_FILTER = f"outcome in (0, 1) and {VALID_PROBABILITY_FILTER}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added files as a stream. A backlog is split into bounded micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob pattern, which lets the file source accept a single file too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _find_hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    sample_df = rows.select(key).sample(_SAMPLED_COPIES / _FREQUENT_COPIES, SEED)
    hot_keys_df = (
        sample_df.groupBy(xxhash64(key)).count().filter(col("count") >= _SAMPLED_COPIES)
    )
    return [
        row[0]
        for row in collect_bounded(
            hot_keys_df, _MAX_FREQUENT_KEYS, "very frequent keys"
        )
    ]


def deduplicate_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``key``, assuming that rows with the same key are exact duplicates.

    Projecting first keeps unused columns out of the scan and the shuffle. A plain ``distinct`` holds a whole file
    split in memory, so large tables are first repartitioned by key to bound the task size. Hot keys are still
    deduplicated map-side to avoid skew. They are detected by sampling, which affects the plan but never the result.
    """
    projected_df = df.selectExpr(key, *columns)
    num_partitions = (
        estimate_input_bytes(df)
        * len(projected_df.columns)
        // (len(df.columns) * DISTINCT_BYTES)
    )
    if num_partitions <= projected_df.sparkSession.sparkContext.defaultParallelism:
        return projected_df.distinct()
    if not (hot_key_hashes := _find_hot_key_hashes(projected_df, key)):
        return projected_df.repartition(num_partitions, key).distinct()
    is_hot_key = xxhash64(key).isin(hot_key_hashes)
    return (
        projected_df.filter(~is_hot_key)
        .repartition(num_partitions, key)
        .distinct()
        .union(projected_df.filter(is_hot_key).distinct())
    )


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled customer table. It may also be given as ``subscribers.csv``, a file or a folder of files."""
    if not path_exists(spark, f"{data_dir}/subscribers.parquet") and path_exists(
        spark, f"{data_dir}/subscribers.csv"
    ):
        return read_customer_csv(spark, f"{data_dir}/subscribers.csv")
    return read_table(spark, data_dir, "subscribers")


def read_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each feature's order, kind, group and bounds from ``data_dir``, falling back to the standard catalog."""
    if path_exists(spark, f"{data_dir}/feature_catalog.parquet"):
        return read_table(spark, data_dir, "feature_catalog")
    return create_small_df(spark, STANDARD_CATALOG, TABLE_SCHEMAS["feature_catalog"])


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated prediction requests as ``request_id`` and ``body``."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "predict_requests"), "request_id", ["body"]
    )


def read_snapshots(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Read deduplicated customer snapshots as ``snapshot_id`` and ``columns``."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "subscriber_snapshots"), "snapshot_id", columns
    )


def read_monthly_snapshots(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read deduplicated snapshots with a non-null ``snapshot_at``, adding its month as ``batch_month``."""
    timestamped_df = read_table(spark, data_dir, "subscriber_snapshots").filter(
        "snapshot_at is not null"
    )
    return deduplicate_by_key(
        timestamped_df,
        "snapshot_id",
        [f"{month_start('snapshot_at')} as batch_month", *columns],
    )


def read_outcomes(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("model_release",)
) -> DataFrame:
    """Read deduplicated valid scores with a known outcome as the ``by`` columns, ``label`` and ``score``.

    ``by`` may include ``batch_month``, the month of ``scored_at``.
    """
    scores_df = read_table(spark, data_dir, "score_log").filter(EVALUABLE_SCORE_FILTER)
    scores_df = scores_df.withColumn("batch_month", expr(month_start("scored_at")))
    return deduplicate_by_key(
        scores_df, "score_id", [*by, "outcome as label", "probability as score"]
    ).drop("score_id")
