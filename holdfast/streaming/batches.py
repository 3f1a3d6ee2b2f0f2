"""Micro-batch helpers that provide exactly-once semantics on plain Parquet tables.

Spark replays the last micro-batch after a failure, so every write here is idempotent. There is no watermark:
late rows are never dropped, and deduplication keys are kept on disk in Spark's state store.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.runtime import (
    collect_bounded,
    ensure_replaceable,
    materialize,
    path_exists,
    create_small_df,
)
from holdfast.sources.sinks import overwrite_partitions, write_parquet

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
MAX_TOUCHED_PARTITIONS = 100_000
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream: DataFrame,
    output_dir: str,
    handle: Callable[[DataFrame, int], None],
    trigger: Mapping,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle``, resuming from the checkpoint in ``output_dir``."""
    writer = stream.writeStream.foreachBatch(handle).option(
        "checkpointLocation", get_checkpoint_dir(output_dir)
    )
    return writer.trigger(**trigger).start()


def get_checkpoint_dir(output_dir: str) -> str:
    """Return the checkpoint location of a streaming job."""
    return f"{output_dir}/progress"


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if no micro-batch has created it yet."""
    if not path_exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def append_idempotent(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a micro-batch to a table, overwriting any earlier attempt at that batch, and return the written rows."""
    return write_parquet(rows, f"{path}/batch_id={batch_id}")


def start_deduplicated(
    stream: DataFrame,
    key: str,
    output_dir: str,
    handle: Callable[[DataFrame, int], None],
    trigger: Mapping,
) -> StreamingQuery:
    """Like ``start``, but deduplicate the stream by ``key``, no matter how late a duplicate arrives.

    Keys are kept in RocksDB unless the session configures another state store. Each micro-batch is materialized
    first, so its state is committed in full and exactly once, regardless of how many actions ``handle`` runs on it.
    """

    def handle_materialized(batch_df: DataFrame, batch_id: int) -> None:
        handle(materialize(batch_df), batch_id)

    conf = stream.sparkSession.conf
    if is_provider_unset := conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return start(
            stream.dropDuplicates([key]), output_dir, handle_materialized, trigger
        )
    finally:
        if is_provider_unset:
            conf.unset(_STATE_STORE_PROVIDER_KEY)


def is_staged(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return whether ``merge_into`` already staged this batch, in which case the table may have been modified."""
    return all(
        path_exists(spark, f"{path}_staging/{name}")
        for name in (f"batch_id={batch_id}", "_SUCCESS")
    )


def merge_into(
    changes_df: DataFrame,
    batch_id: int,
    path: str,
    partition_column: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite the affected partitions by applying ``merge_fn`` to their existing and new rows, and return the result.

    The result is fully staged before the table is modified. A replayed batch republishes the staged result, so a
    failure during the partition overwrite neither loses rows nor applies the changes twice.
    """
    spark = changes_df.sparkSession
    staging_dir = f"{path}_staging"
    staged_batch_path = f"{staging_dir}/batch_id={batch_id}"
    if not is_staged(spark, path, batch_id):
        changes_df = materialize(changes_df)
        affected_partitions = collect_bounded(
            changes_df.select(partition_column).distinct(),
            MAX_TOUCHED_PARTITIONS,
            "partitions",
        )
        if not affected_partitions:
            return changes_df
        existing_df = read_or_empty(spark, path, changes_df.schema).filter(
            col(partition_column).isin([row[0] for row in affected_partitions])
        )
        merged_df = merge_fn(changes_df.unionByName(existing_df)).withColumn(
            "batch_id", lit(batch_id)
        )
        ensure_replaceable(spark, staging_dir)
        merged_df.write.partitionBy("batch_id").option(
            "partitionOverwriteMode", "static"
        ).parquet(staging_dir, "overwrite")
    merged_df = spark.read.schema(changes_df.schema).parquet(staged_batch_path)
    overwrite_partitions(merged_df, path, partition_column)
    return merged_df
