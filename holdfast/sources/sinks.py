"""Writers for published results. Each overwrites the output of earlier runs and returns the stored table."""

import logging
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from holdfast.runtime import ensure_replaceable

_log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    ensure_replaceable(frame.sparkSession, path)
    _log.info("Writing %s.", path)
    return frame.write.mode("overwrite")


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a Parquet table."""
    _create_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Overwrite only the partitions of a Parquet table for which ``frame`` has rows.

    The rebalance hint coalesces each small partition into one file and splits large ones across tasks.
    """
    writer = _create_overwrite_writer(
        frame.hint("rebalance", partition_column), path
    ).partitionBy(partition_column)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, preserving whitespace, line breaks and empty strings.

    Without a schema, all columns are read as strings.
    """
    # Spark reads a quoted empty field as null unless nullValue is set to some other string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as CSV with a header. Nulls become empty fields and empty strings become quoted empty fields."""
    _create_overwrite_writer(frame, path).csv(path, **_CSV_OPTIONS)
    return read_csv(frame.sparkSession, path, frame.schema)


def write_json(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as UTF-8 JSON, one object per line."""
    _create_overwrite_writer(frame, path).json(path, ignoreNullFields=False)
    return frame.sparkSession.read.json(path, frame.schema, mode="FAILFAST")
