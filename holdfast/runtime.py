"""Spark session utilities: shared storage, checkpoints, bounded collects and concurrent jobs."""

import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FILE_SAMPLE_SIZE = 32
_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process, such as a model, exceeds its size limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="holdfast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this job run under the shared directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as Spark would resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on its Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _get_file_size(spark: SparkSession, uri: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total size of the input files of ``frame``, using an evenly spaced sample if there are many."""
    files = frame.inputFiles()
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    return (
        sum(_get_file_size(frame.sparkSession, uri) for uri in sampled_files)
        * len(files)
        // max(len(sampled_files), 1)
    )


def list_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of the files and directories directly under ``path``, if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than Spark table output."""
    for name in list_dir(spark, path):
        if not (name.startswith(("part-", "_", ".")) or "=" in name):
            raise FileExistsError(
                f"{path} holds {name}, which no job wrote; choose another output folder."
            )


def _add_sources(archive: zipfile.ZipFile, source_dir, prefix: str) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, including ones added later. Runs once per SparkContext."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        fs, hadoop_path = _resolve_hadoop_path(
            spark, resolve_output_dir(spark, __package__) + ".zip"
        )
        stream = fs.create(hadoop_path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _contexts_with_package.add(sc)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it is cheap to reuse and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def release_shuffles(frame: DataFrame) -> None:
    """Clean up the shuffle files of an already computed ``frame`` without waiting for garbage collection."""
    frame.rdd.cleanShuffleDependencies(blocking=True)


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions. This is cheap for a scan or checkpoint, but executes any shuffle in the plan."""
    return frame.rdd.getNumPartitions()


def spread(frame: DataFrame) -> DataFrame:
    """Repartition ``frame`` to one partition per core if it has too few for expensive per-row work.

    Spark divides a small file into one split per core even if a single row group holds all its rows, so the
    effective partition count is estimated from file sizes and the maximum split size. A DataFrame that already has
    enough partitions is returned unchanged.
    """
    if frame.isStreaming:
        return frame
    spark = frame.sparkSession
    files = frame.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    effective_partitions = sum(
        math.ceil(_get_file_size(spark, uri) / max_split_bytes)
        for uri in files[:num_cores]
    ) or partition_count(frame)
    return frame.repartition(num_cores) if effective_partitions < num_cores else frame


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use for compute-heavy grouped operations."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``TooLargeError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(
            f"Expected at most {limit:,} {description}, but found more."
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from mappings. Missing keys become nulls and extra keys are ignored."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
