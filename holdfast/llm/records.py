"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory with three subdirectories. All numbers in the record files are little-endian.

* ``records/``: shard files in ascending ``doc_id`` order. A record consists of the payload length (8 bytes), the
  masked CRC-32 of that length (4), the payload, and the masked CRC-32 of the payload (4). A payload consists of the
  ``doc_id`` (8), its not-null flag (1), the number of bytes per token id (1), and the unsigned token ids.
* ``index/``: Parquet, one row per record: ``doc_id``, ``shard``, byte ``offset`` and ``size``, ``n_tokens``, and
  ``start``, the number of tokens in all preceding records.
* ``shards/``: Parquet, one row per shard file. It is written last, so its presence marks a complete dataset.

Tasks access the directory through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

import functools
import itertools
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from holdfast.llm.arrays import lengths_to_offsets, to_list_array, split_text_batches
from holdfast.llm.frames import prepare_join_side, configure_text_session
from holdfast.llm.tokens import BATCH_BYTES, DocumentEncoder, compute_checksums
from holdfast.runtime import (
    resolve_uri,
    materialize,
    path_exists,
    get_shuffle_partitions,
)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")
# The constant that the Snappy and TFRecord framing formats add to the rotated checksum.
_CRC_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = (
    "doc_id long, shard long, offset long, size long, n_tokens long, start long"
)
_SHARD_SCHEMA = "shard long, n_records long, n_tokens long, start long"
_RECORD_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)
_IDS_PER_BATCH = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a record file is truncated or fails checksum validation."""


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if ids.max() < 1 << 16 else 4
    payload = (
        _PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _read_with_checksum(file: pa.NativeFile, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size or file.read(_CHECKSUM.size) != _masked_checksum(data):
        raise CorruptRecordError(
            "A record is cut short or does not match its checksum."
        )
    return data


def _read_record(file: pa.NativeFile) -> tuple[int | None, np.ndarray]:
    payload = _read_with_checksum(
        file, *_LENGTH.unpack(_read_with_checksum(file, _LENGTH.size))
    )
    doc_id, has_id, bytes_per_id = _PAYLOAD_HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEAD.size
    )


def _shard_path(root: str, shard_id: int) -> str:
    return f"{root}/records/shard-{shard_id:07d}.bin"


def _write_shard(
    uri: str, encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a temporary file unique to this task attempt, and rename it once it is complete."""
    batches = split_text_batches(batches, BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(f"{root}/records")
    shard_id = TaskContext.get().partitionId()
    temp_path = f"{root}/records/.draft-{uuid.uuid4().hex}"
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(temp_path) as file:
        for batch in itertools.chain([first_batch], batches):
            ids, id_offsets = encoder.encode(batch["text"])
            records = list(
                map(
                    _serialize_record,
                    batch["doc_id"].to_pylist(),
                    np.split(ids, id_offsets[1:-1]),
                )
            )
            file.write(b"".join(records))
            byte_offsets, token_offsets = (
                bytes_written + lengths_to_offsets(list(map(len, records))),
                tokens_written + id_offsets,
            )
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            location_columns = {
                "shard": np.full(len(batch), shard_id),
                "offset": byte_offsets[:-1],
                "size": np.diff(byte_offsets),
            }
            token_columns = {
                "n_tokens": np.diff(token_offsets),
                "start": token_offsets[:-1],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | location_columns | token_columns
            )
    file_system.move(temp_path, _shard_path(root, shard_id))


def write_records(documents: DataFrame, encoder: DocumentEncoder, path: str) -> None:
    """Tokenize the documents and write a new dataset to ``path``, with one file per shuffle partition.

    Each row becomes one record, regardless of length. A null or empty text is encoded as just the end-of-document
    token. Rows with a null ``doc_id`` sort first, and ties are broken by text. Other columns are ignored. Empty
    input produces an empty dataset.
    """
    spark = documents.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists already; choose a new folder.")
    texts = documents.selectExpr("bigint(doc_id) as doc_id", "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = functools.partial(_write_shard, resolve_uri(spark, path), encoder)
    index = materialize(sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA))
    shard_totals = index.groupBy("shard").agg(
        count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    shards = shard_totals.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )
    joined_index = index.join(
        prepare_join_side(shards.selectExpr("shard", "start as earlier")), "shard"
    )
    joined_index.withColumn("start", expr("earlier + start")).select(
        index.columns
    ).write.parquet(f"{path}/index")
    shards.write.parquet(f"{path}/shards")


def _to_record_batches(
    records: Iterable[tuple[int, int | None, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Convert ``(start, doc_id, ids)`` tuples to Arrow record batches of bounded size."""
    records, records_copy = itertools.tee(records)
    cumulative_tokens = itertools.accumulate(len(ids) for _, _, ids in records_copy)
    for _, group in itertools.groupby(
        records, lambda _: next(cumulative_tokens) // _IDS_PER_BATCH
    ):
        starts, doc_ids, sequences = zip(*group)
        ids, offsets = np.concatenate(sequences).astype(np.int32), lengths_to_offsets(
            list(map(len, sequences))
        )
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": np.array(starts),
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            columns
            | {
                "ids_crc32": compute_checksums(ids, offsets),
                "ids": to_list_array(ids, offsets),
            }
        )


def _scan_shards(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    file_system, root = FileSystem.from_uri(uri)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        start = shard["start"]
        with file_system.open_input_stream(
            _shard_path(root, shard["shard"]), buffer_size=1 << 20
        ) as file:
            for _ in range(shard["n_records"]):
                doc_id, ids = _read_record(file)
                yield start, doc_id, ids
                start += len(ids)


def _fetch_by_offset(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    file_system, root = FileSystem.from_uri(uri)
    open_cached = functools.lru_cache(maxsize=64)(file_system.open_input_file)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        record = open_cached(_shard_path(root, entry["shard"])).read_at(
            entry["size"], entry["offset"]
        )
        yield entry["start"], *_read_record(pa.BufferReader(record))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the offset index of a dataset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``. Fails on corrupt data."""
    configure_text_session(spark)
    uri = resolve_uri(spark, path)
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .repartition(get_shuffle_partitions(spark))
    )
    return shards.mapInArrow(
        lambda batches: _to_record_batches(_scan_shards(uri, batches)), _RECORD_SCHEMA
    )


def fetch_records(index_df: DataFrame, path: str) -> DataFrame:
    """Like ``read_records``, but read only the records listed in ``index_df``, preserving its row order."""
    configure_text_session(index_df.sparkSession)
    uri = resolve_uri(index_df.sparkSession, path)
    return index_df.mapInArrow(
        lambda batches: _to_record_batches(_fetch_by_offset(uri, batches)),
        _RECORD_SCHEMA,
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by ``seed``. Only the index is shuffled."""
    return fetch_records(
        read_index(spark, path).orderBy(xxhash64(lit(seed), "start")), path
    )
