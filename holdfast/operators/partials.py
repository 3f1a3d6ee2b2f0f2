"""Serialisation and tree aggregation of partial results that Python tasks compute from Arrow batches."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.runtime import partition_count, ship_package

FAN_IN = 32
_MALLOC_WARMUP_BYTES = 30 << 20


def warm_up_allocator() -> None:
    """Allocate and free a large block to reduce page faults for a task's short-lived arrays.

    glibc retains freed blocks for reuse, up to the size of the largest block freed so far.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def _decompress(data: bytes, size: int) -> Any:
    return pickle.loads(pa.decompress(data, size, "zstd"))


class Compressed:
    """Wrapper that compresses a value with zstd to reduce shuffle size. Unpickling returns the original value."""

    def __init__(self, value: Any):
        serialized = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
        self._parts = pa.compress(serialized, "zstd", asbytes=True), len(serialized)

    def __reduce__(self) -> tuple:
        return _decompress, self._parts


def packed(value: Any, **keys: int) -> pa.RecordBatch:
    """Build a one-row record batch with the integer ``keys`` and the pickled ``value`` as ``payload``."""
    payload = pa.array([pickle.dumps(value, pickle.HIGHEST_PROTOCOL)], pa.binary())
    return pa.record_batch(
        {name: pa.array([key], pa.int64()) for name, key in keys.items()}
        | {"payload": payload}
    )


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Deserialise the payloads of record batches created by ``packed``."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["payload"]
    )


def _tiered_merge[T](values: Iterable[T], merge: Callable[[list[T]], T]) -> T:
    """Merge a stream of values in tiers of ``FAN_IN`` to limit merge depth and memory use."""
    tiers: list[list[T]] = [[]]
    for value in values:
        tiers[0].append(value)
        for level, tier in enumerate(tiers):
            if len(tier) == FAN_IN:
                tiers += [[]] * (level + 2 - len(tiers))
                tiers[level + 1].append(merge(tier))
                tier.clear()
    return merge([value for tier in tiers for value in tier])


def tree_aggregate[T](
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], T],
    merge: Callable[[list[T]], T],
) -> T:
    """Summarise each batch and merge the partial results with a tree reduction. Summaries must be bounded in size."""
    ship_package(df.sparkSession)

    def aggregate_partitions(
        input_df: DataFrame,
        read_partials: Callable[[Iterator[pa.RecordBatch]], Iterable[T]],
    ) -> DataFrame:
        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield packed(_tiered_merge(read_partials(batches), merge))

        return input_df.mapInArrow(merge_partition, "payload binary")

    partials_df = aggregate_partitions(df, lambda batches: map(summarize, batches))
    num_partitions = partition_count(df)
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = aggregate_partitions(
            partials_df.repartition(num_partitions), unpacked
        )
    return merge([pickle.loads(row.payload) for row in partials_df.collect()])
