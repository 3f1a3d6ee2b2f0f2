"""Training data stored as blocks of arrays, and the two distributed operations that trainers run on them.

A *block table* has one pickled ``Block`` per row, and each partition contains rows from a single training set.
``Passes`` caches the table for iterative aggregation; ``regroup`` shuffles values derived from it by key.
"""

import functools
import gc
import itertools
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.models.preparation import Preparation, Records
from holdfast.operators.partials import FAN_IN, packed, warm_up_allocator, unpacked
from holdfast.runtime import release_shuffles, get_shuffle_partitions

Statistics = Iterable[tuple[Hashable, np.ndarray]]

# Blocks are already pickled. A serialized storage level would also compress them, adding decompression to every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_UPDATES_PER_CHECKPOINT = 8
_TALLY_TASKS, _MAX_TALLY_ROWS = 24, 1_000_000


@dataclass
class Block:
    """A batch of rows from one training set. ``copies`` is each row's multiplicity and ``weights`` its weight per copy.

    ``hashes`` are seeded hashes of the row keys. All randomness is derived from them, so recomputing a lost block is
    deterministic. For boosting, ``margins`` holds each model's running predictions and ``drawn`` the sampled row
    counts for its upcoming stages. ``starts`` holds the row offset of each block that was concatenated into this one.
    """

    subset: int
    hashes: np.ndarray
    inputs: Any
    targets: np.ndarray
    weights: np.ndarray
    copies: np.ndarray
    margins: dict[int, np.ndarray] = field(default_factory=dict)
    drawn: dict[int, np.ndarray] = field(default_factory=dict)
    starts: tuple[int, ...] = (0,)

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        """Concatenate blocks from the same training set. Their ``inputs`` must be matrices."""
        blocks = list(blocks)
        if len(blocks) == 1:
            return blocks[0]
        field_arrays = zip(
            *((b.hashes, b.inputs, b.targets, b.weights, b.copies) for b in blocks)
        )
        margins = {
            model_id: np.hstack([block.margins[model_id] for block in blocks])
            for model_id in blocks[0].margins
        }
        drawn = {
            model_id: np.hstack([block.drawn[model_id] for block in blocks])
            for model_id in blocks[0].drawn
        }
        offsets = itertools.accumulate(
            (len(block.copies) for block in blocks), initial=0
        )
        starts = tuple(
            offset + start
            for block, offset in zip(blocks, offsets)
            for start in block.starts
        )
        return cls(
            blocks[0].subset,
            *(np.concatenate(arrays, axis=-1) for arrays in field_arrays),
            margins,
            drawn,
            starts,
        )

    def take(self, indices: np.ndarray) -> "Block":
        """Return a block of the rows at ``indices``, dropping ``drawn``. ``inputs`` must be a matrix."""
        arrays = self.hashes, self.inputs, self.targets, self.weights, self.copies
        margins = {
            model_id: margin.take(indices, axis=1, mode="wrap")
            for model_id, margin in self.margins.items()
        }
        return Block(
            self.subset,
            *(array.take(indices, axis=-1, mode="wrap") for array in arrays),
            margins,
        )

    @property
    def seed(self) -> int:
        """The seed for block-level random choices."""
        return int(self.hashes[0])

    def uniform(self, draw_index: int) -> np.ndarray:
        """Return each row's ``draw_index``-th random number in [0, 1), using SplitMix64 seeded with the row hash."""
        state = self.hashes.view(np.uint64) + np.uint64(
            (int(draw_index) + 1) * 0x9E3779B97F4A7C15 % 2**64
        )
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        return (state >> 11).view(np.int64) * 2.0**-53


class SparseInputs:
    """A sparse feature matrix that stores each categorical feature as one slot index instead of a one-hot vector."""

    def __init__(self, preparation: Preparation, dtype: type, records: Records):
        num_rows = len(records[preparation.inputs[0]])
        numeric_values = [
            preparation.number_values(records, feature)
            for feature in preparation.numbers
        ]
        active_slots = [
            slots[0].slot_no + preparation.category_places(records, feature)
            for feature, slots in preparation.categories.items()
        ]
        self.width = len(preparation.slots)
        self.numbers = np.array(numeric_values, dtype).reshape(-1, num_rows)
        self.chosen = np.array(active_slots, np.min_scalar_type(self.width)).reshape(
            -1, num_rows
        )

    def dense(
        self, rows: np.ndarray | slice = slice(None), slots: int | None = None
    ) -> np.ndarray:
        """Densify ``rows``, one per column, keeping all numeric features and the indicators in the first ``slots`` slots."""
        numeric_values = self.numbers[:, rows]
        num_slots = min(max(slots or self.width, len(numeric_values)), self.width)
        matrix = np.zeros(
            (num_slots + 1, numeric_values.shape[1]), numeric_values.dtype
        )
        matrix[: len(numeric_values)] = numeric_values
        matrix[
            np.minimum(self.chosen[:, rows], num_slots), np.arange(matrix.shape[1])
        ] = 1
        return matrix[:num_slots]

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ dense()`` without building the dense matrix."""
        num_numeric = len(self.numbers)
        return weights[:, :num_numeric] @ self.numbers + weights.take(
            self.chosen, axis=1
        ).sum(axis=1)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Compute ``values @ dense().T`` without building the dense matrix."""
        totals = np.zeros((len(values), self.width))
        totals[:, : len(self.numbers)] = values @ self.numbers.T
        slots = self.chosen.ravel()
        return totals + [
            np.bincount(slots, np.tile(row, len(self.chosen)), self.width)
            for row in values
        ]


def num_aggregation_tasks(num_rows: int) -> int:
    """Return the task count for ``num_rows`` rows: fewer than the shards, as each task returns a full set of histograms.

    The result does not depend on the number of cores, so the summation order is the same on any cluster.
    """
    return max(_TALLY_TASKS, math.ceil(num_rows / _MAX_TALLY_ROWS))


def _accumulate(totals: dict, statistics: Statistics) -> dict:
    for key, values in statistics:
        totals[key] = totals[key] + values if key in totals else values
    return totals


@functools.cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from the GC that Spark runs after every task; scanning them takes longer than a short task."""
    gc.collect()
    gc.freeze()


def _aggregate_partition(
    statistics: Callable[[Iterator[Block]], Statistics], blocks: Iterator[Block]
) -> list[dict]:
    _freeze_loaded_modules()
    warm_up_allocator()
    return [_accumulate({}, statistics(blocks))]


class Passes:
    """A cached block table for iterative fitting. Use it as a context manager to unpersist the cache on exit.

    This is the library's only RDD: boosting makes hundreds of short passes, and skipping query planning halves
    the cost of each. ``preprocess`` transforms the blocks of each partition before they are cached.
    """

    def __init__(
        self,
        block_table: DataFrame,
        preprocess: Callable[[Iterator[Block]], Iterable] = iter,
    ):
        self._blocks = block_table.rdd.map(
            lambda row: pickle.loads(row.payload)
        ).mapPartitions(preprocess)
        self._blocks.persist(_STORAGE_LEVEL)
        self._replaced = []
        self._updates = 0
        self._levels = max(
            math.ceil(math.log(max(self._blocks.getNumPartitions(), 1), FAN_IN)), 1
        )

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_) -> None:
        for rdd in (*self._replaced, self._blocks):
            rdd.unpersist()

    def total(self, statistics: Callable[[Iterator[Block]], Statistics]) -> dict:
        """Apply ``statistics`` to each partition and sum the results by key with a tree reduction."""
        partials = self._blocks.mapPartitions(
            functools.partial(_aggregate_partition, statistics)
        )
        totals = partials.treeReduce(
            lambda left, right: _accumulate(left, right.items()), self._levels
        )
        while self._replaced:
            self._replaced.pop().unpersist()
        return totals

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily apply ``transform`` to every block during the next pass. Periodic checkpoints truncate the lineage."""
        self._replaced.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(_STORAGE_LEVEL)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()


def regroup(
    block_table: DataFrame,
    groups: int,
    emit: Callable[[Iterator[Block]], Iterable[tuple[int, Any]]],
    finish: Callable[[int, Iterator], Any],
) -> dict[int, Any]:
    """Map each partition to ``(group, value)`` pairs with ``emit``, shuffle by group, and reduce each with ``finish``.

    Groups are numbered from 0 and assigned to tasks round-robin. A group's values are streamed in deterministic order.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = list(unpacked(batches))
        for index, (group, value) in enumerate(emit(iter(blocks)) if blocks else ()):
            yield packed(value, group=group, source=blocks[0].seed, number=index)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["group"].to_pylist(), unpacked([batch]))
        )
        for group, group_pairs in itertools.groupby(pairs, key=lambda pair: pair[0]):
            yield packed(
                finish(group, (value for _, value in group_pairs)), group=group
            )

    reduced_df = (
        block_table.mapInArrow(
            map_partition, "group long, source long, number long, payload binary"
        )
        .repartitionById(
            min(get_shuffle_partitions(block_table.sparkSession), groups),
            col("group").cast("int"),
        )
        .sortWithinPartitions("group", "source", "number")
        .mapInArrow(reduce_partition, "group long, payload binary")
    )
    results = reduced_df.toArrow()
    release_shuffles(reduced_df)
    return dict(
        sorted(zip(results["group"].to_pylist(), unpacked(results.to_batches())))
    )
