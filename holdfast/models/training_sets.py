"""Prepare multiple training sets from one DataFrame so that their models can share passes over the data."""

import copy
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, expr, lit

from holdfast.functions.sql import finite, literal, quoted
from holdfast.models.blocks import Block
from holdfast.models.preparation import MAX_SLOTS, Preparation, Records
from holdfast.models.specs import PredictionTask
from holdfast.operators.features import fit_slots
from holdfast.operators.partials import Compressed, packed, unpacked
from holdfast.operators.splits import count_rows_per_class
from holdfast.runtime import collect_bounded, materialize, ship_package
from holdfast.schema import SEED

MAX_SHARD_ROWS = 500_000
MAX_SHARD_CLASSES = 5_000_000
_SHARD_SIZE_COUNT_THRESHOLD = 800


class FitSpec(NamedTuple):
    """The hyperparameters and training set index of one model to train."""

    settings: Any
    subset: int


def encode_target_expr(task: PredictionTask) -> str:
    """Build a SQL expression that encodes the target as a double, or null if it is missing.

    Class labels are encoded as their index in ``task.classes``.
    """
    if not task.classes:
        return finite(task.target)
    cases = " ".join(
        f"when {literal(value)} then {index}D"
        for index, value in enumerate(task.classes)
    )
    return f"case {quoted(task.target)} {cases} end"


def matching_indices_expr(conditions: Sequence[str]) -> str:
    """Build a SQL expression for the array of indices of the ``conditions`` that a row satisfies."""
    index_exprs = ", ".join(
        f"if({condition}, {index}, null)" for index, condition in enumerate(conditions)
    )
    return f"array_compact(array({index_exprs}))"


def _sample_row_copies(
    classes: np.ndarray, remaining: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample an oversampling copy count for each row of a block.

    ``remaining`` holds the shard's outstanding row and draw counts per class, and is decremented in place.
    Combined with the per-shard quotas, this is exact uniform sampling with replacement and needs no shuffle.
    """
    copies = np.ones(len(classes), np.int64)
    for label in np.unique(classes):
        indices, (remaining_rows, remaining_draws) = (
            np.flatnonzero(classes == label),
            remaining[label],
        )
        num_draws = rng.binomial(remaining_draws, len(indices) / remaining_rows)
        copies[indices] += rng.multinomial(
            num_draws, np.full(len(indices), 1 / len(indices))
        )
        remaining[label] -= len(indices), num_draws
    return copies


def _iter_subset_batches(
    shard: Iterator[pa.RecordBatch], batch_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Deserialize a shard, filter it to the requested ``_subset``, and yield ``(subset, batch)`` pairs."""
    filtered_batches = []
    for batch in shard:
        for subset, rows in zip(batch["_subset"].to_pylist(), unpacked([batch])):
            indices = pc.list_parent_indices(rows["_subsets"]).filter(
                pc.equal(rows["_subsets"].flatten(), subset)
            )
            filtered_batches.append(rows.drop_columns("_subsets").take(indices))
    if num_rows := sum(map(len, filtered_batches)):
        table = pa.Table.from_batches(filtered_batches)
        batch_size = batch_rows if batch_rows > 0 else num_rows
        for start in range(0, num_rows, batch_size):
            yield subset, pa.concat_batches(table.slice(start, batch_size).to_batches())


class TrainingSets:
    """Training sets defined by the named SQL predicates in ``subsets``, with preprocessing fitted per set.

    Each set is hash-partitioned by key into shards of bounded size, sorted and checkpointed. Fitted models are
    therefore independent of input order and cluster configuration, and class or category skew cannot produce an
    oversized shard. Each row is shuffled and stored once, regardless of how many sets it belongs to.
    """

    def __init__(
        self,
        rows: DataFrame,
        task: PredictionTask,
        key: str,
        subsets: Mapping[str, str],
        seed: int = SEED,
    ):
        self.spark = rows.sparkSession
        self.task = task
        self.names = list(subsets)
        self.seed = seed
        labeled_df = rows.selectExpr(
            f"{quoted(key)} as _key",
            *map(quoted, task.features),
            f"{encode_target_expr(task)} as _target",
            f"{matching_indices_expr(list(subsets.values()))} as _subsets",
        ).filter("_target is not null")
        labeled_df = labeled_df.selectExpr(
            "*", f"int({'_target' if task.classes else 0}) as _class"
        )
        memberships_df = labeled_df.selectExpr("explode(_subsets) as _subset", "_class")

        self.class_counts = np.zeros((len(subsets), len(task.classes) or 1), np.int64)
        for subset_class, count in count_rows_per_class(
            memberships_df, ["_subset", "_class"]
        ).items():
            self.class_counts[subset_class] = count
        self.sizes = self.class_counts.sum(axis=1)
        if not self.sizes.all():
            raise ValueError(
                f"Training set {self.names[self.sizes.argmin()]!r} has no row with a {task.target}."
            )

        hashed_df = labeled_df.selectExpr(
            "*", f"shiftrightunsigned(xxhash64(_key, {seed}), 1) as _hash"
        )
        self._store(hashed_df.drop("_key"))

        slots_df = fit_slots(
            self._members,
            task.features,
            task.derived_features,
            "_subset",
            task.usage_weights,
        )
        slots = collect_bounded(
            slots_df, MAX_SLOTS * len(subsets), "model inputs over all training sets"
        )
        slots_by_subset = [
            [row for row in slots if row["_subset"] == subset]
            for subset in range(len(subsets))
        ]
        self.preparations = [
            Preparation.from_rows(slot_rows, task.usage_weights)
            for slot_rows in slots_by_subset
        ]
        self.quantiles = [
            {row.feature: row.quantiles for row in slot_rows if row.kind == "number"}
            for slot_rows in slots_by_subset
        ]

    def _store(self, rows: DataFrame) -> None:
        """Materialize the shards as rows for SQL and as serialized batches, so trainers do not reconvert them per fit.

        Shard count and size both grow with the data, with size capped at ``MAX_SHARD_ROWS``. Neither depends on
        the number of cores.
        """
        max_subset_size = int(self.sizes.max())
        self._shards = math.ceil(
            max(
                2,
                math.sqrt(max_subset_size / _SHARD_SIZE_COUNT_THRESHOLD),
                max_subset_size / MAX_SHARD_ROWS,
            )
        )
        sharded_df = rows.filter("size(_subsets) > 0").repartitionById(
            self._shards, expr(f"int(_hash % {self._shards})")
        )
        self._rows = materialize(sharded_df.sortWithinPartitions("_hash"))
        ship_package(self.spark)
        batches_df = self._rows.mapInArrow(
            lambda batches: map(packed, map(Compressed, batches)), "payload binary"
        )
        self._batches = materialize(batches_df)

    @property
    def shards(self) -> int:
        """The number of shards per training set. A row's shard is its hash modulo this number."""
        return self._shards

    @property
    def _members(self) -> DataFrame:
        """A view of the stored rows with one partition per ``_subset`` and shard."""

        def select_subset(subset: int) -> DataFrame:
            return self._rows.filter(array_contains("_subsets", subset)).withColumn(
                "_subset", lit(subset)
            )

        return reduce(DataFrame.union, map(select_subset, range(len(self.names))))

    def only(self, names: Sequence[str]) -> "TrainingSets":
        """Return a copy restricted to the named training sets, reusing their fitted preprocessing."""
        subset_ids = [self.names.index(name) for name in names]
        selected = copy.copy(self)
        selected.names, selected.class_counts, selected.sizes = (
            list(names),
            self.class_counts[subset_ids],
            self.sizes[subset_ids],
        )
        selected.preparations = [self.preparations[subset] for subset in subset_ids]
        selected.quantiles = [self.quantiles[subset] for subset in subset_ids]
        reindexed_subsets = expr(
            matching_indices_expr(
                [f"array_contains(_subsets, {subset})" for subset in subset_ids]
            )
        )
        selected._store(self._rows.withColumn("_subsets", reindexed_subsets))
        return selected

    def _oversampling_quotas(self) -> np.ndarray:
        """Return the row count and number of oversampling draws per shard and class.

        The draws needed to match the majority class are allocated across shards with a multinomial sample.
        """
        shard_id = expr(f"_subset * {self._shards} + _hash % {self._shards}")
        counts_df = self._members.groupBy("_subset", "_class", shard_id).count()
        subset, label, shard, row_counts = np.array(
            sorted(collect_bounded(counts_df, MAX_SHARD_CLASSES, "shards"))
        ).T
        quotas = np.zeros((shard.max() + 1, self.class_counts.shape[1], 2), np.int64)
        for subset_class in zip(*np.nonzero(self.class_counts)):
            mask = (subset == subset_class[0]) & (label == subset_class[1])
            deficit = (
                self.class_counts[subset_class[0]].max()
                - self.class_counts[subset_class]
            )
            draws = np.random.default_rng(self.seed).multinomial(
                deficit, row_counts[mask] / row_counts[mask].sum()
            )
            quotas[shard[mask], subset_class[1]] = np.column_stack(
                [row_counts[mask], draws]
            )
        return quotas

    def block_table(
        self, encoders: Mapping[int, Callable[[Records], Any]], balance: str | None
    ) -> DataFrame:
        """Encode each training set in ``encoders`` into serialized blocks, balancing classes as set by ``balance``."""
        ship_package(self.spark)
        features = self.task.features
        num_outputs = self.task.outputs
        num_shards = self._shards
        block_rows = int(
            self.spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        )
        quotas = self._oversampling_quotas() if balance == "oversample" else None
        class_weights = np.ones(self.class_counts.shape, np.float32)
        if balance == "weights":
            num_present_classes = (self.class_counts > 0).sum(axis=1, keepdims=True)
            class_weights = self.sizes[:, None] / (
                num_present_classes * np.maximum(self.class_counts, 1)
            )

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            remaining = None
            for subset, batch in _iter_subset_batches(batches, block_rows):
                seed = batch["_hash"][0].as_py()
                shard = subset * num_shards + seed % num_shards
                target = batch["_target"].to_numpy()
                classes = batch["_class"].to_numpy()
                copies = np.ones(len(batch), np.int8)
                if quotas is not None:
                    remaining = quotas[shard].copy() if remaining is None else remaining
                    copies = _sample_row_copies(
                        classes,
                        remaining,
                        np.random.default_rng([seed, *remaining.ravel()]),
                    )
                inputs = encoders[subset]({name: batch[name] for name in features})
                targets = (
                    target[None, :]
                    if num_outputs == 1
                    else np.eye(num_outputs)[:, classes]
                )
                hashes = batch["_hash"].to_numpy()
                yield packed(
                    Block(
                        subset,
                        hashes,
                        inputs,
                        targets,
                        class_weights[subset, classes],
                        copies,
                    )
                )

        subset_dfs = (
            self._batches.withColumn("_subset", lit(subset))
            for subset in sorted(encoders)
        )
        return reduce(DataFrame.union, subset_dfs).mapInArrow(
            to_blocks, "payload binary"
        )
