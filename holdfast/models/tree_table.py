"""Tree ensembles of any size, stored as a distributed table.

A fully grown forest is as large as its training data. An ensemble of up to ``MAX_TASK_NODES`` nodes is collected and
broadcast like any other model. A larger one stays distributed and is partitioned into *sections* of about that size:
several whole trees, or some branches of a tree that is itself too large. Margins and Shapley values are sums over
leaves, so records are shuffled to the sections in compressed batches (``parcels``), and the partial results are summed
per batch. Sections are processed in waves, so that only some of the replicated batches are on disk at a time.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from holdfast.models.model import Trees, columns_to_list_array
from holdfast.models.preparation import Preparation
from holdfast.operators.partials import Compressed, packed, unpacked
from holdfast.runtime import (
    materialize,
    partition_count,
    release_shuffles,
    ship_package,
    get_shuffle_partitions,
    create_small_df,
)

MAX_TASK_NODES = 4_000_000
# Record batches stream through a task, so a section is replicated only when enough records justify the cost.
_RECORDS_PER_COPY = 4_000_000
# Each wave materializes the running totals of all records, so keep the number of waves small.
_MAX_WAVES = 12
PAYLOAD_SCHEMA = "number long, payload binary"
_SECTION_PAYLOAD_SCHEMA = f"section long, {PAYLOAD_SCHEMA}"
CHUNK_SCHEMA = "first_tree long, last_tree long, nodes long, roots long, payload binary"


def _compress_byte_planes(values: np.ndarray) -> tuple[np.dtype, list[Compressed]]:
    """Compress each byte plane separately, so that zero or repetitive high bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.dtype, [Compressed(plane.tobytes()) for plane in byte_planes]


def _decode_byte_planes(kind: np.dtype, planes: list[bytes]) -> np.ndarray:
    """Rebuild an array of dtype ``kind`` from the decompressed output of ``_compress_byte_planes``."""
    return (
        np.column_stack([np.frombuffer(plane, np.uint8) for plane in planes])
        .view(kind)
        .ravel()
    )


class NodeRows(NamedTuple):
    """Unordered tree nodes. A root is node 1, node k has children 2k and 2k + 1, and a leaf has an infinite ``cut``.

    ``value`` has one row per node. In a table, a few thousand nodes are stored as one compressed row, a *chunk*.
    """

    tree_no: np.ndarray
    node_no: np.ndarray
    slot: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def of_payloads(cls, payloads: Iterable[tuple]) -> "NodeRows":
        """Decode nodes from the deserialized payloads of one or more chunks."""
        decoded = []
        for splits, values, *planes in payloads:
            tree_deltas, node_deltas, split_indices, cover = itertools.starmap(
                _decode_byte_planes, planes
            )
            ids = (
                np.cumsum(deltas, dtype=np.int32)
                for deltas in (tree_deltas, node_deltas)
            )
            decoded.append(
                (
                    *ids,
                    *(field.take(split_indices) for field in splits),
                    values,
                    cover.astype(np.int64),
                )
            )
        return cls(*map(np.concatenate, zip(*decoded)))

    @classmethod
    def of_chunks(cls, chunks: pa.Table | pa.RecordBatch) -> "NodeRows":
        """Decode nodes from one or more chunks."""
        return cls.of_payloads(unpacked([chunks]))

    @classmethod
    def by_chunk(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["NodeRows"]:
        """Decode one chunk at a time, since a whole decompressed batch may not fit in a task's memory."""
        return (cls.of_payloads([payload]) for payload in unpacked(batches))

    @classmethod
    def of_tree(cls, trees: Trees, tree_no: int) -> "NodeRows":
        """Extract the nodes of one tree from an ensemble."""
        levels = [(np.array([tree_no]), np.array([1]))]
        while len(levels[-1][0]):
            indices, node_ids = levels[-1]
            is_internal = trees.left[indices] != indices
            left = trees.left[indices[is_internal]]
            left_ids = 2 * node_ids[is_internal]
            levels.append(
                (
                    np.concatenate([left, left + 1]),
                    np.concatenate([left_ids, left_ids + 1]),
                )
            )
        indices, node_ids = map(np.concatenate, zip(*levels))
        fields = (
            field[indices]
            for field in (trees.slot, trees.cut, trees.value.T, trees.cover)
        )
        return cls(np.full(len(indices), tree_no), node_ids, *fields)

    def as_chunk(self, real: type) -> pa.RecordBatch:
        """Encode one or more nodes as a ``CHUNK_SCHEMA`` row, storing thresholds and values as NumPy type ``real``."""
        # Dictionary-encode the splits, since an ensemble has few distinct ones.
        cuts = pa.array(self.cut.astype(real)).dictionary_encode()
        encoded = pa.array(
            self.slot.astype(np.int64) << 32 | cuts.indices.to_numpy()
        ).dictionary_encode()
        slot, cut_indices = np.divmod(encoded.dictionary.to_numpy(), 1 << 32)
        splits = slot.astype(np.int32), cuts.dictionary.to_numpy().take(cut_indices)
        deltas = (
            np.diff(ids, prepend=0).astype(np.int32)
            for ids in (self.tree_no, self.node_no)
        )
        downcast = (
            field.astype(np.min_scalar_type(int(field.max())))
            for field in (encoded.indices.to_numpy(), self.cover)
        )
        payload = (
            Compressed(splits),
            Compressed(self.value.astype(real, "C")),
            *map(_compress_byte_planes, (*deltas, *downcast)),
        )
        tree_bounds = {
            "first_tree": self.tree_no.min(),
            "last_tree": self.tree_no.max(),
        }
        return packed(
            payload,
            **tree_bounds,
            nodes=len(self.cut),
            roots=np.count_nonzero(self.node_no == 1),
        )

    def take(self, rows: np.ndarray) -> "NodeRows":
        """Select nodes by index or boolean mask."""
        return NodeRows(*(field[rows] for field in self))

    def joined(self, other: "NodeRows") -> "NodeRows":
        """Concatenate these nodes with ``other``."""
        return NodeRows(*map(np.concatenate, zip(self, other)))

    def keys(self) -> np.ndarray:
        """Pack each node's tree number and node number into one 64-bit key."""
        return self.tree_no.astype(np.int64) << 32 | self.node_no

    def as_trees(self, base: np.ndarray, averaged: bool) -> Trees:
        """Build an ensemble from these nodes, which must form complete trees."""
        # This sort order puts the roots first and keeps siblings adjacent.
        non_root_bit = 1 << 62
        keys = np.where(self.node_no == 1, 0, non_root_bit) | self.keys()
        order = np.argsort(keys)
        nodes, keys = self.take(order), keys[order]
        left = np.searchsorted(keys, (keys | non_root_bit) + nodes.node_no)
        left = np.where(nodes.cut == np.inf, np.arange(len(keys)), left).astype(
            np.int32
        )
        num_trees = int((nodes.node_no == 1).sum())
        cover = nodes.cover.astype(np.min_scalar_type(nodes.cover.max()))
        return Trees(
            num_trees,
            nodes.slot,
            nodes.cut,
            left,
            nodes.value.T.copy(),
            cover,
            base,
            averaged,
        )


def _assign_branch_keys(
    nodes: NodeRows, trunk_keys: np.ndarray
) -> tuple[NodeRows, np.ndarray]:
    """Return the non-trunk nodes and each one's *branch* key: the key of its highest ancestor outside the trunk."""
    nodes = nodes.take(~np.isin(nodes.keys(), trunk_keys))
    tree_prefix = nodes.tree_no.astype(np.int64) << 32
    levels_up = np.frexp(nodes.node_no)[1] - 1
    while (
        in_trunk := np.isin(tree_prefix | nodes.node_no >> levels_up, trunk_keys)
    ).any():
        levels_up -= in_trunk
    return nodes, tree_prefix | nodes.node_no >> levels_up


def _group_by_number(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator]]:
    """Deserialize payloads and group them by ``number``. The input must be sorted by that column."""
    pairs = (
        pair
        for batch in batches
        for pair in zip(batch["number"].to_pylist(), unpacked([batch]))
    )
    for number, group in itertools.groupby(pairs, key=lambda pair: pair[0]):
        yield number, (value for _, value in group)


def _replicate_to_sections(
    sections: range, parcels: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in parcels:
        yield from (
            batch.add_column(0, "section", pa.array(np.full(len(batch), section)))
            for section in sections
        )


@dataclass
class _TreeLayout:
    """The partitioning of an ensemble into sections.

    ``trunk`` holds the nodes that cover too many rows for one section, ``stubs`` a placeholder leaf for each branch,
    and ``sections`` the section of each branch.
    """

    trunk: NodeRows
    stubs: NodeRows
    sections: np.ndarray

    def dealt(
        self, section_range: range, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split chunks by ``section`` for the given range, with ``number`` -1. Non-leaf values are zeroed."""
        for chunk in NodeRows.by_chunk(batches):
            nodes, branch_keys = _assign_branch_keys(chunk, self.trunk.keys())
            nodes.value[nodes.cut != np.inf] = 0
            sections = self.sections[np.searchsorted(self.stubs.keys(), branch_keys)]
            for section in filter(
                section_range.__contains__, np.unique(sections).tolist()
            ):
                payload = nodes.take(sections == section).as_chunk(nodes.cut.dtype)[
                    "payload"
                ]
                yield pa.record_batch(
                    {"section": [section], "number": [-1], "payload": payload}
                )

    def trees_of(self, section: int, nodes: NodeRows) -> Trees:
        """Build an additive ensemble for one section, in which the branches of other sections contribute zero."""
        in_section = self.sections == section
        trunk_and_stubs = self.trunk.joined(self.stubs.take(~in_section))
        nodes = nodes.joined(
            trunk_and_stubs.take(
                np.isin(trunk_and_stubs.tree_no, self.stubs.tree_no[in_section])
            )
        )
        return nodes.as_trees(np.zeros(nodes.value.shape[1]), False)

    def reached(self, inputs: np.ndarray) -> np.ndarray:
        """Return the section that each record (a column of slot values) reaches in each tree."""
        labels = np.append(np.zeros(len(self.trunk.cut), np.int64), self.sections)[
            :, None
        ]
        routing_trees = (
            self.trunk.joined(self.stubs)
            ._replace(value=labels)
            .as_trees(np.zeros(1), False)
        )
        return routing_trees.value[0].take(
            routing_trees.leaves(inputs, np.arange(routing_trees.count))
        )


@dataclass
class TreeTable:
    """An ensemble of ``count`` trees stored as a table of ``NodeRows`` chunks. See ``Trees`` for the other fields."""

    chunks: DataFrame
    count: int
    base: np.ndarray
    averaged: bool

    @staticmethod
    def fits_a_task(nodes: int) -> bool:
        """Return whether an ensemble with this many nodes is small enough to collect and broadcast."""
        return nodes <= MAX_TASK_NODES

    @classmethod
    def of(
        cls, chunks: DataFrame, base: np.ndarray, averaged: bool
    ) -> "Trees | TreeTable":
        """Build an ensemble from chunks: in memory if it fits in one task, otherwise as a distributed table."""
        num_nodes, num_trees = chunks.agg(F.sum("nodes"), F.sum("roots")).first()
        if cls.fits_a_task(num_nodes):
            return NodeRows.of_chunks(chunks.toArrow()).as_trees(base, averaged)
        return cls(chunks, num_trees, base, averaged)

    @property
    def divisor(self) -> int:
        """The divisor for a sum over all sections: the tree count if the ensemble is averaged, otherwise 1."""
        return self.count if self.averaged else 1

    def _plan_sections(self) -> _TreeLayout:
        # A branch has fewer than twice as many nodes as rows, so the trunk holds about one node per million rows per tree.
        max_branch_rows = MAX_TASK_NODES // 2

        def extract_trunk_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for nodes in NodeRows.by_chunk(batches):
                yield packed(
                    nodes.take((nodes.cover > max_branch_rows) & (nodes.cut < np.inf))
                )

        trunk_parts = unpacked(
            self.chunks.mapInArrow(extract_trunk_nodes, "payload binary")
            .toArrow()
            .to_batches()
        )
        trunk = NodeRows(*map(np.concatenate, zip(*trunk_parts)))

        def compute_branch_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in NodeRows.by_chunk(batches):
                nodes, branch_keys = _assign_branch_keys(chunk, trunk.keys())
                by_branch = pa.table(
                    {"key": branch_keys, "cover": nodes.cover}
                ).group_by("key", use_threads=False)
                yield from by_branch.aggregate(
                    [("cover", "count"), ("cover", "max")]
                ).to_batches()

        sizes = self.chunks.mapInArrow(
            compute_branch_sizes, "key long, cover_count long, cover_max long"
        ).groupBy("key")
        keys, node_counts, cover = map(
            np.array,
            sizes.agg(F.sum("cover_count"), F.max("cover_max"))
            .toArrow()
            .sort_by("key"),
        )
        leaf_fields = (
            np.zeros(len(keys), np.int32),
            np.full(len(keys), np.inf),
            np.zeros((len(keys), len(self.base))),
        )
        sections = np.unique(
            np.cumsum(node_counts) // MAX_TASK_NODES, return_inverse=True
        )[1]
        return _TreeLayout(
            trunk, NodeRows(*np.divmod(keys, 1 << 32), *leaf_fields, cover), sections
        )

    @cached_property
    def _layout(self) -> Broadcast:
        ship_package(self.chunks.sparkSession)
        return self.chunks.sparkSession.sparkContext.broadcast(self._plan_sections())

    def _nodes_of(self, sections: range) -> DataFrame:
        layout = self._layout
        tree_ids = layout.value.stubs.tree_no[np.isin(layout.value.sections, sections)]
        chunks = self.chunks.filter(
            f"last_tree >= {tree_ids.min()} and first_tree <= {tree_ids.max()}"
        )
        return chunks.mapInArrow(
            lambda batches: layout.value.dealt(sections, batches),
            _SECTION_PAYLOAD_SCHEMA,
        )

    def per_section[T](self, summarize: Callable[[Trees], T]) -> list[T]:
        """Apply ``summarize`` to each section and collect the results, which must be small."""
        layout = self._layout
        chunks = self._nodes_of(range(self.section_count))

        def summarize_section(group: pa.Table) -> pa.Table:
            trees = layout.value.trees_of(
                group["section"][0].as_py(), NodeRows.of_chunks(group)
            )
            return pa.table(packed(summarize(trees)))

        return list(
            unpacked(
                chunks.groupBy("section")
                .applyInArrow(summarize_section, "payload binary")
                .toArrow()
                .to_batches()
            )
        )

    @property
    def section_count(self) -> int:
        """The number of sections. They are numbered from 0."""
        return int(self._layout.value.sections.max()) + 1

    def _answers(
        self,
        sections: range,
        parcels: DataFrame,
        expected_records: np.ndarray,
        evaluate: Callable,
    ) -> DataFrame:
        """Evaluate each section on the record batches routed to it and return the partial results."""
        spark, layout = parcels.sparkSession, self._layout
        replicas = np.ceil(
            np.maximum(
                expected_records / _RECORDS_PER_COPY,
                get_shuffle_partitions(spark) / len(expected_records),
            )
        ).astype(int)
        assignments = zip(
            sections, (np.cumsum(replicas) - replicas).tolist(), replicas.tolist()
        )
        columns = ("section", "first", "lanes")
        num_tasks = int(replicas.sum())
        plan_df = create_small_df(
            spark,
            (dict(zip(columns, row)) for row in assignments),
            "section long, first int, lanes int",
        )

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Each task holds one replica of a section. Its nodes have the lowest ``number``, so they arrive first.
            first_batch = next(batches)
            section = first_batch["section"][0].as_py()
            for number, payloads in _group_by_number(
                itertools.chain([first_batch], batches)
            ):
                if number < 0:
                    trees = layout.value.trees_of(
                        section, NodeRows.of_payloads(payloads)
                    )
                else:
                    yield packed(
                        Compressed(evaluate(trees, next(payloads))),
                        section=section,
                        number=number,
                    )

        def with_task_id(df: DataFrame, task_expr: str) -> DataFrame:
            return df.join(broadcast(plan_df), "section").selectExpr(
                *df.columns, f"{task_expr} as task"
            )

        replicas_df = with_task_id(
            self._nodes_of(sections), "explode(sequence(first, first + lanes - 1))"
        )
        colocated_df = replicas_df.union(
            with_task_id(parcels, "int(first + number % lanes)")
        ).repartitionById(num_tasks, "task")
        return colocated_df.sortWithinPartitions("number").mapInArrow(
            evaluate_partition, _SECTION_PAYLOAD_SCHEMA
        )

    def summed_over_sections[T](
        self,
        parcels: DataFrame,
        expected_records: np.ndarray,
        evaluate: Callable[[Trees, Any], tuple[T, np.ndarray]],
        finalize: Callable[[T, np.ndarray], Iterable[pa.RecordBatch]],
        schema: str,
        route: Callable[
            [range, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
        ] = _replicate_to_sections,
    ) -> DataFrame:
        """Run ``evaluate`` on each batch per section, sum by ``number``, and pass each label and total to ``finalize``.

        ``parcels`` holds ``PAYLOAD_SCHEMA`` rows numbered from 0, and ``route`` copies them to a range of sections.
        A section with many ``expected_records`` is replicated across several tasks. The result is materialized.
        """
        parcels, parallelism, num_sections = (
            materialize(parcels),
            get_shuffle_partitions(parcels.sparkSession),
            self.section_count,
        )
        num_waves = max(
            min(
                math.ceil(expected_records.sum() / (parallelism * _RECORDS_PER_COPY)),
                _MAX_WAVES,
                num_sections,
            ),
            1,
        )
        num_tasks = max(
            parallelism,
            num_sections // num_waves,
            int(expected_records.sum() / (num_waves * _RECORDS_PER_COPY)),
        )

        def sum_partials(
            is_last: bool, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for number, partials in _group_by_number(batches):
                label, first = next(partials)
                total = label, sum((part for _, part in partials), first)
                yield from (
                    finalize(*total)
                    if is_last
                    else [packed(Compressed(total), section=-1, number=number)]
                )

        totals_df = None
        for wave in range(num_waves):
            sections, is_last = (
                range(
                    num_sections * wave // num_waves,
                    num_sections * (wave + 1) // num_waves,
                ),
                wave == num_waves - 1,
            )
            routed_df = parcels.mapInArrow(
                partial(route, sections), _SECTION_PAYLOAD_SCHEMA
            )
            partials_df = self._answers(
                sections, routed_df, expected_records[sections], evaluate
            )
            partials_df = (
                partials_df.union(totals_df) if wave else partials_df
            ).repartitionById(num_tasks, col("number").cast("int"))
            partials_df = partials_df.sortWithinPartitions("number", "section")
            summed_df = partials_df.mapInArrow(
                partial(sum_partials, is_last),
                schema if is_last else _SECTION_PAYLOAD_SCHEMA,
            )
            totals_df = materialize(summed_df)
            release_shuffles(summed_df)
        return totals_df

    def with_sums(
        self,
        df: DataFrame,
        preparation: Preparation,
        evaluate: Callable[[Trees, np.ndarray], np.ndarray],
        start: np.ndarray,
        output_col: str,
        everywhere: bool = False,
    ) -> DataFrame:
        """Add the array column ``output_col``: ``start`` plus the sum or mean of ``evaluate`` over the trees.

        A record is routed only to the sections that hold its leaves, or to all sections if ``everywhere`` is set.
        """
        layout = self._layout
        num_sections = self.section_count
        divisor = self.divisor
        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        num_partitions = partition_count(indexed_df)

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, batch in enumerate(filter(len, batches)):
                first_row_id = batch["_row"][0].as_py()
                number = index * num_partitions + batch["_partition"][0].as_py()
                rows = range(first_row_id, first_row_id + len(batch))
                yield packed(
                    Compressed((rows, slice(None), batch.select(preparation.inputs))),
                    number=number,
                )

        def route_by_leaf(
            sections: range, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for payload_row in (
                batch.slice(index, 1)
                for batch in batches
                for index in range(len(batch))
            ):
                rows, _, inputs = next(unpacked([payload_row]))
                section_masks = np.zeros((num_sections, len(rows)), bool)
                section_masks[
                    preparation.in_pieces(layout.value.reached, inputs),
                    np.arange(len(rows)),
                ] = True
                for section in sections:
                    if (mask := section_masks[section]).all():
                        yield payload_row.add_column(0, "section", pa.array([section]))
                    elif mask.any():
                        subset = Compressed((rows, mask, inputs.filter(mask)))
                        yield packed(
                            subset,
                            section=section,
                            number=payload_row["number"][0].as_py(),
                        )

        def evaluate_payload(trees: Trees, payload: tuple) -> tuple[range, np.ndarray]:
            rows, mask, inputs = payload
            values = preparation.in_pieces(lambda slots: evaluate(trees, slots), inputs)
            partial_sums = np.zeros((len(values), len(rows)))
            partial_sums[:, mask] = values
            return rows, partial_sums

        def finalize(rows: range, total: np.ndarray) -> Iterator[pa.RecordBatch]:
            sums = columns_to_list_array(total / divisor + start[:, None])
            yield pa.record_batch(
                {"_row": np.arange(rows.start, rows.stop), "_sums": sums}
            )

        inputs_df = indexed_df.select(
            "_row", spark_partition_id().alias("_partition"), *preparation.inputs
        )
        # Assume that new records are distributed over the branches like the training rows.
        cover = np.bincount(layout.value.sections, layout.value.stubs.cover)
        fractions = (
            np.ones(num_sections)
            if everywhere
            else np.minimum(cover * self.count / max(cover.sum(), 1), 1)
        )
        payloads_df = inputs_df.mapInArrow(serialize_batches, PAYLOAD_SCHEMA)
        schema = "_row long, _sums array<double>"
        route = _replicate_to_sections if everywhere else route_by_leaf
        sums_df = self.summed_over_sections(
            payloads_df,
            indexed_df.count() * fractions,
            evaluate_payload,
            finalize,
            schema,
            route,
        )
        return indexed_df.join(
            sums_df.withColumnRenamed("_sums", output_col).hint("merge"), "_row"
        ).drop("_row")
