"""Tree SHAP: exact Shapley values and interactions for tree ensembles (Lundberg, Erion and Lee, 2018).

The players are the slots (encoded features). A split on a slot outside the coalition averages its children, weighted
by cover. Each leaf therefore contributes its value times one factor per slot on its path: a 0/1 indicator of the path
condition if the slot is in the coalition, otherwise the fraction of cover that follows the path (``share``). The
Shapley value of this product is the integral of a polynomial over t in [0, 1], which Gauss-Legendre quadrature
evaluates exactly, vectorised over leaves and records.

Shapley values are additive over leaves, so tasks process leaves in bounded batches, and an ensemble that is too large
for one task is explained one section at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from holdfast.explain.attributions import Attributions, with_explanation
from holdfast.functions.sql import literal
from holdfast.models.model import (
    Model,
    Predictor,
    Trees,
    columns_to_list_array,
    fits_a_task,
)
from holdfast.models.preparation import Preparation
from holdfast.models.scoring import share
from holdfast.models.tree_table import TreeTable
from holdfast.operators.ordering import top_n_per_group
from holdfast.runtime import create_small_df, spread

_LEAF_BATCH_SIZE = 4_096
_MAX_PATTERN_BITS = 15
_CHUNK_CELLS = 1_000_000


@cache
def _gauss_legendre_quadrature(path_length: int) -> list[tuple[float, float]]:
    points, weights = np.polynomial.legendre.leggauss(math.ceil(path_length / 2))
    return list(zip((points + 1) / 2, weights / 2))


def _encode_players(slots: np.ndarray) -> np.ndarray:
    """Pack the one or two slot indices along the last axis into a single int64 code."""
    return (slots.astype(np.int64) << 32 * np.arange(slots.shape[-1])).sum(axis=-1)


class _PathGroup:
    """Leaves with the same number of distinct slots on their paths. Conditions are indexed by path position and leaf."""

    def __init__(
        self, values: np.ndarray, slots: np.ndarray, conditions: np.ndarray, order: int
    ):
        # Add a trailing axis to broadcast over records.
        self.values, (self.low, self.high, self.share) = (
            values[:, None] / order,
            conditions[..., None],
        )
        self.slots = slots
        self.subsets = np.array(list(combinations(range(len(slots)), order)))
        self.players = _encode_players(slots[self.subsets].transpose(0, 2, 1)).ravel()

    def effects(self, inputs: np.ndarray) -> np.ndarray:
        """Return each leaf's contribution to each subset of its slots, with one row per entry of ``players``."""
        values = inputs[self.slots]
        delta = ((values > self.low) & (values <= self.high)) - self.share
        total = 0.0
        for t, weight in _gauss_legendre_quadrature(len(delta)):
            factors = self.share + t * delta
            total += (
                weight
                * self.values
                * factors.prod(axis=0)
                * (delta / factors)[self.subsets].prod(axis=1)
            )
        return total.reshape(len(self.players), -1)


class _LeafBatch:
    """A batch of one tree's leaves, prepared for Shapley values (``order`` 1) or pairwise interactions (``order`` 2)."""

    def __init__(
        self, trees: Trees, parents: np.ndarray, leaves: np.ndarray, order: int
    ):
        levels = [(np.arange(len(leaves)), leaves)]
        while len(active := np.flatnonzero(parents[levels[-1][1]] >= trees.count)):
            levels.append((levels[-1][0][active], parents[levels[-1][1][active]]))
        leaf, child = map(np.concatenate, zip(*levels))
        keys = leaf << 32 | trees.slot[parents[child]]
        child, (keys, starts) = child[np.argsort(keys)], np.unique(
            np.sort(keys), return_index=True
        )

        # Merge a path's splits on the same slot into one interval and one cover fraction.
        parent, slots = parents[child], keys & 0xFFFFFFFF
        threshold = trees.cut[parent].astype(float)
        is_left = child == trees.left[parent]
        low = np.maximum.reduceat(np.where(is_left, -np.inf, threshold), starts)
        high = np.minimum.reduceat(np.where(is_left, threshold, np.inf), starts)
        conditions = np.array(
            [
                low,
                high,
                np.multiply.reduceat(trees.cover[child] / trees.cover[parent], starts),
            ]
        )
        first_splits = np.unique(parent)[: _MAX_PATTERN_BITS + 1]
        self.splits = [
            (trees.slot.item(node), trees.cut.item(node)) for node in first_splits
        ]

        lengths, self.groups = np.bincount(keys >> 32), []
        for length in np.unique(lengths[lengths >= order]):
            indices = (
                np.cumsum(lengths)[lengths == length] + np.arange(-length, 0)[:, None]
            )
            values = trees.value[0, leaves[lengths == length]]
            self.groups.append(
                _PathGroup(values, slots[indices], conditions[:, indices], order)
            )

        # Several leaves can contribute to the same player. Sort by player so a single reduction sums their effects.
        player_codes = np.concatenate(
            [np.empty(0, np.int64), *(group.players for group in self.groups)]
        )
        self.by_player = np.argsort(player_codes, kind="stable")
        self.players, self.starts = np.unique(
            player_codes[self.by_player], return_index=True
        )

    def _direct(self, inputs: np.ndarray) -> np.ndarray:
        n_records = inputs.shape[1]
        chunks = np.array_split(
            inputs,
            min(n_records * len(self.by_player) // _CHUNK_CELLS + 1, n_records),
            axis=1,
        )
        chunk_effects = (
            np.vstack([group.effects(chunk) for group in self.groups])
            for chunk in chunks
        )
        return np.hstack(
            [
                np.add.reduceat(effects[self.by_player], self.starts)
                for effects in chunk_effects
            ]
        )

    def effects(self, inputs: np.ndarray) -> np.ndarray:
        """Return the contributions, with one row per entry of ``players``.

        When there are few splits, records are deduplicated by their split outcomes and each pattern is computed once.
        """
        if len(self.splits) > _MAX_PATTERN_BITS:
            return self._direct(inputs)
        pattern = np.zeros(
            inputs.shape[1], np.uint8 if len(self.splits) <= 8 else np.uint16
        )
        for slot, threshold in self.splits:
            pattern += pattern + (inputs[slot] > threshold).view(np.uint8)
        pattern = pattern.astype(np.intp)
        record_by_pattern = np.full(1 << len(self.splits), -1)
        record_by_pattern[pattern] = np.arange(len(pattern))
        observed = record_by_pattern >= 0
        return self._direct(inputs[:, record_by_pattern[observed]]).take(
            (np.cumsum(observed) - 1)[pattern], axis=1
        )


def _to_additive_trees(trees: Trees, output: int) -> Trees:
    """Select one ensemble output, rescaling averaged trees so that their values can be summed."""
    divisor = trees.count if trees.averaged else 1
    return replace(
        trees, value=trees.value[[output]].astype(float) / divisor, averaged=False
    )


def _find_parents_and_roots(trees: Trees) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and root index of each node. A root is its own parent."""
    parents, roots = np.tile(np.arange(len(trees.left)), (2, 1))
    level = np.arange(trees.count)
    while len(internal_nodes := level[trees.left[level] != level]):
        level = np.concatenate(
            [trees.left[internal_nodes], trees.left[internal_nodes] + 1]
        )
        parents[level], roots[level] = np.tile(internal_nodes, 2), np.tile(
            roots[internal_nodes], 2
        )
    return parents, roots


def _summarize_trees(output: int, order: int, trees: Trees) -> tuple[float, np.ndarray]:
    """Return the cover-weighted mean output (excluding the base) and the codes of slots or slot pairs on any path."""
    trees, (parents, roots) = _to_additive_trees(
        trees, output
    ), _find_parents_and_roots(trees)
    is_leaf = trees.cut == np.inf
    expected_value = float(
        trees.value[0, is_leaf] @ (trees.cover / trees.cover[roots])[is_leaf]
    )
    nodes = ancestors = np.flatnonzero(~is_leaf)
    if order == 1:
        return expected_value, np.unique(trees.slot[nodes]).astype(np.int64)
    player_codes = np.empty(0, np.int64)
    while len(active := np.flatnonzero(ancestors >= trees.count)):
        nodes = nodes[active]
        ancestors = parents[ancestors[active]]
        pairs = np.sort(np.column_stack([trees.slot[nodes], trees.slot[ancestors]]))
        player_codes = np.union1d(
            player_codes, _encode_players(pairs[pairs[:, 0] != pairs[:, 1]])
        )
    return expected_value, player_codes


def is_tree_model(model: Predictor) -> bool:
    """Return whether the model supports exact Tree SHAP, which depends only on its type."""
    return isinstance(model, Model) and isinstance(model.core, Trees | TreeTable)


@dataclass
class _Explainer:
    """Tree SHAP explainer for one ``output`` of the margin. ``players`` holds lists of slot names, in result order."""

    preparation: Preparation
    output: int
    order: int
    base_value: float
    players: list[list[str]]
    codes: np.ndarray

    @classmethod
    def of(cls, model: Model, output: int, order: int) -> "_Explainer":
        if not is_tree_model(model):
            raise ValueError(
                "Exact Shapley values need a tree model; use kernel_attributions for others."
            )
        summarize = partial(_summarize_trees, output, order)
        slots = model.preparation.slots
        means, codes = zip(
            *(
                [summarize(model.core)]
                if fits_a_task(model)
                else model.core.per_section(summarize)
            )
        )

        def decode_slot_names(code: int) -> list[str]:
            return [slots[code >> 32 * i & 0xFFFFFFFF].slot for i in range(order)]

        codes = np.array(
            sorted(np.unique(np.concatenate(codes)), key=decode_slot_names), np.int64
        )
        divisor = 1 if fits_a_task(model) else model.core.divisor
        base_value = float(model.core.base[output]) + math.fsum(means) / divisor
        return cls(
            model.preparation,
            output,
            order,
            base_value,
            list(map(decode_slot_names, codes)),
            codes,
        )

    def explain(self, trees: Trees, inputs: np.ndarray) -> np.ndarray:
        """Return the contributions of ``trees`` for a matrix of slot values, with shape (players, records)."""
        trees, (parents, roots) = _to_additive_trees(
            trees, self.output
        ), _find_parents_and_roots(trees)
        leaves = trees.count + np.flatnonzero(trees.cut[trees.count :] == np.inf)
        leaves = leaves[np.argsort(roots[leaves], kind="stable")]
        code_order = np.argsort(self.codes)
        total = np.zeros((len(self.codes), inputs.shape[1]))
        for tree_leaves in np.split(leaves, np.flatnonzero(np.diff(roots[leaves])) + 1):
            for start in range(0, len(tree_leaves), _LEAF_BATCH_SIZE):
                leaf_batch = _LeafBatch(
                    trees,
                    parents,
                    tree_leaves[start : start + _LEAF_BATCH_SIZE],
                    self.order,
                )
                indices = code_order[
                    np.searchsorted(self.codes, leaf_batch.players, sorter=code_order)
                ]
                for index, effect in zip(
                    indices, leaf_batch.effects(inputs) if len(indices) else ()
                ):
                    total[index] += effect
        return total


def tree_attributions(
    df: DataFrame,
    model: Model,
    key: str,
    output: int = 0,
    with_slot_values: bool = False,
) -> Attributions:
    """Attribute each record's margin to the slots the model splits on. Needs no shuffle if the model fits in a task.

    Input columns are preserved. ``with_slot_values`` adds a ``slot_values`` array aligned with ``shap``.
    """
    explainer = _Explainer.of(model, output, order=1)
    column_fns = {}
    if fits_a_task(model):
        column_fns["shap"] = partial(explainer.explain, model.core)
    else:
        zeros = np.zeros(len(explainer.players))
        df = model.core.with_sums(
            df, model.preparation, explainer.explain, zeros, "shap", everywhere=True
        )
    if with_slot_values:
        column_fns["slot_values"] = partial(np.take, indices=explainer.codes, axis=0)
    if column_fns:
        broadcast = share(df.sparkSession, (model.preparation, column_fns))

        @arrow_udf(", ".join(f"{name} array<double>" for name in column_fns))
        def explain(*inputs: pa.Array) -> pa.Array:
            preparation, field_fns = broadcast.value
            batch = dict(zip(preparation.inputs, inputs))
            arrays = [
                columns_to_list_array(preparation.in_pieces(fn, batch))
                for fn in field_fns.values()
            ]
            return pa.StructArray.from_arrays(arrays, list(field_fns))

        df = with_explanation(df, explain, model.inputs)
    output_col = expr(
        f"aggregate(shap, {literal(explainer.base_value)}, (sum, value) -> sum + value)"
    )
    players = [name for (name,) in explainer.players]
    return Attributions(
        df.withColumn("output", output_col), key, players, explainer.base_value
    )


def compute_interaction_strengths(
    df: DataFrame, model: Model, output: int = 0
) -> DataFrame:
    """Return the mean absolute Shapley interaction value for each ``slot`` and ``partner`` that share a tree path."""
    explainer = _Explainer.of(model, output, order=2)
    df = spread(df).select(*model.inputs)
    if fits_a_task(model):
        broadcast = share(df.sparkSession, partial(explainer.explain, model.core))

        def sum_abs_effects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                abs_sums = np.abs(
                    explainer.preparation.in_pieces(broadcast.value, batch)
                ).sum(axis=1)
                row_counts = np.full(len(abs_sums), len(batch))
                yield pa.record_batch(
                    {
                        "pair": np.arange(len(abs_sums)),
                        "size": abs_sums,
                        "rows": row_counts,
                    }
                )

        sums_df = df.mapInArrow(sum_abs_effects, "pair long, size double, rows long")
    else:
        zeros = np.zeros(len(explainer.players))
        shap_df = model.core.with_sums(
            df, model.preparation, explainer.explain, zeros, "effects", everywhere=True
        )
        sums_df = shap_df.selectExpr(
            "posexplode(transform(effects, effect -> abs(effect))) as (pair, size)",
            "1 as rows",
        )
    means_df = sums_df.groupBy("pair").agg(
        expr("sum(size) / sum(rows) as interaction_strength")
    )
    pairs = (
        {"pair": pair_id, "slot": slot, "partner": partner}
        for pair_id, names in enumerate(explainer.players)
        for slot, partner in (names, reversed(names))
    )
    pairs_df = create_small_df(
        df.sparkSession, pairs, "pair long, slot string, partner string"
    )
    return pairs_df.join(means_df, "pair").drop("pair")


def find_strongest_interactions(
    df: DataFrame, model: Model, output: int = 0
) -> DataFrame:
    """Return the strongest interaction ``partner`` for each slot the model splits on, or null if it has none."""
    pairs_df = compute_interaction_strengths(df, model, output)
    top_df = top_n_per_group(
        pairs_df, [desc("interaction_strength"), "partner"], 1, "_rank", ["slot"]
    ).drop("_rank")
    used_slots = _Explainer.of(model, output, order=1).players
    slots_df = create_small_df(
        df.sparkSession, ({"slot": name} for (name,) in used_slots), "slot string"
    )
    return slots_df.join(top_df, "slot", "left").fillna(0.0, ["interaction_strength"])
