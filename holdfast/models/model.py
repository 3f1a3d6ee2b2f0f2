"""Fitted models, stored as plain arrays, that are broadcast to tasks and score one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import TYPE_CHECKING, Protocol

import numpy as np
import pyarrow as pa

from holdfast.models.preparation import Preparation, Records

if TYPE_CHECKING:
    from holdfast.models.tree_table import TreeTable

# Number of (tree, record) pairs traversed per batch; small enough to stay in the CPU cache.
TRAVERSAL_BATCH_CELLS = 32_768
_SHALLOW_DEPTH = 6
_COMPACTION_INTERVAL = 4


class Predictor(Protocol):
    """The model interface required by scoring and the model-agnostic explanations."""

    inputs: tuple[str, ...]
    # The underlying models, and the function that combines their margins into predictions.
    members: Sequence["Model"]
    combine: Callable[..., np.ndarray]

    def predict(self, records: Records) -> np.ndarray:
        """Return predictions with one row per output and one column per record."""


def columns_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    width, num_records = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_records + 1, dtype=np.int32) * width, matrix.T.ravel()
    )


def as_columns(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix; the inverse of ``columns_to_list_array``."""
    return lists.flatten().to_numpy().reshape(len(lists), -1).T


def fits_a_task(model: Predictor) -> bool:
    """Return whether the model is in memory and can be broadcast. If not, only ``scoring.Scorer`` can apply it."""
    return all(isinstance(member.core, Trees | DenseLayers) for member in model.members)


def apply_link(link: str, margins: np.ndarray) -> np.ndarray:
    """Convert margins, one row per output, to predictions. A forest's class ``shares`` only need normalising."""
    if link == "logistic":
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-margins))
    if link in ("softmax", "shares"):
        scores = np.exp(margins - margins.max(axis=0)) if link == "softmax" else margins
        return scores / scores.sum(axis=0)
    return margins


def link_loss(link: str, margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each record's log loss, or half its squared error. The gradient is prediction minus target."""
    if link == "identity":
        return ((margins - targets) ** 2).sum(axis=0) / 2
    normalizer = (
        np.logaddexp(0, margins[0])
        if link == "logistic"
        else np.logaddexp.reduce(margins, axis=0)
    )
    return normalizer - (margins * targets).sum(axis=0)


@dataclass
class Trees:
    """A tree ensemble stored as flat node arrays. The first ``count`` nodes are the roots.

    A record goes to node ``left`` if its value in ``slot`` is at most the threshold ``cut``, and otherwise to
    ``left + 1``. A leaf's ``left`` points to itself and its threshold is infinite. ``value`` has one row per output.
    The margin is ``base`` plus the sum of the leaf values, or their mean if ``averaged``.
    """

    count: int
    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    base: np.ndarray
    averaged: bool

    def walk(
        self, inputs: np.ndarray, nodes: np.ndarray, record_indices: np.ndarray
    ) -> np.ndarray:
        """Traverse from ``nodes`` and return the leaves reached. ``record_indices`` selects columns of ``inputs``."""
        num_records = inputs.shape[1]
        flat_inputs = inputs.ravel()
        leaf_ids = nodes.copy()
        active = np.arange(len(nodes))
        while len(active):
            for _ in range(_COMPACTION_INTERVAL):
                thresholds = self.cut.take(nodes)
                if thresholds.min() == np.inf:
                    break
                values = flat_inputs.take(
                    self.slot.take(nodes) * np.intp(num_records) + record_indices
                )
                nodes = np.add(
                    self.left.take(nodes), values > thresholds, dtype=np.intp
                )
            leaf_ids[active] = nodes
            non_leaf = np.flatnonzero(self.left.take(nodes) != nodes)
            nodes = nodes[non_leaf]
            record_indices = record_indices[non_leaf]
            active = active[non_leaf]
        return leaf_ids

    def leaves(self, inputs: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Return the leaf that each record reaches in each of ``trees``."""
        num_records = inputs.shape[1]
        leaf_ids = self.walk(
            inputs,
            np.repeat(trees, num_records),
            np.tile(np.arange(num_records), len(trees)),
        )
        return leaf_ids.reshape(len(trees), num_records)

    def is_shallow(self) -> bool:
        """Return whether the trees are shallow enough that evaluating every split is faster than traversal."""
        nodes = np.arange(self.count)
        for _ in range(_SHALLOW_DEPTH + 1):
            children = self.left[nodes][self.left[nodes] != nodes]
            nodes = np.concatenate([children, children + 1])
        return not len(nodes)

    def _select(self, inputs: np.ndarray, node: int, leaves: list[int]) -> np.ndarray:
        """Append the leaves under ``node`` to ``leaves``, left to right, and return each record's index in it."""
        left = self.left.item(node)
        if left == node:
            leaves.append(node)
            return np.full(inputs.shape[1], len(leaves) - 1, np.uint8)
        left_indices = self._select(inputs, left, leaves)
        right_indices = self._select(inputs, left + 1, leaves)
        right_indices *= (
            inputs[self.slot.item(node)] > np.float64(self.cut.item(node))
        ).view(np.uint8)
        return np.maximum(left_indices, right_indices, out=left_indices)

    def _leaf_values(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf values for the records, in tree order."""
        if self.is_shallow():
            for root in range(self.count):
                leaf_indices = self._select(inputs, root, leaves := [])
                yield self.value[:, leaves].take(leaf_indices, axis=1)
        else:
            trees_per_batch = max(TRAVERSAL_BATCH_CELLS // max(inputs.shape[1], 1), 1)
            for start in range(0, self.count, trees_per_batch):
                for leaves in self.leaves(
                    inputs, np.arange(start, min(start + trees_per_batch, self.count))
                ):
                    yield self.value.take(leaves, axis=1)

    def margin(self, inputs: np.ndarray) -> np.ndarray:
        """Compute margins from encoded inputs, with one row per output."""
        total = np.zeros((len(self.value), inputs.shape[1]))
        for values in self._leaf_values(inputs):
            total += values
        return self.base[:, None] + (total / self.count if self.averaged else total)


@dataclass
class DenseLayers:
    """Dense layers with ReLU between them. A linear model is a single layer."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]

    def activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass in the dtype of the inputs and return the inputs followed by every layer's outputs."""
        results = [inputs]
        for layer_no, (weights, biases) in enumerate(
            zip(self.weights, self.biases), start=1
        ):
            outputs = weights.astype(inputs.dtype, copy=False) @ results[-1]
            outputs += biases.astype(inputs.dtype, copy=False)[:, None]
            results.append(
                outputs
                if layer_no == len(self.weights)
                else np.maximum(outputs, 0, out=outputs)
            )
        return results

    def margin(self, inputs: np.ndarray) -> np.ndarray:
        """Compute margins from encoded inputs, with one row per output."""
        return self.activations(inputs)[-1]


@dataclass
class Model:
    """Fitted feature preprocessing and the trees or layers trained on its output."""

    preparation: Preparation
    core: "Trees | Layers | TreeTable"
    link: str
    precision: type = np.float64

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw columns that the model reads."""
        return self.preparation.inputs

    @property
    def members(self) -> list["Model"]:
        """A list containing only this model."""
        return [self]

    @property
    def combine(self) -> Callable[[np.ndarray], np.ndarray]:
        """The function that converts margins to predictions."""
        return partial(apply_link, self.link)

    def margin(self, records: Records) -> np.ndarray:
        """Return the raw output before the link: log-odds, except for forests, which already output a probability."""
        return self.preparation.in_pieces(self.core.margin, records, self.precision)

    def predict(self, records: Records) -> np.ndarray:
        """Return probabilities or regression estimates, with one row per output and one column per record."""
        return apply_link(self.link, self.margin(records))


@dataclass
class Bundle:
    """A deployable churn model with its names, decision threshold, test metrics and tuned hyperparameters."""

    model_name: str
    label: str
    model: Predictor
    threshold: float
    family: str | None = None
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    best_params: Mapping[str, str] = field(default_factory=dict)
