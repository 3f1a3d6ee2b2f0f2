"""Train ReLU networks with local Adam steps and federated averaging (McMahan et al., 2017).

In each epoch, every shard runs mini-batch updates on its own rows from the same initial state. Parameters and
Adam moments are then averaged, weighted by row count, so no training rows need to be transferred.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np

from holdfast.models.blocks import (
    Block,
    Passes,
    SparseInputs,
    Statistics,
    num_aggregation_tasks,
)
from holdfast.models.model import DenseLayers, apply_link, link_loss
from holdfast.models.training_sets import FitSpec, TrainingSets
from holdfast.operators.partials import FAN_IN

# The L2 strength is defined relative to this number of rows.
L2_REFERENCE_ROWS = 200
VALIDATION_STRIDE = 10
EARLY_STOPPING_PATIENCE = 10
MIN_IMPROVEMENT = 1e-4
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8
# The L2 penalty decays the weights of unused units indefinitely, and CPUs are many times slower on the resulting
# subnormal floats. To avoid this, negligible parameters and moments are periodically flushed to zero.
_NEGLIGIBLE = np.array([[1e-10], [1e-16], [1e-30]], np.float32)
_STEPS_PER_FLUSH = 32


@dataclass
class _Learner:
    """The training state of one network. ``state`` stacks the flattened parameters and Adam's two moments."""

    fit: FitSpec
    link: str
    sizes: tuple[int, ...]
    state: np.ndarray
    target_center: float
    target_spread: float
    steps: float = 0.0

    @classmethod
    def initial(
        cls, sets: TrainingSets, fit: FitSpec, center: float, spread: float
    ) -> "_Learner":
        """Create a learner with Glorot-uniform initialisation."""
        sizes = (
            len(sets.preparations[fit.subset].slots),
            *fit.settings.layers,
            sets.task.outputs,
        )
        rng = np.random.default_rng(sets.seed)
        parameters = np.concatenate(
            [
                rng.uniform(-1, 1, (m + 1) * n) * np.sqrt(6 / (m + n))
                for m, n in pairwise(sizes)
            ]
        )
        state = np.stack([parameters, 0 * parameters, 0 * parameters]).astype(
            np.float32
        )
        return cls(fit, sets.task.link, sizes, state, center, spread)

    def layers(self, flat: np.ndarray) -> DenseLayers:
        """Return per-layer weight and bias views of a flat vector."""
        lengths = [length for m, n in pairwise(self.sizes) for length in (m * n, n)]
        parts = np.split(flat, np.cumsum(lengths)[:-1])
        return DenseLayers(
            [part.reshape(n, -1) for part, n in zip(parts[::2], self.sizes[1:])],
            parts[1::2],
        )

    def scaled(self, targets: np.ndarray) -> np.ndarray:
        """Standardise targets to the scale that the network is trained on."""
        return ((targets - self.target_center) / self.target_spread).astype(np.float32)

    def result(self) -> DenseLayers:
        """Return the current network, rescaled to predict in the target's original units."""
        layers = self.layers(self.state[0].astype(float))
        layers.weights[-1] *= self.target_spread
        layers.biases[-1] = layers.biases[-1] * self.target_spread + self.target_center
        return layers


def backpropagate(
    network: DenseLayers,
    link: str,
    l2: float,
    batch: tuple[np.ndarray, np.ndarray, np.ndarray],
    gradient: DenseLayers,
) -> float:
    """Write the gradient of a batch's penalised mean loss into ``gradient``, and return its summed loss."""
    inputs, targets, weights = batch
    *activations, margins = network.activations(inputs)
    error = (apply_link(link, margins) - targets) * (weights / len(weights))
    for layer in reversed(range(len(activations))):
        np.matmul(error, activations[layer].T, out=gradient.weights[layer])
        gradient.weights[layer] += l2 / L2_REFERENCE_ROWS * network.weights[layer]
        error.sum(axis=1, out=gradient.biases[layer])
        if layer:
            error = (network.weights[layer].T @ error) * (activations[layer] > 0)
    return float(weights @ link_loss(link, margins, targets))


def _validation_mask(block: Block, early_stopping: bool) -> np.ndarray:
    """With early stopping, select every tenth row in target order to get a stratified validation set."""
    mask = np.zeros(len(block.copies), bool)
    mask[np.lexsort(block.targets)[VALIDATION_STRIDE // 2 :: VALIDATION_STRIDE]] = (
        early_stopping
    )
    return mask


def _train_shard(
    learner: _Learner, blocks: Sequence[Block], pass_no: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Train on a shard for one epoch. The validation loss uses the parameters from the start of the epoch."""
    settings = learner.fit.settings
    state = learner.state.copy()
    steps = learner.steps
    flat_gradient = np.empty_like(learner.state[0])
    parameters, momentum, variance = state
    initial_network, network, gradient = map(
        learner.layers, (learner.state[0], parameters, flat_gradient)
    )
    num_rows = sum(int(block.copies.sum()) for block in blocks)

    def split_batches(indices: np.ndarray) -> list[np.ndarray]:
        return [
            indices[start : start + settings.batch_rows]
            for start in range(0, len(indices), settings.batch_rows)
        ]

    for block in blocks:
        targets, weights = learner.scaled(block.targets), block.weights.astype(
            np.float32
        )
        is_validation, total_weights = (
            _validation_mask(block, settings.early_stopping),
            block.weights * block.copies,
        )
        loss = sum(
            total_weights[batch]
            @ link_loss(
                learner.link,
                initial_network.margin(block.inputs.dense(batch)),
                targets[:, batch],
            )
            for batch in split_batches(np.flatnonzero(is_validation))
        )
        yield "held back", np.array([loss, total_weights[is_validation].sum()], float)

        train_indices = np.repeat(
            np.arange(len(is_validation)), block.copies * ~is_validation
        )
        loss = 0.0
        np.random.default_rng([block.seed, pass_no]).shuffle(train_indices)
        for batch_no, batch in enumerate(split_batches(train_indices)):
            if batch_no % _STEPS_PER_FLUSH == 0:
                state[np.abs(state) < _NEGLIGIBLE] = 0
            examples = block.inputs.dense(batch), targets[:, batch], weights[batch]
            loss += backpropagate(
                network, learner.link, settings.l2, examples, gradient
            )
            steps += 1
            momentum += (1 - _BETA_1) * (flat_gradient - momentum)
            variance += (1 - _BETA_2) * (flat_gradient * flat_gradient - variance)
            step_size = (
                settings.learning_rate
                * (1 - _BETA_2**steps) ** 0.5
                / (1 - _BETA_1**steps)
            )
            parameters -= step_size * momentum / (np.sqrt(variance) + _EPSILON)
        yield "trained", np.array([loss, total_weights[~is_validation].sum()], float)
    yield "state", state * np.float32(num_rows)
    yield "progress", np.array([steps * num_rows, num_rows])


def _train_epoch(
    learners: Mapping[int, _Learner], pass_no: int, shards: int, blocks: Iterator[Block]
) -> Statistics:
    """Train on a task's shards sequentially, starting each from the same state."""
    for (subset, _), shard_blocks in groupby(
        blocks, key=lambda block: (block.subset, block.seed % shards)
    ):
        shard = list(shard_blocks)
        for fit_id, learner in learners.items():
            if subset == learner.fit.subset:
                yield from (
                    ((fit_id, name), values)
                    for name, values in _train_shard(learner, shard, pass_no)
                )


def _target_moments(
    centers: Mapping[int, float], blocks: Iterator[Block]
) -> Statistics:
    for block in blocks:
        deviations = block.targets[0] - centers.get(block.subset, 0.0)
        yield block.subset, np.array(
            [len(deviations), deviations.sum(), deviations @ deviations]
        )


def _compute_target_scales(passes: Passes) -> dict[int, tuple[float, float]]:
    """Return each subset's target mean and standard deviation. Standardising lets one learning rate suit any scale."""
    means = {
        subset: sums[1] / sums[0]
        for subset, sums in passes.total(partial(_target_moments, {})).items()
    }
    central_moments = passes.total(partial(_target_moments, means))
    return {
        subset: (means[subset], np.sqrt(sums[2] / sums[0]) or 1.0)
        for subset, sums in central_moments.items()
    }


def fit_network(
    sets: TrainingSets, fits: Sequence[FitSpec], balance: str | None
) -> list[DenseLayers]:
    """Train one network per fit spec and return the best checkpoint of each.

    Checkpoint selection and early stopping use the validation loss if there is one, and otherwise the training loss.
    """
    encoders = {
        i: partial(SparseInputs, preparation, np.float32)
        for i, preparation in enumerate(sets.preparations)
    }
    block_table = sets.block_table(encoders, balance)
    if sets.shards * len(encoders) > FAN_IN:
        # Every task receives and returns full networks, and aggregating them across many tasks requires a shuffle.
        block_table = block_table.coalesce(num_aggregation_tasks(int(sets.sizes.sum())))
    with Passes(block_table) as passes:
        scales = {} if sets.task.classes else _compute_target_scales(passes)
        learners = {
            i: _Learner.initial(sets, fit, *scales.get(fit.subset, (0.0, 1.0)))
            for i, fit in enumerate(fits)
        }
        best = {
            fit_id: (np.inf, learner.result()) for fit_id, learner in learners.items()
        }
        improved_at, pass_no = dict.fromkeys(learners, 0), 0
        while learners:
            pass_no += 1
            sums = passes.total(partial(_train_epoch, learners, pass_no, sets.shards))
            for fit_id, learner in list(learners.items()):
                previous_network = learner.result()
                weighted_steps, num_rows = sums[fit_id, "progress"]
                learner.state, learner.steps = sums[fit_id, "state"] / np.float32(
                    num_rows
                ), float(weighted_steps / num_rows)

                has_validation = sums[fit_id, "held back"][1] > 0
                loss = np.divide(
                    *sums[fit_id, "held back" if has_validation else "trained"]
                )
                if loss < best[fit_id][0] - MIN_IMPROVEMENT:
                    improved_at[fit_id] = pass_no
                if loss < best[fit_id][0]:
                    best[fit_id] = loss, (
                        previous_network if has_validation else learner.result()
                    )
                if (
                    pass_no - improved_at[fit_id] > EARLY_STOPPING_PATIENCE
                    or pass_no >= learner.fit.settings.max_passes
                ):
                    del learners[fit_id]
    return [network for _, network in best.values()]
