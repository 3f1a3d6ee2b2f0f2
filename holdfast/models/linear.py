"""Logistic, multinomial and ridge regression by Newton's method.

Each pass aggregates the loss, gradient and Hessian over the blocks for all folds at once. Convergence to machine
precision takes about eight passes, or two for ridge. Indicator features stay sparse, and the Hessian is materialised
only for the first ``DENSE_SLOTS`` inputs. Wider models solve for the same Newton step by conjugate gradients, which
takes extra passes and is preconditioned with that dense block and the diagonal of the remaining inputs.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np

from holdfast.functions.newton import (
    solve_conjugate_gradient,
    solve_damped_newton,
    minimize,
)
from holdfast.models.blocks import Block, Passes, SparseInputs, Statistics
from holdfast.models.model import DenseLayers, apply_link, link_loss
from holdfast.models.training_sets import FitSpec, TrainingSets

DENSE_SLOTS = 256


def _compute_margins(point: np.ndarray, block: Block) -> np.ndarray:
    """Compute the block's margins. For each output, ``point`` holds the intercept and then one coefficient per slot."""
    coefficients = point.reshape(-1, 1 + block.inputs.width)
    return coefficients[:, :1] + block.inputs.weighted(coefficients[:, 1:])


def _sum_per_parameter(row_values: np.ndarray, block: Block) -> np.ndarray:
    return np.column_stack([row_values.sum(axis=1), block.inputs.totals(row_values)])


def _compute_curvature(link: str, predictions: np.ndarray, block: Block) -> np.ndarray:
    """Return the weighted second derivatives of the loss with respect to the margins, shaped (output, output, row)."""
    identity = np.eye(len(predictions))[:, :, None]
    return (
        identity
        if link == "identity"
        else predictions[:, None] * (identity - predictions)
    ) * (block.weights * block.copies)


def _compute_derivatives(
    link: str,
    fits: Sequence[FitSpec],
    dense_slots: int,
    points: Mapping[int, np.ndarray],
    blocks: Iterator[Block],
) -> Statistics:
    """Yield each block's unpenalised loss, gradient and Hessian terms for every fit that trains on it."""
    for block in blocks:
        fit_ids = [fit_id for fit_id in points if fits[fit_id].subset == block.subset]
        if not fit_ids:
            continue
        weights = block.weights * block.copies
        design = np.vstack(
            [np.ones(len(weights)), block.inputs.dense(slots=dense_slots)]
        )
        for fit_id in fit_ids:
            margins = _compute_margins(points[fit_id], block)
            predictions = apply_link(link, margins)
            curvature = _compute_curvature(link, predictions, block)
            yield (fit_id, "loss"), weights @ link_loss(link, margins, block.targets)
            yield (fit_id, "gradient"), _sum_per_parameter(
                (predictions - block.targets) * weights, block
            ).ravel()
            yield (fit_id, "head"), np.block(
                [[(design * factor) @ design.T for factor in row] for row in curvature]
            )
            yield (fit_id, "tail"), _sum_per_parameter(curvature.diagonal().T, block)[
                :, len(design) :
            ]


def _hessian_vector_product(
    link: str,
    fit: FitSpec,
    point: np.ndarray,
    vector: np.ndarray,
    blocks: Iterator[Block],
) -> Statistics:
    for block in blocks:
        if block.subset == fit.subset:
            curvature = _compute_curvature(
                link, apply_link(link, _compute_margins(point, block)), block
            )
            yield "product", _sum_per_parameter(
                (curvature * _compute_margins(vector, block)).sum(axis=1), block
            ).ravel()


def _solve_newton_step(
    head: np.ndarray,
    tail: np.ndarray,
    penalty: np.ndarray,
    hessian_times: Callable,
    gradient: np.ndarray,
) -> np.ndarray:
    num_dense = len(head) // len(penalty)
    head, tail = (
        head + np.diag(penalty[:, :num_dense].ravel()),
        tail + penalty[:, num_dense:],
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        by_output = vector.reshape(penalty.shape)
        dense_solution = solve_damped_newton(
            head, by_output[:, :num_dense].ravel()
        ).reshape(-1, num_dense)
        return np.hstack([dense_solution, by_output[:, num_dense:] / tail]).ravel()

    if not tail.size:
        return precondition(gradient)
    return solve_conjugate_gradient(
        lambda vector: hessian_times(vector) + penalty.ravel() * vector,
        precondition,
        gradient,
    )


def fit_linear(
    sets: TrainingSets, fits: Sequence[FitSpec], balance: str | None
) -> list[DenseLayers]:
    """Train one single-layer model per fit spec. Intercepts are not penalised."""
    link = sets.task.link
    num_outputs = sets.task.outputs
    penalties = [
        np.tile(
            [0.0] + [1 / fit.settings.c] * len(sets.preparations[fit.subset].slots),
            (num_outputs, 1),
        )
        for fit in fits
    ]
    encoders = {
        i: partial(SparseInputs, preparation, np.float64)
        for i, preparation in enumerate(sets.preparations)
    }
    with Passes(sets.block_table(encoders, balance)) as passes:

        def hessian_times(
            fit_id: int, point: np.ndarray, vector: np.ndarray
        ) -> np.ndarray:
            return passes.total(
                partial(_hessian_vector_product, link, fits[fit_id], point, vector)
            )["product"]

        def evaluate(points: Mapping[int, np.ndarray]) -> dict:
            sums = passes.total(
                partial(_compute_derivatives, link, fits, DENSE_SLOTS, points)
            )
            results = {}
            for fit_id, point in points.items():
                l2_gradient = penalties[fit_id].ravel() * point
                matvec = partial(hessian_times, fit_id, point)
                solve = partial(
                    _solve_newton_step,
                    sums[fit_id, "head"],
                    sums[fit_id, "tail"],
                    penalties[fit_id],
                    matvec,
                )
                results[fit_id] = (
                    sums[fit_id, "loss"] + l2_gradient @ point / 2,
                    sums[fit_id, "gradient"] + l2_gradient,
                    solve,
                )
            return results

        initial_points = {
            fit_id: np.zeros(penalty.size) for fit_id, penalty in enumerate(penalties)
        }
        optima = minimize(
            evaluate, initial_points, max(fit.settings.max_iterations for fit in fits)
        )
    coefficients = [
        optima[fit_id].reshape(num_outputs, -1) for fit_id in initial_points
    ]
    return [
        DenseLayers([matrix[:, 1:].copy()], [matrix[:, 0].copy()])
        for matrix in coefficients
    ]
