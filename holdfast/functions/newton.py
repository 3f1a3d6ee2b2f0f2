"""Damped Newton solver for multiple convex problems that share each pass over the data."""

import warnings
from collections.abc import Callable, Hashable, Mapping

import numpy as np

Points = Mapping[Hashable, np.ndarray]
LinearMap = Callable[[np.ndarray], np.ndarray]
Derivatives = Mapping[Hashable, tuple[float, np.ndarray, np.ndarray | LinearMap]]

_TOLERANCE = 1e-11
_DAMPING = 1e-12
_RESIDUAL_RTOL = 1e-8


def solve_damped_newton(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step. Slight damping handles flat directions, such as shifting all softmax intercepts."""
    return np.linalg.solve(
        hessian + np.diag(_DAMPING * (1 + hessian.diagonal())), gradient
    )


def solve_conjugate_gradient(
    hessian_matvec: LinearMap, preconditioner: LinearMap, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradient, using only Hessian-vector products."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = preconditioner(gradient)
    sq_norm = residual @ direction
    tolerance = max(_RESIDUAL_RTOL * sq_norm, _DAMPING**2)
    while sq_norm > tolerance:
        product = hessian_matvec(direction)
        alpha = sq_norm / (direction @ (product + _DAMPING * direction))
        step = step + alpha * direction
        residual = residual - alpha * (product + _DAMPING * direction)
        preconditioned = preconditioner(residual)
        sq_norm, prev_sq_norm = residual @ preconditioned, sq_norm
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return step


def minimize(
    evaluate: Callable[[Points], Derivatives],
    initial_points: Points,
    max_iterations: int,
) -> dict:
    """Minimise each problem, starting from its entry in ``initial_points``.

    Each ``evaluate`` call runs one Spark job and returns the loss, gradient and Hessian of every unconverged problem.
    The Hessian may be replaced by a function that solves for the Newton step. A step that increases the loss is halved.
    """
    candidates = dict(initial_points)
    best_points = dict(initial_points)
    best_losses = dict.fromkeys(initial_points, np.inf)
    for _ in range(max_iterations):
        if not candidates:
            break
        for key, (loss, gradient, hessian) in evaluate(candidates).items():
            tolerance = _TOLERANCE * (1 + abs(loss))
            if not loss <= best_losses[key] + tolerance:
                candidates[key] = (candidates[key] + best_points[key]) / 2
                continue
            step = (
                hessian(gradient)
                if callable(hessian)
                else solve_damped_newton(hessian, gradient)
            )
            best_points[key], best_losses[key] = candidates[key], loss
            candidates[key] = candidates[key] - step
            if gradient @ step <= tolerance:
                best_points[key] = candidates.pop(key)
    if candidates:
        warnings.warn(
            f"No convergence within {max_iterations} iterations for {list(candidates)}.",
            stacklevel=2,
        )
    return best_points
