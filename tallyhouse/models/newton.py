"""Newton's method for low-dimensional objectives where each evaluation is a pass over the data."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

# The finite-difference spacing, and the maximum step along any eigenvector of the Hessian.
_FINITE_DIFFERENCE_STEP = 2e-3
_MAX_STEP_SIZE = 2.0

_TOLERANCE = 1e-5
_MAX_ITERATIONS = 200


def maximize(
    objective: Callable[[np.ndarray], np.ndarray], initial_point: np.ndarray
) -> np.ndarray:
    """Maximize ``objective`` by Newton's method until the predicted gain is within tolerance.

    ``objective`` takes a matrix of points and returns their values, so a single pass yields the
    value, gradient and Hessian at a point. A step that does not improve the objective is retried
    with the step limit reduced to a quarter of its largest component.
    """
    point = initial_point
    trust_radius = _MAX_STEP_SIZE
    value, gradient, hessian = _compute_derivatives(objective, point)
    for _ in range(_MAX_ITERATIONS):
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step_sizes = np.clip(
            eigvecs.T @ gradient / np.maximum(np.abs(eigvals), 1e-12),
            -trust_radius,
            trust_radius,
        )
        step = eigvecs @ step_sizes
        if gradient @ step <= _TOLERANCE + 1e-11 * abs(value):
            return point
        trial = _compute_derivatives(objective, point + step)
        if trial[0] > value:
            point = point + step
            trust_radius = min(2 * trust_radius, _MAX_STEP_SIZE)
            value, gradient, hessian = trial
        else:
            trust_radius = np.abs(step_sizes).max() / 4
    raise ArithmeticError(f"No maximum was found in {_MAX_ITERATIONS} passes")


def _compute_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian at ``point`` using central differences."""
    num_dims = len(point)
    axes = np.eye(num_dims) * _FINITE_DIFFERENCE_STEP
    pairs = list(itertools.combinations(range(num_dims), 2))
    offsets = np.array([*axes, *(axes[i] + axes[j] for i, j in pairs)])
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = values[1:].reshape(2, -1)

    curvatures = (forward + backward - 2 * values[0]) / _FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(curvatures[:num_dims])
    for (i, j), curvature in zip(pairs, curvatures[num_dims:]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return (
        values[0],
        (forward - backward)[:num_dims] / (2 * _FINITE_DIFFERENCE_STEP),
        hessian,
    )
