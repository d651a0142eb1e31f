"""Support-vector regression and classification with a Gaussian kernel.

An exact kernel machine needs all pairs of rows. This module approximates the kernel with a fixed
number of landmark rows (the Nystroem method; Williams and Seeger, 2001), while the loss still covers
every row. Training starts from the least-squares fit and then takes L-BFGS steps, preconditioned
with that fit's Hessian. Each row's kernel values are computed once and cached.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from ganttry.common.workspace import cached
from ganttry.models.sparse import SparseRows
from ganttry.models.training import (
    ArrayModel,
    Blocks,
    TrainingSet,
    outputs_to_predictions,
    exclude_absent_classes,
    warn_if_not_converged,
)

LANDMARKS = 512
MAX_PASSES = 1000
TOLERANCE = 5e-4

# Number of kernel values per block, chosen to fit in the CPU cache.
KERNEL_BLOCK_VALUES = 1 << 18

# The hinge loss is smoothed over this width so that it is differentiable everywhere.
SMOOTHING = 0.1

# Line search step lengths, all evaluated in a single pass.
STEP_LENGTHS = (2.0, 1.0, 0.3, 0.03)

# Maps outputs and targets to each output's margin violation and its derivative.
Violation = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class KernelModel(ArrayModel):
    """A weighted sum of Gaussian kernels centred on `landmarks`, with one output or one per class.

    `landmark_slots` and `landmarks` are the indices and values of a `SparseRows`. `passes` is the
    number of training passes over the data, and `converged` is whether the tolerance was met.
    """

    landmark_slots: np.ndarray
    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    bias: np.ndarray
    is_classifier: bool
    passes: int
    converged: bool

    def evaluate(self, features: SparseRows | np.ndarray) -> np.ndarray:
        landmarks = SparseRows(self.landmark_slots, self.landmarks)
        outputs = gaussian_kernel(features, landmarks, self.gamma) @ self.weights
        return outputs_to_predictions(outputs + self.bias, self.is_classifier)


def gaussian_kernel(
    left: SparseRows | np.ndarray, right: SparseRows | np.ndarray, gamma: float
) -> np.ndarray:
    """Compute exp(-gamma * squared distance) for all pairs of rows."""
    left = SparseRows.of(left)
    right = SparseRows.of(right)
    exponent = left.inner_products(right)
    exponent *= 2 * gamma
    exponent -= gamma * left.squared_lengths()[:, None]
    exponent -= gamma * right.squared_lengths()
    return np.exp(exponent, out=exponent)


def fit_svr(
    data: TrainingSet, cost: float = 50.0, epsilon: float = 0.1, **solver
) -> KernelModel:
    """Fit a support-vector regressor with an `epsilon`-insensitive loss weighted by `cost`."""

    def epsilon_violation(
        outputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.abs(outputs - targets) - epsilon, np.sign(outputs - targets)

    return _fit(data, epsilon_violation, cost, **solver)


def fit_svc(data: TrainingSet, cost: float = 1.0, **solver) -> KernelModel:
    """Fit a one-vs-rest classifier with hinge loss, training all classes in the same passes."""

    def margin_violation(
        outputs: np.ndarray, signs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return 1 - outputs * signs, -signs

    return _fit(data, margin_violation, cost, **solver)


@dataclass(frozen=True)
class _KernelBasis:
    """A feature map with one kernel value per landmark, plus a constant for the bias."""

    landmarks: SparseRows
    gamma: float
    is_classifier: bool

    @classmethod
    def draw(cls, data: TrainingSet, count: int) -> _KernelBasis:
        """Sample `count` landmarks and set gamma to 1 / (feature count * variance of all values)."""
        variance = (
            data.summary.feature_variance.mean() + data.summary.feature_mean.var()
        )
        return cls(
            data.sample(count), 1 / (data.width * variance or 1), data.classes > 0
        )

    def expand(self, blocks: Blocks) -> Blocks:
        """Map each block's features to basis values, and its class indicators to -1 or +1."""
        chunk_size = math.ceil(KERNEL_BLOCK_VALUES / len(self.landmarks))
        for x, y in blocks:
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(x), chunk_size)
            ):
                kernels = gaussian_kernel(x[chunk], self.landmarks, self.gamma)
                values = np.column_stack([kernels, np.ones(len(kernels))])
                yield SparseRows.of(values), (
                    2 * y[chunk] - 1 if self.is_classifier else y[chunk]
                )

    def whitening(self) -> np.ndarray:
        """Return the map from whitened weights (L2 norm equals kernel norm) to basis weights."""
        kernel = gaussian_kernel(self.landmarks, self.landmarks, self.gamma)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel)
        is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
        whitening = np.pad(
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
            (0, 1),
        )
        whitening[-1, -1] = 1
        return whitening


class _Objective:
    """Half the squared L2 norm of the whitened weights, excluding bias, plus `cost` * total loss."""

    def __init__(
        self, data: TrainingSet, basis: _KernelBasis, violation: Violation, cost: float
    ):
        self.data = data.mapped(basis.expand)
        self.violation = violation
        self.cost = cost
        self.whitening = basis.whitening()
        self.penalty = np.diag([1.0] * (self.whitening.shape[1] - 1) + [0.0])
        self.shape = (len(self.whitening), len(data.summary.target_mean))

    def least_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimiser and inverse Hessian with half the squared error as the loss."""
        basis_size, num_outputs = self.shape
        sums = self.data.total(
            _normal_equations, basis_size * (basis_size + num_outputs)
        )
        equations = self.cost * self.whitening.T @ sums.reshape(basis_size, -1)
        inverse_hessian = np.linalg.inv(
            equations[:, :basis_size] @ self.whitening + self.penalty
        )
        return inverse_hessian @ equations[:, basis_size:], inverse_hessian

    def __call__(self, candidates: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
        """Compute the objective value and gradient at every candidate in a single pass."""
        basis_weights = [self.whitening @ weights for weights in candidates]
        loss_fn = partial(_losses_and_gradients, self.violation, basis_weights)
        totals = self.cost * self.data.total(
            loss_fn, len(basis_weights) * basis_weights[0].size
        )
        return [
            (
                total[0] + np.vdot(weights, self.penalty @ weights) / 2,
                self.whitening.T @ total[1:].reshape(self.shape)
                + self.penalty @ weights,
            )
            for weights, total in zip(candidates, totals.reshape(len(candidates), -1))
        ]


def _fit(
    data: TrainingSet,
    violation: Violation,
    cost: float,
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
    tolerance: float = TOLERANCE,
) -> KernelModel:
    basis = _KernelBasis.draw(data, landmarks)
    objective = _Objective(data, basis, violation, cost)
    with cached(objective.data.rows):
        whitened_weights, passes, converged = _minimise_lbfgs(
            objective, max_passes, tolerance
        )
    warn_if_not_converged(converged, f"{passes} passes")
    weights = objective.whitening @ whitened_weights
    fitted_params = (
        weights[:-1],
        exclude_absent_classes(weights[-1], data),
        basis.is_classifier,
    )
    landmark_arrays = basis.landmarks.indices, basis.landmarks.values
    return KernelModel(*landmark_arrays, basis.gamma, *fitted_params, passes, converged)


def _normal_equations(blocks: Blocks) -> np.ndarray:
    return sum(np.hstack([x.values.T @ x.values, x.values.T @ y]) for x, y in blocks)


def _losses_and_gradients(
    violation: Violation, candidates: list[np.ndarray], blocks: Blocks
) -> np.ndarray | int:
    """Return one row per candidate, holding the total loss followed by its gradient."""
    weights = np.hstack(candidates)
    num_candidates = len(candidates)

    def evaluate_block(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        excess, direction = violation(x @ weights, np.tile(y, num_candidates))
        slope = np.clip(excess / SMOOTHING, 0, 1)
        loss = slope * (excess - slope * SMOOTHING / 2)
        return np.vstack([loss.sum(axis=0), x.T @ (slope * direction)])

    if np.isscalar(sums := sum(evaluate_block(x.values, y) for x, y in blocks)):
        return 0
    return np.stack(
        [
            np.append(totals[0].sum(), totals[1:])
            for totals in np.hsplit(sums, num_candidates)
        ]
    )


def _minimise_lbfgs(
    objective: _Objective, max_passes: int, tolerance: float
) -> tuple[np.ndarray, int, bool]:
    """Run L-BFGS until the relative decrease in the objective falls below `tolerance`.

    Returns the weights, the number of passes, and whether it converged within `max_passes`.
    """
    weights, inverse_hessian = objective.least_squares()
    [(value, gradient)] = objective([weights])
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for passes in range(1, max_passes + 1):
        direction = _lbfgs_direction(gradient, history, inverse_hessian)
        candidates = [weights - length * direction for length in STEP_LENGTHS]
        trials = zip(objective(candidates), candidates)
        (new_value, new_gradient), new_weights = min(
            trials, key=lambda trial: trial[0][0]
        )
        if new_value >= value * (1 - tolerance):
            return new_weights if new_value < value else weights, passes, True
        if np.vdot(new_weights - weights, new_gradient - gradient) > 0:
            history.append((new_weights - weights, new_gradient - gradient))
        weights, value, gradient = new_weights, new_value, new_gradient
    return weights, max_passes, False


def _lbfgs_direction(
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
    inverse_hessian: np.ndarray,
) -> np.ndarray:
    """Apply the two-loop recursion (Nocedal, 1980) to past steps and their gradient differences."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, gradient) / np.vdot(step, grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = inverse_hessian @ gradient
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(
            grad_diff, inverse_hessian @ grad_diff
        )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        )
    return direction
