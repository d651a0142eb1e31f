"""Linear regressors for any number of one-hot slots, fitted with Krylov subspace methods.

All three need only matrix-vector products, each of which is one pass over the cached sparse rows.
There is no per-row solver state, so losing an executor only requires rerunning its tasks.

To reduce the number of passes, ridge and least squares are preconditioned with the exact Gram
matrix of a bounded set of columns, the `head`: the text embeddings and numeric features, plus the
slots if there are at most `MAX_HEAD_SLOTS`. This affects the convergence rate, not the solution.

Above `MAX_DRIVER_SLOTS` slots, per-slot vectors stay on the executors; see `ganttry.models.wide`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from ganttry.common.workspace import cached
from ganttry.models.sparse import SparseRows
from ganttry.models.training import (
    ArrayModel,
    Blocks,
    TrainingSet,
    warn_if_not_converged,
)
from ganttry.models.wide import WideProblem

MAX_HEAD_SLOTS = 512
MAX_DRIVER_SLOTS = 1 << 16
MAX_PASSES = 2000
TOLERANCE = 1e-10

# Variances below this fraction of the largest are treated as floating-point noise.
NEGLIGIBLE = 1e-11

LinearMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel(ArrayModel):
    """A linear model on the unscaled features.

    `passes` counts the solver's passes over the data; `converged` is true if it met its tolerance.
    """

    weights: np.ndarray
    intercept: float
    passes: int = 0
    converged: bool = True

    def evaluate(self, features: SparseRows | np.ndarray) -> np.ndarray:
        rows = SparseRows.of(features)
        slot_sums = rows.with_values(rows.values[:, :0]) @ self.weights[: rows.slots]
        # Unlike a matrix product, this keeps the summation order independent of row position.
        return (
            slot_sums
            + (rows.values * self.weights[rows.slots :]).sum(axis=1)
            + self.intercept
        )

    def slot_weights(self, slots: int) -> np.ndarray:
        return self.weights[:slots, None]

    def on_slot_sums(self, slots: int) -> LinearModel:
        return replace(self, weights=np.append(1.0, self.weights[slots:]))


def fit_ridge(
    data: TrainingSet,
    alpha: float = 1.0,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> LinearModel:
    """Fit ridge regression with L2 penalty `alpha` on the sum of squared errors; no intercept.

    This is equivalent to kernel ridge regression with a linear kernel, but is solved by conjugate
    gradients without forming the kernel matrix. On empty input only the penalty remains, so all
    weights are zero.
    """
    if alpha <= 0:
        raise ValueError(
            "alpha must be positive; use least squares for a fit without a penalty"
        )
    if not data.width:
        return LinearModel(np.zeros(1), 0.0)
    design = _DesignMatrix(data)
    with cached(design.blocks.rows):
        gram = design.head_products()[:-2, :-2]
        gram += alpha * np.eye(len(gram))
        scale = np.diag(gram) ** -0.5
        root = scale[:, None] * _whitening_matrix(
            gram * np.outer(scale, scale), np.finfo(float).eps
        )
        solve = _solve_wide_ridge if design.tail > MAX_DRIVER_SLOTS else _solve_ridge
        weights, passes, converged = solve(design, root, alpha, tolerance, max_passes)
    warn_if_not_converged(converged, f"{passes} passes")
    return LinearModel(weights, 0.0, passes, converged)


def fit_least_squares(
    data: TrainingSet, tolerance: float = TOLERANCE, max_passes: int = MAX_PASSES
) -> LinearModel:
    """Fit least squares with an intercept, using LSQR.

    Features may be collinear or outnumber the rows. If the solution is not unique, return the one
    of minimum norm, measured after scaling slots to unit variance and whitening the dense features.
    """
    design = _StandardisedDesign(data)
    with cached(design.blocks.rows):
        solve = (
            _solve_wide_least_squares
            if design.tail > MAX_DRIVER_SLOTS
            else _solve_least_squares
        )
        weights, passes, converged = solve(
            design, design.head_basis(), tolerance, max_passes
        )
    warn_if_not_converged(converged, f"{passes} passes")
    return LinearModel(*design.unscaled(weights), passes, converged)


def fit_partial_least_squares(data: TrainingSet, components: int = 2) -> LinearModel:
    """Fit partial least squares with the features and label scaled to unit variance.

    With one label, this is least squares within the span of X'y, (X'X)X'y and so on, one direction
    per component (Helland, 1988). Each direction takes one pass, and X'X is never formed.
    """
    design = _StandardisedDesign(data)
    basis = gram_products = np.zeros((0, data.width))
    with cached(design.blocks.rows):
        direction = label_cov = design.covariances(np.zeros(data.width), 1.0)[0]
        for _ in range(components):
            # Orthogonalise twice to remove the rounding error left by the first projection.
            for _ in range(2):
                direction = direction - (basis @ direction) @ basis
            if (norm := np.linalg.norm(direction)) <= NEGLIGIBLE:
                break
            basis = np.vstack([basis, direction / norm])
            direction = design.covariances(basis[-1], 0.0)[0]
            gram_products = np.vstack([gram_products, direction])
    coefs = np.linalg.lstsq(
        basis @ gram_products.T, basis @ label_cov, rcond=NEGLIGIBLE
    )[0]
    return LinearModel(*design.unscaled(coefs @ basis), passes=len(basis))


class _DesignMatrix:
    """The distributed matrix Z = [features, label, 1]. The head excludes its first `tail` columns."""

    def __init__(self, data: TrainingSet):
        self.blocks = data.mapped(_with_label_and_constant, np.float64)
        self.size = data.width + 2
        self.slots = data.slots
        self.tail = data.slots if data.slots > MAX_HEAD_SLOTS else 0

    def product(self, vector: np.ndarray) -> tuple[np.ndarray, float]:
        """Return Z'u and u'u, where u = Z @ `vector`."""
        total = self.blocks.total(partial(_gram_vector_product, vector), self.size)
        return total[:-1], total[-1]

    def head_products(self) -> np.ndarray:
        """Return the Gram matrix of the head, label and constant columns."""
        size = self.size - self.tail
        include_slots = not self.tail

        def compute_gram(blocks: Blocks) -> np.ndarray:
            heads = (z if include_slots else SparseRows.of(z.values) for z, _ in blocks)
            return sum(head.cross_products() for head in heads)

        return self.blocks.total(compute_gram, size * size).reshape(size, size)

    def tail_counts(self) -> np.ndarray:
        """Count the rows in which each slot outside the head is active."""
        if not self.tail:
            return np.zeros(0)
        return self.product(np.append(np.zeros(self.size - 1), 1))[0][: self.tail]


class _StandardisedDesign(_DesignMatrix):
    """A design matrix standardised to mean 0 and variance 1 implicitly, to preserve sparsity.

    This applies to both the features and the label. Constant columns are only centred.
    """

    def __init__(self, data: TrainingSet):
        super().__init__(data)
        summary = data.summary
        self.rows = summary.rows
        self.mean = np.append(summary.feature_mean, summary.target_mean)
        variance = np.append(summary.feature_variance, summary.target_variance)
        has_variance = variance > NEGLIGIBLE * (variance + self.mean**2)
        self.factor = has_variance / np.sqrt(np.where(has_variance, variance, 1))

    def covariances(
        self, weights: np.ndarray, label_weight: float
    ) -> tuple[np.ndarray, float]:
        """Return each feature's covariance with a weighted column sum, and that sum's std dev."""
        vector = np.append(weights, label_weight) * self.factor
        sums, squared_norm = self.product(np.append(vector, -self.mean @ vector))
        centred = (sums[:-1] - self.mean * sums[-1]) * self.factor
        return centred[:-1] / self.rows, math.sqrt(squared_norm / self.rows)

    def head_basis(self) -> np.ndarray:
        """Return minimum-norm weights for uncorrelated linear combinations of the head columns."""
        mean = self.mean[self.tail : -1]
        factor = self.factor[self.tail : -1]
        covariance = self.head_products()[:-2, :-2] / self.rows - np.outer(mean, mean)
        correlation = covariance * np.outer(factor, factor)
        slots = self.slots - self.tail
        basis = np.pad(_whitening_matrix(correlation[slots:, slots:]), (slots, 0))
        basis[:slots, :slots] = np.eye(slots)
        return basis @ _whitening_matrix(basis.T @ correlation @ basis)

    def unscaled(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Convert standardised weights to weights and an intercept on the original scale."""
        weights = weights * self.factor[:-1] / (self.factor[-1] or 1)
        return weights, self.mean[-1] - self.mean[:-1] @ weights


def _solve_ridge(
    design: _DesignMatrix,
    root: np.ndarray,
    alpha: float,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, int, bool]:
    """Return (weights, passes, converged). `root` is the whitening matrix for the head."""
    diagonal = design.tail_counts() + alpha

    def penalised_matvec(weights: np.ndarray) -> np.ndarray:
        return design.product(np.append(weights, [0, 0]))[0][:-2] + alpha * weights

    def precondition(residual: np.ndarray) -> np.ndarray:
        tail_residual, head_residual = np.split(residual, [design.tail])
        return np.append(tail_residual / diagonal, root @ (head_residual @ root))

    target = design.product(np.append(np.zeros(design.size - 2), [1, 0]))[0][:-2]
    return _conjugate_gradients(
        penalised_matvec, precondition, target, tolerance, max_passes
    )


def _solve_wide_ridge(
    design: _DesignMatrix,
    root: np.ndarray,
    alpha: float,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, int, bool]:
    transform = np.pad(root, (0, 2))
    transform[-2:, -2:] = np.eye(2)
    problem = WideProblem(
        design.blocks, design.tail, transform, lambda n: (n + alpha) ** -0.5, alpha
    )
    tail_weights, head_weights, passes, converged = problem.solve(tolerance, max_passes)
    return np.append(tail_weights, root @ head_weights), passes, converged


def _solve_least_squares(
    design: _StandardisedDesign, basis: np.ndarray, tolerance: float, max_passes: int
) -> tuple[np.ndarray, int, bool]:
    """Solve with LSQR and return (standardised weights, passes, converged)."""

    def to_weights(vector: np.ndarray) -> np.ndarray:
        return np.append(vector[: design.tail], basis @ vector[design.tail :])

    def rmatvec_and_norm(
        vector: np.ndarray, label_weight: float
    ) -> tuple[np.ndarray, float]:
        cov, norm = design.covariances(to_weights(vector), label_weight)
        return np.append(cov[: design.tail], cov[design.tail :] @ basis), norm

    size = design.tail + basis.shape[1]
    solution, passes, converged = _lsqr(rmatvec_and_norm, size, tolerance, max_passes)
    return to_weights(solution), passes, converged


def _solve_wide_least_squares(
    design: _StandardisedDesign, basis: np.ndarray, tolerance: float, max_passes: int
) -> tuple[np.ndarray, int, bool]:
    num_rows, (tail_scale, head_scale) = design.rows, np.split(
        design.factor, [design.tail]
    )

    def compute_slot_scale(counts: np.ndarray) -> np.ndarray:
        sum_squares = counts * (1 - counts / num_rows)
        return np.where(sum_squares > NEGLIGIBLE * counts, sum_squares, np.inf) ** -0.5

    transform = np.pad(basis, (0, 2))
    transform[-2:, -2:] = np.eye(2)
    transform[:-1] *= head_scale[:, None] / math.sqrt(num_rows)
    transform[-1] -= design.mean[design.tail :] @ transform[:-1]
    problem = WideProblem(design.blocks, design.tail, transform, compute_slot_scale)
    tail_weights, head_weights, passes, converged = problem.solve(tolerance, max_passes)
    standardised = (
        tail_weights * math.sqrt(num_rows) / np.where(tail_scale, tail_scale, 1)
    )
    return np.append(standardised, basis @ head_weights), passes, converged


def _with_label_and_constant(blocks: Blocks) -> Blocks:
    for x, y in blocks:
        yield x.with_values(np.column_stack([x.values, y, np.ones(len(x))])), y[:, :0]


def _gram_vector_product(vector: np.ndarray, blocks: Blocks) -> np.ndarray:
    total = np.zeros(len(vector) + 1)
    for z, _ in blocks:
        u = z @ vector
        z.add_transposed(total[:-1], u)
        total[-1] += u @ u
    return total


def _whitening_matrix(products: np.ndarray, rcond: float = NEGLIGIBLE) -> np.ndarray:
    """Return W such that W' `products` W is the identity, dropping the null space."""
    eigenvalues, eigenvectors = np.linalg.eigh(products)
    above_cutoff = eigenvalues > rcond * eigenvalues.max(initial=0)
    return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])


def _conjugate_gradients(
    matvec: LinearMap,
    precondition: LinearMap,
    target: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, int, bool]:
    """Solve matvec(x) = target with preconditioned CG and return (x, passes, converged)."""
    solution, residual = np.zeros_like(target), target
    direction = precondition(residual)
    squared_norm = residual @ direction
    threshold, passes = tolerance**2 * squared_norm, 0
    while squared_norm > threshold and passes < max_passes:
        product, passes = matvec(direction), passes + 1
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = precondition(residual)
        prev_squared_norm = squared_norm
        squared_norm = residual @ preconditioned
        direction = preconditioned + squared_norm / prev_squared_norm * direction
    return solution, passes, squared_norm <= threshold


def _lsqr(
    rmatvec_and_norm: Callable[[np.ndarray, float], tuple[np.ndarray, float]],
    size: int,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, int, bool]:
    """Find the minimum-norm x that minimises |Ax - y| and return (x, passes, converged).

    LSQR's vectors u have one entry per row. Each is a linear combination As + ty, so only (s, t) is
    stored, and `rmatvec_and_norm` computes A'u and |u| from it. Variable names follow Paige and
    Saunders (1982).
    """
    solution = np.zeros(size)
    s = np.zeros(size)
    t = 1.0
    v, beta = rmatvec_and_norm(s, t)
    if np.linalg.norm(v) <= tolerance:
        return solution, 0, True
    t, alpha = t / beta, np.linalg.norm(v) / beta
    v = w = v / (alpha * beta)
    phi_bar, rho_bar = beta, alpha
    for passes in range(1, max_passes + 1):
        s, t = v - alpha * s, -alpha * t
        at_u, beta = rmatvec_and_norm(s, t)
        rho = math.hypot(rho_bar, beta)
        cosine, sine = rho_bar / rho, beta / rho
        solution += cosine * phi_bar / rho * w
        phi_bar *= sine
        if phi_bar <= tolerance:
            return solution, passes, True
        s = s / beta
        t = t / beta
        v = at_u / beta - beta * v
        alpha = np.linalg.norm(v)
        if phi_bar * alpha * abs(cosine) <= tolerance:
            return solution, passes, True
        v, rho_bar = v / alpha, -cosine * alpha
        w = v - sine * alpha / rho * w
    return solution, max_passes, False
