"""Compute the top singular values and right singular vectors of a tall matrix X by Golub-Kahan-Lanczos iteration.

The bidiagonalisation alternates `alpha u = X v - beta u_prev` and `beta v_next = X' u - alpha v`, with full
reorthogonalisation of both the left and right vectors. The alphas and betas form a small bidiagonal matrix, whose
singular vectors give those of X as linear combinations of the v. No dimension-by-dimension matrix is ever formed.

A left vector u has one entry per table row, so it is stored implicitly as the coefficient vector c with `u = X c`. In a
single pass, each task computes its rows of u and their contribution to `X' u`, leaving no state to lose if an executor
fails. To keep c small even when X is rank-deficient, X is damped as in LSQR by stacking a multiple of the identity
below it. This preserves the right singular vectors and shifts all squared singular values by the same amount.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Relative to a run's largest singular value: the residual tolerance for convergence and the smallest resolvable value.
TOLERANCE = 1e-14
RESOLUTION = 1e-3
# Relative to the norm of X: singular values at or below this are treated as rounding error.
ZERO_THRESHOLD = 1e-11

# Maps c to the squared norm of `u = X c` and the product `X' u`.
MatVecFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SingularEstimates(NamedTuple):
    """Singular `values` in descending order, their right `vectors` as rows, and the count of leading converged ones."""

    values: np.ndarray
    vectors: np.ndarray
    n_converged: int


def leading_singular_vectors(
    matvec: MatVecFn, dimension: int, squared_norm: float, k: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest singular values and their right vectors, or fewer if X has rank below `k`.

    A single run finds a repeated value only once and cannot resolve values far below its largest. Converged vectors are
    therefore deflated and the iteration restarts in their orthogonal complement, unless too little of X's
    `squared_norm` remains there to change the result.
    """
    rng, values, vectors = (
        np.random.default_rng(seed),
        np.zeros(0),
        np.zeros((0, dimension)),
    )
    while len(values) < dimension:
        start = _orthogonalise(rng.normal(size=dimension), vectors, vectors)
        steps = bidiagonalise(
            matvec,
            start / np.linalg.norm(start),
            vectors,
            ZERO_THRESHOLD**2 * squared_norm,
        )
        converged = (
            step
            for step in steps
            if step.n_converged >= max(1, _count_new_in_top_k(step.values, values, k))
        )
        estimates = next(converged, None)
        if estimates is None or not _count_new_in_top_k(estimates.values, values, k):
            break
        remaining_squared_norm = (
            (1 + ZERO_THRESHOLD) * squared_norm
            - values @ values
            - estimates.values @ estimates.values
        )
        n_found = min(estimates.n_converged, _count_resolved(estimates.values))
        values, vectors = np.append(values, estimates.values[:n_found]), np.vstack(
            [vectors, estimates.vectors[:n_found]]
        )
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
        if len(values) >= k and remaining_squared_norm <= values[k - 1] ** 2:
            break
    return values[:k], vectors[:k]


def bidiagonalise(
    matvec: MatVecFn, start: np.ndarray, deflated: np.ndarray, min_damping: float
) -> Iterator[SingularEstimates]:
    """Yield the estimates after each pass, restricted to the orthogonal complement of the `deflated` vectors.

    The damping factor is the norm of `X start`, where `start` is a unit vector. Nothing is yielded if its square is at
    most `min_damping`.
    """
    squared_norm, gram_product = matvec(start)
    damping = squared_norm
    if damping <= min_damping:
        return
    right = start[None]
    left = np.zeros((0, len(start)))
    gram_products = np.zeros((0, len(start)))
    alphas, betas, coefficients = [], [], start
    while True:
        alphas.append(np.sqrt(squared_norm + damping * coefficients @ coefficients))
        left = np.vstack([left, coefficients / alphas[-1]])
        gram_products = np.vstack(
            [gram_products, (gram_product + damping * coefficients) / alphas[-1]]
        )
        basis = np.vstack([deflated, right])
        residual = _orthogonalise(
            gram_products[-1] - alphas[-1] * right[-1], basis, basis
        )
        beta = np.linalg.norm(residual) if len(basis) < len(start) else 0.0

        bidiag_u, damped_values, bidiag_vt = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        is_converged = beta * np.abs(bidiag_u[-1]) <= TOLERANCE * damped_values[0]
        values = np.sqrt((damped_values**2 - damping).clip(min=0))
        yield SingularEstimates(
            values,
            bidiag_vt @ right,
            int(np.logical_and.accumulate(is_converged).sum()),
        )
        if is_converged.all():
            return

        betas.append(beta)
        right = np.vstack([right, residual / beta])
        # The inner product of two left vectors equals that of one's coefficients with the other's Gram product `X' u`.
        coefficients = _orthogonalise(right[-1] - beta * left[-1], left, gram_products)
        squared_norm, gram_product = matvec(coefficients)


def _orthogonalise(
    vector: np.ndarray, basis: np.ndarray, dual_basis: np.ndarray
) -> np.ndarray:
    """Orthogonalise `vector` against `basis`, applying Gram-Schmidt twice to reach working precision."""
    for _ in range(2):
        vector = vector - (dual_basis @ vector) @ basis
    return vector


def _count_resolved(estimates: np.ndarray) -> int:
    return int((estimates >= RESOLUTION * estimates[0]).sum())


def _count_new_in_top_k(estimates: np.ndarray, found_values: np.ndarray, k: int) -> int:
    """Count the resolved estimates that rank in the overall top `k`, breaking ties in favour of `found_values`."""
    resolved = estimates[: _count_resolved(estimates)]
    ranks = np.arange(len(resolved)) + (
        found_values >= (1 - ZERO_THRESHOLD) * resolved[:, None]
    ).sum(axis=1)
    return int((ranks < k).sum())
