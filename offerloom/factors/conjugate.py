"""Conjugate gradient solver for the ALS least-squares steps, using memory linear in the number of factors.

Each vector solves `(G + r I + alpha * sum of p p') x = (1 + alpha) * sum of p` over its neighbors p, where G is the
Gram matrix of all vectors on the fixed side. Conjugate gradient needs only matrix-vector products, which cost one dot
product per pair, so no per-vector matrix is ever materialised (Takács, Pilászy and Tikk, 2011). With `G + r I` as the
preconditioner, all eigenvalues lie between 1 and `1 + alpha` for any number of neighbors, so a few steps suffice.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

from offerloom.config import ModelSettings

# Relative tolerance: a system has converged once its residual has shrunk by this factor.
TOLERANCE = 1e-6
# Pairs are processed in chunks of about this many values.
PIECE_SIZE = 1 << 18


def whitening_matrix(gram: np.ndarray, settings: ModelSettings) -> np.ndarray:
    """Return the matrix W for which `W' (G + r I) W` is the identity."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(eigenvalues.clip(min=0) + settings.regularization)


def solve_baskets(
    whitened: np.ndarray, neighbors: np.ndarray, sizes: np.ndarray, alpha: float
) -> np.ndarray:
    """Solve for the whitened least-squares vector of each basket.

    `neighbors` holds the concatenated baskets as row indices into `whitened`, and `sizes` holds their lengths. A basket
    with n neighbors needs at most n steps. Convergence is checked per basket, so the results are independent.
    """
    solutions = np.zeros((len(sizes), whitened.shape[1]))
    offsets = np.append(0, np.cumsum(sizes))
    split_points = (
        np.flatnonzero(np.diff(offsets[1:] * whitened.shape[1] // PIECE_SIZE)) + 1
    )
    for start, end in itertools.pairwise([0, *split_points, len(sizes)]):
        solutions[start:end] = _solve_chunk(
            whitened[neighbors[offsets[start] : offsets[end]]], sizes[start:end], alpha
        )
    return solutions


def accumulate_pair_sums(
    sums: np.ndarray,
    vectors: np.ndarray,
    weights: np.ndarray,
    pair_indices: np.ndarray,
    probes: np.ndarray,
    offset: float,
) -> None:
    """For each pair of a vector p and a probe vector q, add `weight * (offset + p . q) * p` to q's row of `sums`."""
    order = np.argsort(pair_indices[1], kind="stable")
    chunk_rows = max(1, PIECE_SIZE // probes.shape[1])
    for start in range(0, len(order), chunk_rows):
        vector_indices, probe_indices = pair_indices[
            :, order[start : start + chunk_rows]
        ]
        terms = vectors[vector_indices]
        terms *= (
            weights[vector_indices] * (offset + np.vecdot(terms, probes[probe_indices]))
        )[:, None]
        group_starts = np.flatnonzero(np.diff(probe_indices, prepend=-1))
        sums[probe_indices[group_starts]] += np.add.reduceat(terms, group_starts)


def run_conjugate_gradient(
    start: np.ndarray,
    pair_residuals: np.ndarray,
    gram: np.ndarray,
    pair_matvec: Callable[[np.ndarray], np.ndarray],
    settings: ModelSettings,
) -> np.ndarray:
    """Run up to `settings.gradient_steps` preconditioned steps from `start`, without direct access to the pairs.

    `pair_matvec` is called once per step and returns the `accumulate_pair_sums` result for the given probe vectors with
    offset 0. `pair_residuals` is that result for the probe vectors `-alpha * start` with offset `1 + alpha`. The loss
    never increases.
    """
    whitening = whitening_matrix(gram, settings)
    regularized_gram = gram + settings.regularization * np.eye(len(gram))
    gram_inverse = whitening @ whitening.T
    vectors = start.copy()
    residuals = pair_residuals - start @ regularized_gram
    directions = residuals @ gram_inverse
    sq_norms = np.vecdot(residuals, directions)
    thresholds = TOLERANCE**2 * sq_norms
    for _ in range(settings.gradient_steps):
        is_active = sq_norms > thresholds
        if not is_active.any():
            break
        matvecs = directions @ regularized_gram + settings.alpha * pair_matvec(
            directions
        )
        step_sizes = _safe_divide(sq_norms, np.vecdot(directions, matvecs), is_active)
        vectors += step_sizes * directions
        residuals -= step_sizes * matvecs
        preconditioned_residuals = residuals @ gram_inverse
        sq_norms, prev_sq_norms = (
            np.vecdot(residuals, preconditioned_residuals),
            sq_norms,
        )
        directions = (
            preconditioned_residuals
            + _safe_divide(sq_norms, prev_sq_norms, is_active) * directions
        )
    return vectors


def _solve_chunk(neighbors: np.ndarray, sizes: np.ndarray, alpha: float) -> np.ndarray:
    solutions, basket_indices = np.zeros(
        (len(sizes), neighbors.shape[1])
    ), np.flatnonzero(sizes)
    sizes = sizes[basket_indices]
    residuals = (1 + alpha) * np.add.reduceat(neighbors, np.cumsum(sizes) - sizes)
    directions, sq_norms = residuals.copy(), np.vecdot(residuals, residuals)
    thresholds = TOLERANCE**2 * sq_norms
    while (is_active := sq_norms > thresholds).any():
        neighbors = neighbors[np.repeat(is_active, sizes)]
        basket_indices, sizes, residuals, directions, sq_norms, thresholds = (
            array[is_active]
            for array in (
                basket_indices,
                sizes,
                residuals,
                directions,
                sq_norms,
                thresholds,
            )
        )
        dot_products = np.vecdot(neighbors, np.repeat(directions, sizes, axis=0))
        matvecs = directions + np.add.reduceat(
            neighbors * (alpha * dot_products)[:, None], np.cumsum(sizes) - sizes
        )
        step_sizes = (sq_norms / np.vecdot(directions, matvecs))[:, None]
        solutions[basket_indices] += step_sizes * directions
        residuals -= step_sizes * matvecs
        sq_norms, prev_sq_norms = np.vecdot(residuals, residuals), sq_norms
        directions = residuals + (sq_norms / prev_sq_norms)[:, None] * directions
    return solutions


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.zeros_like(numerator),
        where=mask & (denominator > 0),
    )[:, None]
