"""Exact top-k maximum inner product search with norm-based pruning.

A score is at most the product of the two vector norms. Courses are therefore scanned in blocks of descending norm, and
a user's search stops at the first block that cannot enter their top k, as in LEMP (Teflioudi, Gemulla and Mykytiuk,
2015). Training leaves the scale of each factor arbitrary, which would make that bound loose, so norms are computed
after a change of basis that preserves all scores and whitens the course vectors.

Scores are computed from the original vectors, and a block that could only tie is still scanned, so the results match
those of a brute-force search.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

from offerloom.factors import algebra
from offerloom.factors.algebra import SparseIndices

# Blocks double in size, so a user is scored against at most about twice as many courses as pass the bound.
FIRST_BLOCK = 128
# Caps the condition number of the basis at 1,000, so the slack factor far exceeds any rounding error.
MIN_SPREAD = 1e-6
BOUND_SLACK_FACTOR = 1 + 1e-9


class BiorthogonalBasis(NamedTuple):
    """User and course transforms that preserve scores: `of_users @ of_courses.T` is the identity."""

    of_users: np.ndarray
    of_courses: np.ndarray

    @classmethod
    def balancing(cls, gram: np.ndarray) -> BiorthogonalBasis:
        """Build the basis that whitens the course vectors, given their Gram matrix."""
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        scales = np.sqrt(np.maximum(eigenvalues, MIN_SPREAD * eigenvalues[-1] or 1))
        return cls(eigenvectors * scales, eigenvectors / scales)

    def reaches(self, users: np.ndarray) -> np.ndarray:
        """Return each user's upper bound on the score per unit of course norm."""
        return BOUND_SLACK_FACTOR * np.linalg.norm(users @ self.of_users, axis=1)

    def lengths(self, courses: np.ndarray) -> np.ndarray:
        """Return each course's norm in this basis. Unlike matmul, einsum rounds equal vectors identically."""
        return np.linalg.norm(np.einsum("ij,jk->ik", courses, self.of_courses), axis=1)


class TopKResult(NamedTuple):
    """The result of `algebra.top_k_courses`, plus the number of courses scored for each user."""

    positions: np.ndarray
    scores: np.ndarray
    n_scored: np.ndarray


class CourseIndex:
    """Course vectors in blocks of descending norm. Equal vectors share a block, so their scores round identically."""

    def __init__(self, courses: np.ndarray) -> None:
        self._basis = BiorthogonalBasis.balancing(courses.T @ courses)
        norms = self._basis.lengths(courses)
        order = np.argsort(-norms, kind="stable")
        sort_keys = -norms[order]
        sizes = (FIRST_BLOCK << exponent for exponent in itertools.count())
        split_points = list(
            itertools.takewhile(lambda size: size < len(courses), sizes)
        )
        boundaries = np.unique(
            [0, *np.searchsorted(sort_keys, sort_keys[split_points]), len(courses)]
        )
        block_positions = [
            np.sort(order[start:end]) for start, end in itertools.pairwise(boundaries)
        ]
        self._blocks = [
            (positions, courses[positions], norms[positions].max())
            for positions in block_positions
        ]
        self._n_courses = len(courses)

    def best(
        self, users: np.ndarray, count: int, barred: SparseIndices | None = None
    ) -> TopKResult:
        """Return each user's top `count` courses, excluding `barred` entries. Ties go to the earlier position."""
        shape = len(users), min(count, self._n_courses)
        top_k = TopKResult(
            np.zeros(shape, int), np.full(shape, -np.inf), np.zeros(len(users), int)
        )
        active_rows = np.arange(len(users))
        user_bounds = self._basis.reaches(users)
        for block_index, (block_positions, courses, max_norm) in enumerate(
            self._blocks
        ):
            active_rows = active_rows[
                user_bounds[active_rows] * max_norm >= top_k.scores[active_rows, -1]
            ]
            top_k.n_scored[active_rows] += len(block_positions)
            update_rows = active_rows
            if block_index:
                update_rows = active_rows[
                    _max_scores(users[active_rows], courses)
                    >= top_k.scores[active_rows, -1]
                ]
            local_positions, scores = algebra.top_k_courses(
                users[update_rows],
                courses,
                count,
                _within(barred, update_rows, block_positions),
            )
            positions = block_positions[local_positions]
            if block_index:
                positions = np.hstack([top_k.positions[update_rows], positions])
                scores = np.hstack([top_k.scores[update_rows], scores])
                order = np.lexsort((positions, -scores))[:, : shape[1]]
                positions, scores = (
                    np.take_along_axis(matrix, order, axis=1)
                    for matrix in (positions, scores)
                )
            (
                top_k.positions[update_rows, : scores.shape[1]],
                top_k.scores[update_rows, : scores.shape[1]],
            ) = (positions, scores)
        return top_k


def _max_scores(users: np.ndarray, courses: np.ndarray) -> np.ndarray:
    chunk_size = max(algebra.MIN_PIECE_ROWS, algebra.PIECE_SIZE // len(courses))
    chunks = np.split(users, range(chunk_size, len(users), chunk_size))
    return np.concatenate([(chunk @ courses.T).max(axis=1) for chunk in chunks])


def _within(
    indices: SparseIndices | None, rows: np.ndarray, columns: np.ndarray
) -> SparseIndices | None:
    """Filter sparse indices to the given sorted rows and columns, and reindex them relative to that submatrix."""
    if indices is None:
        return None
    mask = np.isin(indices[0], rows) & np.isin(indices[1], columns)
    return np.searchsorted(rows, indices[0][mask]), np.searchsorted(
        columns, indices[1][mask]
    )
