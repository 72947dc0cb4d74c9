"""Executor-side functions for `broadcast` training. Each task has a partition of the baskets and all course vectors."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BinaryType, IntegerType

from offerloom.config import ModelSettings
from offerloom.factors import algebra, conjugate
from offerloom.factors.model import Grid
from offerloom.factors.search import CourseIndex
from offerloom.sources.schemas import REAL, columns

BLOCK_SCHEMA = columns(block=IntegerType(), track=IntegerType(), numbers=BinaryType())
METRIC_COLUMNS = ("train_hits", "test_hits", "train_error", "test_error", "weight")
METRIC_SCHEMA = columns(snapshot=IntegerType(), **dict.fromkeys(METRIC_COLUMNS, REAL))

Batches = Iterator[pa.RecordBatch]
# Sparse matrix entries in COO format: user indices, course indices and weights.
WeightedIndices = tuple[np.ndarray, np.ndarray, np.ndarray]


class TrainingRun(NamedTuple):
    """One of several models trained in the same passes: on all pairs if `whole` is set, otherwise on the train pairs."""

    settings: ModelSettings
    whole: bool


def make_user_solver(
    courses: np.ndarray, settings: ModelSettings
) -> Callable[[algebra.SparseIndices, int], np.ndarray]:
    """Return a function that solves for user vectors, given their sparse indices and the number of users."""
    if not settings.gradient_steps:
        return _make_exact_solver(courses, settings)
    whitening = conjugate.whitening_matrix(courses.T @ courses, settings)
    whitened = courses @ whitening

    def solve(indices: algebra.SparseIndices, n_users: int) -> np.ndarray:
        sizes = np.bincount(indices[0], minlength=n_users)
        return (
            conjugate.solve_baskets(whitened, indices[1], sizes, settings.alpha)
            @ whitening.T
        )

    return solve


def solve_users(
    batches: Batches, ids: np.ndarray, courses: np.ndarray, settings: ModelSettings
) -> Batches:
    """Solve for each user's vector from their `basket` of courses."""
    solve = make_user_solver(courses, settings)
    for chunk in algebra.pieces(batches, algebra.numbers_per_vector(settings)):
        yield algebra.to_record_batch(
            chunk["base_user_id"],
            solve(algebra.to_sparse_indices(chunk["basket"], ids), chunk.num_rows),
        )


def sum_per_course(
    batches: Batches,
    ids: np.ndarray,
    vectors: Sequence[np.ndarray],
    runs: Sequence[TrainingRun],
    n_blocks: int,
) -> Batches:
    """Run the first half of a round: emit total and per-course sums of user moments for each run and course block."""
    solvers = [
        _make_exact_solver(courses, run.settings) for courses, run in zip(vectors, runs)
    ]
    totals = [np.zeros(algebra.moment_count(run.settings.num_factors)) for run in runs]
    sums = [np.zeros((len(total), len(ids))) for total in totals]
    for table in algebra.coalesce_batches(
        batches, max(run.settings.num_factors for run in runs)
    ):
        for uses_all_pairs in {run.whole for run in runs}:
            baskets = table.filter(table["whole"].to_numpy() == uses_all_pairs)
            if not baskets.num_rows:
                continue
            indices = algebra.to_sparse_indices(baskets["basket"], ids)
            counts = baskets["count"].to_numpy()
            for run_index, solve in enumerate(solvers):
                if runs[run_index].whole == uses_all_pairs:
                    total, per_course = algebra.weighted_moments(
                        solve(indices, len(counts)), counts, indices, len(ids)
                    )
                    totals[run_index] += total
                    sums[run_index] += per_course
    for run_index in range(len(runs)):
        matrices = [
            np.column_stack([totals[run_index], sums[run_index][:, block::n_blocks]])
            for block in range(n_blocks)
        ]
        yield _to_block_batch(range(n_blocks), run_index, matrices)


def solve_courses(batches: Batches, runs: Sequence[TrainingRun]) -> Batches:
    """Run the second half of a round: merge the partial sums for each block, and solve for its course vectors."""
    sums = defaultdict(float)
    for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        sums[row["block"], row["track"]] += np.frombuffer(row["numbers"])
    for (block, run_index), block_sums in sums.items():
        settings = runs[run_index].settings
        moments = block_sums.reshape(algebra.moment_count(settings.num_factors), -1)
        yield _to_block_batch(
            [block],
            run_index,
            [algebra.solve_normal_equations(moments[:, 1:], moments[:, 0], settings)],
        )


def compute_partial_metrics(
    batches: Batches,
    ids: np.ndarray,
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    grid: Grid,
    k: int,
) -> Batches:
    """Compute weighted hits and squared errors, as defined in `metrics`, for each snapshot in `vectors`.

    A snapshot holds the course vectors before and after a round. A user or course without train pairs has a zero vector
    and never counts towards a hit. Consecutive rows with the same train basket share a user vector and a top-k list, so
    these are computed once per group.
    """
    totals = np.zeros((len(grid), len(METRIC_COLUMNS)))
    for table in algebra.coalesce_batches(
        batches, max(settings.num_factors for settings in grid)
    ):
        weights, subsets = _group_by_train_basket(table, ids)
        for total, settings, (previous_courses, courses) in zip(totals, grid, vectors):
            total += _compute_metric_sums(
                weights, subsets, previous_courses, courses, settings, k
            )
    yield pa.record_batch(
        {
            "snapshot": np.arange(len(grid), dtype=np.int32),
            **dict(zip(METRIC_COLUMNS, totals.T)),
        }
    )


def _group_by_train_basket(
    table: pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, list[WeightedIndices]]:
    """Group consecutive rows with equal train baskets, and return each group's weight and train and test entries."""
    train, test = (
        algebra.to_sparse_indices(table[subset], ids) for subset in ("train", "test")
    )
    weights = table["weight"].to_numpy().astype(float)
    sizes = np.bincount(train[0], minlength=table.num_rows)
    is_group_start = np.diff(sizes, prepend=-1) != 0
    previous_row_courses = train[1][np.arange(len(train[1])) - sizes[train[0]]]
    is_group_start[train[0][train[1] != previous_row_courses]] = True
    group_ids = np.cumsum(is_group_start) - 1

    def aggregate_weights(rows: np.ndarray, courses: np.ndarray) -> WeightedIndices:
        flat_indices, inverse = np.unique(
            group_ids[rows] * len(ids) + courses, return_inverse=True
        )
        return *np.divmod(flat_indices, len(ids)), np.bincount(inverse, weights[rows])

    return np.bincount(group_ids, weights), [
        aggregate_weights(*train),
        aggregate_weights(*test),
    ]


def _compute_metric_sums(
    weights: np.ndarray,
    subsets: Sequence[WeightedIndices],
    previous_courses: np.ndarray,
    courses: np.ndarray,
    settings: ModelSettings,
    k: int,
) -> np.ndarray:
    users = make_user_solver(previous_courses, settings)(subsets[0][:2], len(weights))
    is_trained = users.any(axis=1)
    top_positions = CourseIndex(courses).best(users[is_trained], k).positions
    top_k = np.full((len(users), top_positions.shape[1]), -1)
    top_k[is_trained] = np.where(courses.any(axis=1)[top_positions], top_positions, -1)
    hits = np.zeros(len(subsets))
    errors = np.full(
        len(subsets), weights @ np.vecdot(users @ (courses.T @ courses), users)
    )
    for subset_index, entries in enumerate(subsets):
        for chunk in algebra.chunk_positions(
            np.arange(len(entries[0])), max(settings.num_factors, k)
        ):
            user_indices, course_indices, pair_weights = (
                column[chunk] for column in entries
            )
            hits[subset_index] += pair_weights @ (
                top_k[user_indices] == course_indices[:, None]
            ).any(axis=1)
            errors[subset_index] += pair_weights @ (
                1 - 2 * np.vecdot(users[user_indices], courses[course_indices])
            )
    return np.array([*hits, *errors, weights.sum()])


def _make_exact_solver(
    courses: np.ndarray, settings: ModelSettings
) -> Callable[[algebra.SparseIndices, int], np.ndarray]:
    """Return a solver that uses the smaller equivalent system per user: dual (their courses) or primal (the factors)."""
    course_moments = algebra.moments(courses)
    whitening = conjugate.whitening_matrix(courses.T @ courses, settings)
    whitened = np.ascontiguousarray((courses @ whitening).T)
    num_factors = settings.num_factors

    def solve(indices: algebra.SparseIndices, n_users: int) -> np.ndarray:
        sizes = np.bincount(indices[0], minlength=n_users)
        users = np.zeros((n_users, num_factors))
        end_offsets = np.cumsum(sizes)
        for size in range(1, num_factors):
            for rows in algebra.chunk_positions(
                np.flatnonzero(sizes == size), size * num_factors
            ):
                basket_vectors = whitened.take(
                    indices[1][end_offsets[rows] + np.arange(-size, 0)[:, None]], axis=1
                )
                users[rows] = (
                    algebra.solve_dual_form(basket_vectors, settings.alpha)
                    @ whitening.T
                )
        for rows in algebra.chunk_positions(
            np.flatnonzero(sizes >= num_factors), len(course_moments)
        ):
            local_rows = np.repeat(np.arange(len(rows)), sizes[rows])
            positions = (
                np.arange(len(local_rows))
                + (end_offsets[rows] - np.cumsum(sizes[rows]))[local_rows]
            )
            users[rows] = _solve_users_from_moments(
                (local_rows, indices[1][positions]), len(rows), course_moments, settings
            )
        return users

    return solve


def _solve_users_from_moments(
    indices: algebra.SparseIndices,
    n_users: int,
    course_moments: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    user_indices, course_indices = indices
    sums = algebra.sum_neighbor_moments(
        course_moments, course_indices, user_indices, n_users
    )
    return algebra.solve_normal_equations(sums, course_moments.sum(axis=1), settings)


def _to_block_batch(
    blocks: Sequence[int], run_index: int, matrices: Sequence[np.ndarray]
) -> pa.RecordBatch:
    serialized = [matrix.tobytes() for matrix in matrices]
    return pa.record_batch(
        {
            "block": np.int32(blocks),
            "track": np.int32([run_index] * len(blocks)),
            "numbers": serialized,
        }
    )
