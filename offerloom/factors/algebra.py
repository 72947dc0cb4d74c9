"""Linear algebra routines that a task runs on one batch of rows.

The moments of a vector are the upper triangle of its outer product, followed by the vector itself. Moments are
additive and their sums are sufficient statistics for a least-squares step, so the model does not depend on how the
pairs are partitioned across tasks. Vectors are stored as matrix rows and moments as matrix columns. The neighbors of
a user are the courses paired with that user, and vice versa.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from offerloom.config import ModelSettings

# Process data in chunks of about this many values to bound task memory and keep each chunk in the CPU cache.
PIECE_SIZE = 1 << 17
MIN_PIECE_ROWS = 32
# Per-course sums cost one matrix product each, which pays off once a chunk of vectors has about this many values.
TARGET_CHUNK_SIZE = 1 << 19

SparseIndices = tuple[np.ndarray, np.ndarray]


def pieces(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `PIECE_SIZE` values, assuming `values_per_row` values for each row."""
    chunk_rows = max(MIN_PIECE_ROWS, PIECE_SIZE // values_per_row)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            yield batch.slice(start, chunk_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.Table]:
    """Combine whole batches into tables, yielding each once its estimated size reaches `TARGET_CHUNK_SIZE` values."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += max(batch.num_rows * values_per_row, batch.nbytes // 8)
        if buffer_size >= TARGET_CHUNK_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def chunk_positions(indices: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    """Split an array of row indices into chunks, sized as in `pieces`."""
    chunk_rows = max(MIN_PIECE_ROWS, PIECE_SIZE // values_per_row)
    return (
        indices[start : start + chunk_rows]
        for start in range(0, len(indices), chunk_rows)
    )


def to_matrix(factors: pa.Array | pa.ChunkedArray, num_factors: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a NumPy matrix."""
    return _to_contiguous_array(factors).flatten().to_numpy().reshape(-1, num_factors)


def to_record_batch(ids: np.ndarray | pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    """Convert ids and a matrix to an Arrow record batch with `id` and `factors` columns."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.record_batch(
        {"id": ids, "factors": pa.ListArray.from_arrays(offsets, vectors.ravel())}
    )


def to_sparse_indices(
    baskets: pa.Array | pa.ChunkedArray, course_ids: np.ndarray
) -> SparseIndices:
    """Convert lists of ids from the sorted `course_ids` to COO indices, with a row per list and a column per course."""
    baskets = _to_contiguous_array(baskets)
    rows = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().fill_null(0).to_numpy()
    )
    return rows, np.searchsorted(course_ids, baskets.flatten().to_numpy())


def init_vectors(ids: np.ndarray, num_factors: int, seed: int) -> np.ndarray:
    """Initialise random vectors deterministically from the seed and each id."""
    rngs = (
        np.random.default_rng([seed % 2**64, int(vector_id) % 2**64])
        for vector_id in ids
    )
    return np.array([rng.normal(size=num_factors) for rng in rngs]).reshape(
        -1, num_factors
    )


def moment_count(num_factors: int) -> int:
    """Return the number of moments per vector."""
    return num_factors * (num_factors + 3) // 2


def numbers_per_vector(settings: ModelSettings) -> int:
    """Return the number of values a task stores per vector being solved.

    The exact solver stores the moments; the conjugate gradient solver stores a probe vector and an accumulator.
    """
    return (
        2 * settings.num_factors
        if settings.gradient_steps
        else moment_count(settings.num_factors)
    )


def moments(vectors: np.ndarray) -> np.ndarray:
    """Compute the moments of each vector."""
    components = np.ascontiguousarray(vectors.T)
    return np.concatenate(
        [
            *(component * components[i:] for i, component in enumerate(components)),
            components,
        ]
    )


def sum_neighbor_moments(
    neighbor_moments: np.ndarray, neighbors: np.ndarray, owners: np.ndarray, count: int
) -> np.ndarray:
    """Sum the moments of `neighbors`, grouped by the corresponding index in `owners`, into `count` columns."""
    return np.array(
        [np.bincount(owners, moment[neighbors], count) for moment in neighbor_moments],
        dtype=float,
    )


def weighted_moments(
    users: np.ndarray, weights: np.ndarray, pair_indices: SparseIndices, n_courses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted user moments summed over all users, and summed per course over `pair_indices`.

    Each sum is a single matrix product, so per-user moments are never materialised.
    """
    num_factors = users.shape[1]
    augmented = (
        np.column_stack([users, np.ones(len(users))]) * np.sqrt(weights)[:, None]
    )
    flat_indices = np.arange((num_factors + 1) ** 2).reshape(num_factors + 1, -1)
    moment_indices = np.concatenate(
        [
            flat_indices[np.triu_indices(num_factors)],
            flat_indices[:num_factors, num_factors],
        ]
    )
    users_by_course = pair_indices[0][
        np.argsort(pair_indices[1].astype(np.min_scalar_type(n_courses)), kind="stable")
    ]
    counts = np.bincount(pair_indices[1], minlength=n_courses)
    offsets = [0, *np.cumsum(counts).tolist()]
    sums = np.zeros((n_courses, len(moment_indices)))
    for course in np.flatnonzero(counts).tolist():
        neighbors = augmented.take(
            users_by_course[offsets[course] : offsets[course + 1]], axis=0
        )
        sums[course] = np.dot(neighbors.T, neighbors).take(moment_indices)
    return np.dot(augmented.T, augmented).take(moment_indices), sums.T


def solve_dual_form(neighbors: np.ndarray, alpha: int) -> np.ndarray:
    """Solve the least-squares problem in dual form for vectors that all have the same number of neighbors.

    `neighbors` holds whitened vectors, indexed by factor, neighbor and target vector. Each solution is a weighted sum
    of its neighbors, so its system has one unknown per neighbor instead of one per factor.
    """
    n_neighbors, n_vectors = neighbors.shape[1:]
    dot_products = [
        np.einsum("fn,fpn->pn", neighbors[:, i], neighbors[:, i:])
        for i in range(n_neighbors)
    ]
    triu = (
        alpha * np.concatenate(dot_products)
        + np.equal(*np.triu_indices(n_neighbors))[:, None]
    )
    return np.einsum(
        "fpn,pn->fn",
        neighbors,
        _solve_in_place(triu, np.full((n_neighbors, n_vectors), 1.0 + alpha)),
    ).T


def solve_normal_equations(
    neighbor_sums: np.ndarray, total_moments: np.ndarray, settings: ModelSettings
) -> np.ndarray:
    """Solve for the least-squares vectors, given `sum_neighbor_moments` and the total moments of the fixed side."""
    rank = settings.num_factors
    on_diagonal = np.equal(*np.triu_indices(rank))
    triu = (
        settings.alpha * neighbor_sums[:-rank]
        + (total_moments[:-rank] + settings.regularization * on_diagonal)[:, None]
    )
    return np.ascontiguousarray(
        _solve_in_place(triu, (1 + settings.alpha) * neighbor_sums[-rank:]).T
    )


def _solve_in_place(triu: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve one linear system per column, given its packed upper triangle `triu`, overwriting `rhs` with the solution.

    The systems are small and positive definite, so Gaussian elimination needs no pivoting and can be vectorised across
    them, which is about three times as fast as solving them one by one.
    """
    rows = np.split(triu, np.cumsum(np.arange(len(rhs), 1, -1)))
    for pivot, row in enumerate(rows):
        for offset, multiplier in enumerate(row[1:] / row[0], start=1):
            rows[pivot + offset] -= multiplier * row[offset:]
            rhs[pivot + offset] -= multiplier * rhs[pivot]
    for pivot, row in reversed(list(enumerate(rows))):
        rhs[pivot] = (rhs[pivot] - (row[1:] * rhs[pivot + 1 :]).sum(axis=0)) / row[0]
    return rhs


def top_k_courses(
    users: np.ndarray,
    courses: np.ndarray,
    count: int,
    barred: SparseIndices | None = None,
) -> SparseIndices:
    """Return the indices and scores of each user's top `count` courses, breaking ties by lowest index.

    Pairs in `barred` are masked out. If a user has too few unmasked courses, the remaining slots score `-inf`.
    """
    count = min(count, len(courses))
    indices = np.empty((len(users), count), dtype=int)
    scores = np.empty((len(users), count))
    chunk_rows = max(MIN_PIECE_ROWS, PIECE_SIZE // max(1, len(courses)))
    for start in range(0, len(users), chunk_rows):
        stop = min(start + chunk_rows, len(users))
        score_matrix = users[start:stop] @ courses.T
        rows = np.arange(stop - start)
        if barred is not None:
            in_chunk = slice(*np.searchsorted(barred[0], [start, stop]))
            score_matrix[barred[0][in_chunk] - start, barred[1][in_chunk]] = -np.inf
        for slot in range(count):
            best = score_matrix.argmax(axis=1)
            indices[start:stop, slot], scores[start:stop, slot] = (
                best,
                score_matrix[rows, best],
            )
            score_matrix[rows, best] = -np.inf
    return indices, scores


def _to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
