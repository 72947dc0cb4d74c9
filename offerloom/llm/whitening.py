"""PCA whitening: center embeddings, project them onto their principal components, and scale to unit variance.

The centered rows are packed into blocks once and cached. Each Lanczos iteration is then one shuffle-free pass over the
blocks, in which each task returns a single vector. One Lanczos run takes at most one pass per dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col

from offerloom.functions.arrays import array_sum
from offerloom.llm.lanczos import leading_singular_vectors

BLOCK_BYTES = 1 << 20
MIN_BYTES_PER_TASK = 1 << 20
MAX_BYTES_PER_TASK = 128 << 20


class CompensatedMean(NamedTuple):
    """A mean stored as a `rough` estimate plus a `correction`, so centering stays precise far from the origin."""

    rough: np.ndarray
    correction: np.ndarray

    def rows(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the valid vectors as a centered matrix, along with their indices in `vectors`."""
        dimension = len(self.rough)
        indices = np.flatnonzero(
            pc.list_value_length(vectors).fill_null(-1).to_numpy() == dimension
        )
        flat_values = (
            vectors.take(indices).flatten().to_numpy(zero_copy_only=False).astype(float)
        )
        matrix = flat_values.reshape(len(indices), dimension)
        is_finite = np.isfinite(matrix).all(axis=1)
        return matrix[is_finite] - self.rough - self.correction, indices[is_finite]


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on `n_vectors` vectors.

    `components` holds one unit vector per row, sorted by descending population standard deviation (`deviations`).
    """

    n_vectors: int
    centre: CompensatedMean
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / (self.total_variance or 1)

    def transform(self, column: str | Column = "embedding") -> Column:
        """Whiten each vector into an array of one double per component, or null if fitting would have excluded it."""

        def whiten(vectors: pa.Array) -> pa.Array:
            centered, valid_indices = self.centre.rows(vectors)
            is_valid = np.isin(np.arange(len(vectors)), valid_indices)
            offsets = pa.array(
                np.append(0, np.cumsum(is_valid)) * len(self.components), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, self._project(centered).ravel(), mask=pa.array(~is_valid)
            )

        return arrow_udf(whiten, "array<double>")(column)

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance matrix and the identity matrix."""
        n_components = len(self.components)

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            whitened = self._project(self.centre.rows(batch[0])[0])
            augmented = np.column_stack([whitened, np.ones(len(whitened))])
            return augmented.T @ augmented

        gram_matrix = array_sum(
            df.select(column), compute_gram_matrix, (n_components + 1, n_components + 1)
        )
        moments = gram_matrix[:-1] / max(gram_matrix[-1, -1], 1)
        covariance = moments[:, :-1] - np.outer(moments[:, -1], moments[:, -1])
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))

    def _project(self, centered: np.ndarray) -> np.ndarray:
        return centered @ self.components.T / self.deviations


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding", seed: int = 0
) -> WhiteningModel:
    """Fit a whitening model on the top principal components of a numeric array column. Scans `df` several times.

    Vectors are excluded if they are null or empty, contain a null or non-finite value, or do not have the most common
    length (the largest on ties). Duplicate rows are all counted. Zero-variance components cannot be whitened, so empty
    or low-rank input yields fewer than `n_components`. Components with equal variance form an arbitrary orthonormal
    basis of their subspace. Signs are chosen so that each component's largest-magnitude entry is positive.
    """
    if n_components < 1:
        raise ValueError(f"at least one component is needed, not {n_components}")
    vectors_df = df.select(col(column).alias("vector"))
    dimension = _most_common_length(vectors_df)
    n_vectors, approx_mean = _compute_mean(vectors_df, np.zeros(dimension))
    mean = CompensatedMean(approx_mean, _compute_mean(vectors_df, approx_mean)[1])
    if not (n_vectors and dimension):
        return WhiteningModel(0, mean, np.zeros((0, dimension)), np.zeros(0), 0.0)

    n_bytes = 8 * n_vectors * dimension
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_cores, math.ceil(n_bytes / MIN_BYTES_PER_TASK)),
        math.ceil(n_bytes / MAX_BYTES_PER_TASK),
    )
    blocks_df = (
        vectors_df.coalesce(n_tasks)
        .mapInArrow(
            lambda batches: _pack_centered_blocks(batches, mean), "block binary"
        )
        .persist()
    )

    def compute_products(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        sums = array_sum(
            blocks_df,
            lambda batch: _block_products(batch, coefficients),
            (1 + dimension,),
            n_tasks,
        )
        return sums[0], sums[1:]

    try:
        (squared_norm,) = array_sum(blocks_df, _squared_norm, (1,), n_tasks)
        singular_values, components = leading_singular_vectors(
            compute_products, dimension, squared_norm, n_components, seed
        )
    finally:
        blocks_df.unpersist()
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return WhiteningModel(
        n_vectors,
        mean,
        signs * components,
        singular_values / math.sqrt(n_vectors),
        squared_norm / n_vectors,
    )


def _most_common_length(vectors_df: DataFrame) -> int:
    finite_df = vectors_df.where(
        "forall(vector, entry -> abs(double(entry)) < double('Infinity'))"
    )
    length_counts_df = (
        finite_df.groupBy(array_size("vector").alias("length"))
        .count()
        .where("length > 0")
    )
    return length_counts_df.selectExpr(
        "coalesce(max_by(length, struct(count, length)), 0)"
    ).first()[0]


def _compute_mean(vectors_df: DataFrame, origin: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the number of valid vectors and their mean relative to `origin`."""

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        shifted, _ = CompensatedMean(origin, np.zeros_like(origin)).rows(
            batch["vector"]
        )
        return np.append(len(shifted), shifted.sum(axis=0))

    sums = array_sum(vectors_df, count_and_sum, (1 + len(origin),))
    return int(sums[0]), sums[1:] / max(sums[0], 1)


def _pack_centered_blocks(
    batches: Iterator[pa.RecordBatch], mean: CompensatedMean
) -> Iterator[pa.RecordBatch]:
    rows_per_block = math.ceil(BLOCK_BYTES / mean.rough.nbytes)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            yield pa.record_batch(
                {
                    "block": [
                        mean.rows(batch["vector"].slice(start, rows_per_block))[
                            0
                        ].tobytes()
                    ]
                }
            )


def _block_products(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    sums = np.zeros(1 + len(coefficients))
    for packed_block in batch["block"]:
        block = np.frombuffer(packed_block.as_buffer()).reshape(-1, len(coefficients))
        projection = block @ coefficients
        sums += np.append(projection @ projection, block.T @ projection)
    return sums


def _squared_norm(batch: pa.RecordBatch) -> np.ndarray:
    return np.sum(
        [
            np.square(np.frombuffer(packed_block.as_buffer())).sum()
            for packed_block in batch["block"]
        ]
    )
