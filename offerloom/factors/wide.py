"""ALS half rounds solved with `conjugate` gradients as Spark jobs, for models with many factors.

If the course vectors can be broadcast, the pairs stay grouped in baskets and each step is one pass that sums a vector
per course. Otherwise, a single join gathers the vectors of each id's neighbours on the other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from offerloom.config import ModelSettings
from offerloom.factors import algebra, conjugate, tasks
from offerloom.factors.model import VECTOR_SCHEMA
from offerloom.factors.moments import gram_matrix
from offerloom.functions.arrays import array_sum
from offerloom.functions.measures import write_with_metrics

# Maximum neighbour vectors collected into one row. Ids with more justify full normal equations, summed with salting.
MAX_PARTNERS = 1024
STRIPE_PARTNERS = 32_768


def update_course_vectors(
    baskets: DataFrame,
    n_partitions: int,
    ids: np.ndarray,
    courses: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Return the course vectors after one more round over `baskets`, each weighted by its user `count`.

    `n_partitions` is the partition count of `baskets`. User vectors are cached across the steps of the round; if an
    executor is lost, its partitions are recomputed.
    """
    sc = baskets.sparkSession.sparkContext
    num_factors = settings.num_factors
    courses_bc = sc.broadcast((ids, courses))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = tasks.make_user_solver(courses_bc.value[1], settings)
        for chunk in algebra.pieces(batches, num_factors):
            indices = algebra.to_sparse_indices(chunk["basket"], courses_bc.value[0])
            arrays = (
                solve(indices, chunk.num_rows),
                chunk["count"].to_numpy(),
                np.int32(indices),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["users", "counts", "cells"]
            )

    solved = baskets.mapInArrow(
        solve_partition, "users binary, counts binary, cells binary"
    ).persist()

    def run_pass(vectors: np.ndarray, offset: float = 0) -> list[np.ndarray]:
        """Run `conjugate.accumulate_pair_sums` over all users, and compute their Gram matrix if `offset` is nonzero."""
        vectors_bc = sc.broadcast(vectors)
        shape = len(vectors) + num_factors, num_factors
        sums = array_sum(
            solved,
            lambda batch: _compute_pair_sums_and_gram(batch, vectors_bc.value, offset),
            shape,
            n_partitions,
        )
        vectors_bc.destroy()
        return np.split(sums, [len(vectors)])

    try:
        pair_residual, gram = run_pass(-settings.alpha * courses, 1 + settings.alpha)
        return conjugate.run_conjugate_gradient(
            courses,
            pair_residual,
            gram,
            lambda directions: run_pass(directions)[0],
            settings,
        )
    finally:
        solved.unpersist()
        courses_bc.destroy()


def solve_side(
    pairs: DataFrame,
    side: str,
    other_side: str,
    fixed_vectors: DataFrame,
    settings: ModelSettings,
) -> DataFrame:
    """Solve for the vector of each id in the `side` column, given `fixed_vectors` for the `other_side` column."""
    num_factors = settings.num_factors
    whitening = conjugate.whitening_matrix(
        gram_matrix(fixed_vectors, settings.num_factors), settings
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = (
                algebra.to_matrix(batch["basket"].flatten(), num_factors) @ whitening
            )
            sizes = batch["basket"].value_lengths().to_numpy()
            vectors = conjugate.solve_baskets(
                whitened, np.arange(len(whitened)), sizes, settings.alpha
            )
            yield algebra.to_record_batch(batch[side], vectors @ whitening.T)

    def join_fixed_vectors(df: DataFrame) -> DataFrame:
        return df.join(fixed_vectors.withColumnRenamed("id", other_side), other_side)

    skewed_keys, metrics = write_with_metrics(
        pairs.groupBy(side).count().where(f"count > {MAX_PARTNERS}")
    )
    grouped = join_fixed_vectors(pairs.join(skewed_keys, side, "left_anti")).groupBy(
        side
    )
    solved = grouped.agg(collect_list("factors").alias("basket")).mapInArrow(
        solve_partition, VECTOR_SCHEMA
    )
    if not metrics["n_rows"]:
        return solved
    salt_expr = (
        f"pmod(xxhash64({other_side}), ceil(count / {STRIPE_PARTNERS})) AS stripe"
    )
    salted = join_fixed_vectors(pairs.join(skewed_keys, side)).selectExpr(
        f"{side} AS id", salt_expr, "factors"
    )
    return solved.union(_solve_salted(salted, whitening, settings))


def _solve_salted(
    salted: DataFrame, whitening: np.ndarray, settings: ModelSettings
) -> DataFrame:
    num_factors = settings.num_factors
    alpha = settings.alpha

    def build_partial_system(group: pa.Table) -> pa.Table:
        whitened = algebra.to_matrix(group["factors"], num_factors) @ whitening
        terms = np.vstack(
            [alpha * whitened.T @ whitened, (1 + alpha) * whitened.sum(axis=0)]
        ).ravel()
        return pa.table(
            {
                "id": pa.repeat(group["id"][0], len(terms)),
                "place": np.arange(len(terms)),
                "term": terms,
            }
        )

    def solve_system(entries: pa.Table) -> pa.Table:
        system = entries.sort_by("place")["term"].to_numpy().reshape(-1, num_factors)
        vector = whitening @ np.linalg.solve(
            np.eye(num_factors) + system[:-1], system[-1]
        )
        return pa.table(
            algebra.to_record_batch(entries["id"].to_numpy()[:1], vector[None])
        )

    terms = salted.groupBy("id", "stripe").applyInArrow(
        build_partial_system, "id bigint, place bigint, term double"
    )
    return (
        terms.groupBy("id", "place")
        .agg(F.sum("term").alias("term"))
        .groupBy("id")
        .applyInArrow(solve_system, VECTOR_SCHEMA)
    )


def _compute_pair_sums_and_gram(
    batch: pa.RecordBatch, vectors: np.ndarray, offset: float
) -> np.ndarray:
    num_factors = vectors.shape[1]
    sums = np.zeros_like(vectors)
    gram = np.zeros((num_factors, num_factors))
    for serialized_users, serialized_counts, serialized_indices in zip(*batch.columns):
        users = np.frombuffer(serialized_users.as_buffer()).reshape(-1, num_factors)
        counts = np.frombuffer(serialized_counts.as_buffer(), np.int64)
        indices = np.frombuffer(serialized_indices.as_buffer(), np.int32).reshape(2, -1)
        conjugate.accumulate_pair_sums(sums, users, counts, indices, vectors, offset)
        if offset:
            gram += users.T * counts @ users
    return np.vstack([sums, gram])
