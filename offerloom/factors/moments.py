"""Aggregations and UDFs over a vector column, including the moments defined in `algebra`."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from offerloom.factors.algebra import to_matrix
from offerloom.functions.arrays import array_sum


def sum_moments(num_factors: int) -> Column:
    """Return an aggregate expression that sums the moments of the `factors` column into an array."""
    components = [f"factors[{i}]" for i in range(num_factors)]
    products = [
        " * ".join(pair)
        for pair in itertools.combinations_with_replacement(components, 2)
    ]
    sums = (f"coalesce(sum({moment}), 0D)" for moment in [*products, *components])
    return expr(f"array({', '.join(sums)})")


def total_moments(vectors: DataFrame, num_factors: int) -> np.ndarray:
    """Sum the moments of all vectors and collect the result to the driver."""
    return np.array(vectors.agg(sum_moments(num_factors)).first()[0])


def gram_matrix(vectors: DataFrame, num_factors: int) -> np.ndarray:
    """Compute the Gram matrix (the sum of outer products) of all vectors, for any number of factors."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["factors"], num_factors)
        return matrix.T @ matrix

    return array_sum(
        vectors.select("factors"), compute_batch_gram, (num_factors, num_factors)
    )


def map_vectors(func: Callable[[np.ndarray], np.ndarray], num_factors: int) -> Column:
    """Apply `func` to the `factors` column as an Arrow UDF. It takes a matrix and returns one value per row."""

    def apply_to_batch(factors: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(factors, num_factors)))

    return arrow_udf(apply_to_batch, "double")("factors")
