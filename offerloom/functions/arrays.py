"""Tree aggregation of NumPy arrays over a DataFrame, for iterative algorithms that make many passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Partial sums are merged on the executors until their total size is within this limit, or only one remains.
COLLECT_BYTES = 32 << 20
FAN_IN = 32

BatchArrayFn = Callable[[pa.RecordBatch], np.ndarray]


def array_sum(
    df: DataFrame,
    term: BatchArrayFn,
    shape: tuple[int, ...],
    n_partitions: int | None = None,
) -> np.ndarray:
    """Apply `term` to each record batch of `df` and sum the resulting arrays of the given `shape`.

    Each task emits one array and receives at most `FAN_IN`. Pass `n_partitions` to avoid querying the partition count.
    """
    n_partials = n_partitions or df.rdd.getNumPartitions()
    partial_sums = df.mapInArrow(partial(_sum_partition, term, shape), "numbers binary")
    while n_partials > 1 and 8 * math.prod(shape) * n_partials > COLLECT_BYTES:
        n_partials = math.ceil(n_partials / FAN_IN)
        repartitioned = partial_sums.withColumn(
            "adder", spark_partition_id() % n_partials
        ).repartitionById(n_partials, "adder")
        partial_sums = repartitioned.mapInArrow(
            partial(_sum_partition, partial(_sum_serialized_arrays, shape), shape),
            "numbers binary",
        )
    return sum(
        (
            np.frombuffer(serialized).reshape(shape)
            for (serialized,) in partial_sums.collect()
        ),
        np.zeros(shape),
    )


def _sum_partition(
    term: BatchArrayFn, shape: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(shape)
    for batch in batches:
        total += term(batch)
    yield pa.record_batch({"numbers": [total.tobytes()]})


def _sum_serialized_arrays(shape: tuple[int, ...], batch: pa.RecordBatch) -> np.ndarray:
    return sum(
        np.frombuffer(serialized.as_buffer()).reshape(shape)
        for serialized in batch["numbers"]
    )
