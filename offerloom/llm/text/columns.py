"""Helpers for applying a batch function to a DataFrame's text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from offerloom.llm.text.words import CHUNK_BYTES, chunk_slices


def sanitize_utf8(text: str | Column = "text") -> Column:
    """Replace invalid UTF-8 bytes, which Arrow rejects, and alias the column as `text`."""
    return make_valid_utf8(text).alias("text")


def per_text(
    text: str | Column,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF that returns one result per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, result_type)(sanitize_utf8(text))


def sum_count_arrays(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `count_fn` to `df`, chunked by the size of its `text` column, and sum the resulting arrays of `shape`.

    Each task emits its non-zero cells once and Spark aggregates them, so only one array is collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                counts += count_fn(batch[chunk])
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.flat[nonzero_indices]}
        )

    cell_sums = (
        df.mapInArrow(count_partition, "cell bigint, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[cell_sums["cell"].to_numpy()] = cell_sums["n"].to_numpy()
    return totals
