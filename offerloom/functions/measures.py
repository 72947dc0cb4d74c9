"""Metrics collected during a write, without an extra pass over the data.

Spark counts each task in a job's final stage only once, regardless of retries. Metrics observed just before the
write are therefore exact even when executors are lost, unlike metrics observed before a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, expr

from offerloom.functions.lineage import materialize

Metrics = dict[str, Any]


def write_with_metrics[T](
    rows: DataFrame, write: Callable[[DataFrame], T] = materialize, **aggregates: Column
) -> tuple[T, Metrics]:
    """Call `write` on `rows` and return its result, along with `n_rows` and the `aggregates` from the same pass.

    `write` must write all rows in its first action. Distinct aggregates are not supported.
    """
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    result = write(rows.observe(observation, count("*").alias("n_rows"), *metric_cols))
    return result, observation.get


def conditional_counts(conditions: Mapping[str, str]) -> dict[str, Column]:
    """Build aggregates for `write_with_metrics` that count the rows matching each named SQL condition."""
    return {
        name: expr(f"count_if({condition})") for name, condition in conditions.items()
    }


def discard(rows: DataFrame) -> None:
    """Force evaluation of `rows` by writing to the no-op sink."""
    rows.write.format("noop").mode("append").save()
