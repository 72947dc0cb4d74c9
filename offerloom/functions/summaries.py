"""Common DataFrame helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that appear in exactly one of the two DataFrames. Neither may contain duplicates."""
    return (
        before.unionByName(after)
        .groupBy(*before.columns)
        .count()
        .where("count = 1")
        .drop("count")
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def fill_missing_labels(
    report: DataFrame, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Add any missing `labels` to a report with one row per label, using 0 in the `n_` columns and null elsewhere."""
    labels_df = report.sparkSession.createDataFrame(
        pa.table({label_col: pa.array(list(labels), pa.string())})
    )
    metric_cols = report.drop(label_col).columns
    filled = (
        union_all([report, labels_df])
        .groupBy(label_col)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )
    return filled.fillna(0, [name for name in metric_cols if name.startswith("n_")])


def user_shares(users: DataFrame, label_col: str) -> DataFrame:
    """Return the count and share of users per label. Expects one row per user and a low-cardinality label."""
    counts = users.groupBy(label_col).agg(count("*").alias("n_users"))
    return (
        counts.agg(
            collect_list(struct(label_col, "n_users")).alias("counts"),
            F.sum("n_users").alias("total"),
        )
        .select(inline("counts"), "total")
        .selectExpr(label_col, "n_users", "n_users / total AS user_share")
    )
