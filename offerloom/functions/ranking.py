"""Ranking and row numbering that avoid sorting a whole table or skewed group in a single task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
)

from offerloom.functions.joins import null_safe_join
from offerloom.functions.lineage import materialize

Order = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `n` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def weighted_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight_col: str,
    rank_col: str,
) -> DataFrame:
    """Replace `weight_col` with `rank_col`, defined as 1 plus the total weight of the preceding rows in the group.

    `order_by` must have no ties. Rows are range-partitioned, so a large group spans several partitions. Each partition
    is ranked independently, and a group that continues from earlier partitions is then offset by its weight in those.
    """

    def sum_preceding_weights(
        partition_cols: Sequence[str], sort_cols: Order
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(weight_col).over(window) - col(weight_col)

    range_keys = [*group_cols, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*range_keys).agg(
        F.sum(weight_col).alias(weight_col)
    )
    offsets = materialize(
        subtotals.select(
            *range_keys, sum_preceding_weights(group_cols, ["_range"]).alias("_carried")
        ).where("_carried > 0")
    )
    ranked = null_safe_join(
        partitioned.withColumn(
            "_in_range", sum_preceding_weights(range_keys, order_by)
        ),
        offsets,
        range_keys,
        "left",
    )
    return ranked.selectExpr(
        *df.drop(weight_col).columns,
        f"1 + _in_range + coalesce(_carried, 0) AS {rank_col}",
    )


def top_by_mean_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the rows whose `mean_rank` is at most `limit`, where tied rows get the average of their positions.

    The mean rank is never less than `rank()`, so filtering on `rank()` first lets Spark prune before the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    max_rank = count("*").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_first_of_tie", rank().over(window))
        .where(f"_first_of_tie <= {limit}")
        .withColumn("mean_rank", (col("_first_of_tie") + max_rank) / 2)
        .where(f"mean_rank <= {limit}")
        .drop("_first_of_tie")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based row index and return the result with its row count. `order_by` must have no ties.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = [0, *itertools.accumulate(size for _, _, size in partition_stats)]
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _, _ in partition_stats], pa.int32()
            ),
            "_shift": pa.array(
                [
                    start - min_id
                    for start, (_, min_id, _) in zip(starts, partition_stats)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = partitioned.join(df.sparkSession.createDataFrame(offsets), "_range")
    return (
        with_offsets.selectExpr(*df.columns, f"_serial + _shift AS {index_col}"),
        starts[-1],
    )
