"""Detect drift between a stored replica of a table and its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, isnull, shiftright, struct, xxhash64

from offerloom.functions.joins import lookup_table

# Rows are compared in blocks of 2**BLOCK_BITS consecutive ids.
BLOCK_BITS = 10


def find_drifted_rows(replica_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the source row, `drift` type and `stored` values for each unique `id` on which the tables differ.

    `drift` is `changed`, `missed` if the row is absent from the replica, or `deleted` if it is absent from the source,
    in which case all source columns except `id` are null. The tables are first compared by block checksums, which are
    aggregated map-side, so only rows in mismatched blocks are shuffled. Both tables are scanned twice.
    """
    block = shiftright("id", BLOCK_BITS).alias("block")
    checksum_dfs = [
        df.select(block, _row_checksum(df).alias("checksum"))
        for df in (replica_df, source_df)
    ]
    block_diffs_df = (
        checksum_dfs[0]
        .union(checksum_dfs[1])
        .groupBy("block")
        .agg(bit_xor("checksum").alias("difference"))
    )
    mismatched_blocks_df = lookup_table(
        block_diffs_df.where("difference != 0").select("block")
    )
    stored_df, current_df = (
        df.select("id", block, struct(*df.drop("id").columns).alias(struct_name))
        .join(mismatched_blocks_df, "block", "left_semi")
        .drop("block")
        for df, struct_name in ((replica_df, "stored"), (source_df, "current"))
    )
    drift_expr = "CASE WHEN stored IS NULL THEN 'missed' WHEN current IS NULL THEN 'deleted' ELSE 'changed' END AS drift"
    drifted_df = stored_df.join(current_df, "id", "full").where(
        "NOT stored <=> current"
    )
    return drifted_df.selectExpr("id", "current.*", drift_expr, "stored")


def get_affected_values(drifted_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the distinct old and new values of the named columns of `find_drifted_rows`, dropping rows with nulls."""
    old_values_df = drifted_df.select(
        *(col("stored")[name].alias(name) for name in names)
    )
    return old_values_df.union(drifted_df.select(*names)).dropna().distinct()


def _row_checksum(df: DataFrame) -> Column:
    """Hash all columns of a row. `xxhash64` skips nulls, so a null indicator for each column is hashed too."""
    return xxhash64(*df.columns, *map(isnull, df.columns))
