"""Join helpers for handling data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from offerloom.functions.lineage import materialize
from offerloom.functions.measures import write_with_metrics

ROWS_PER_SALT_BUCKET = 256
MAX_FAN_OUT = 8
BROADCAST_BYTES = 32 << 20

JoinFn = Callable[[DataFrame, DataFrame, str], DataFrame]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table with a flat schema if its size is within `BROADCAST_BYTES`.

    Adaptive query execution (AQE) would only detect this after shuffling the other side of the join, which may be
    the entire text corpus.
    """
    return (
        broadcast(table)
        if is_broadcastable(table.agg(size_in_memory(table)).first()[0])
        else table
    )


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and hint it like `broadcast_if_small`, using the size observed during the write."""
    table, metrics = write_with_metrics(rows, n_bytes=size_in_memory(rows))
    return broadcast(table) if is_broadcastable(metrics["n_bytes"]) else table


def size_in_memory(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the size of `rows` in bytes. Columns must be scalars or numeric arrays."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"8L * coalesce(2 + array_size(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    return expr(
        f"coalesce(sum({' + '.join([f'{8 + 8 * len(rows.columns)}L', *string_sizes, *array_sizes])}), 0)"
    )


def is_broadcastable(n_bytes: int) -> bool:
    """Return whether a table with the given `size_in_memory` is small enough to broadcast."""
    return n_bytes <= BROADCAST_BYTES


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join on `rows`, so that both sides are shuffled.

    Spark estimates size from the source files, ignoring compression and any later explodes, so it could otherwise
    collect a large DataFrame to the driver for broadcast.
    """
    return rows.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in a way that lets AQE split hot keys across tasks.

    Spark only splits a skewed join if it shuffles both sides for that join, and it skips the shuffle for a side that
    was just grouped by the join key. Adding the key's hash to the join keys forces that shuffle. A small enough side
    is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_digest", key_hash).join(
        right.withColumn("_digest", key_hash), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match. Hot keys are split as in `skew_join`."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out, using an explicit partition count so AQE cannot coalesce small partitions."""
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, stripe_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Perform a salted many-to-many inner join, for outputs that are much larger than the inputs.

    AQE detects skew from input size, so it misses a key whose few thousand rows per side join into millions. Rows of
    such hot keys, including exact duplicates, are assigned to salt buckets (stripes) on both sides, and each pair of
    a left and a right bucket (a tile) is shuffled independently. Both inputs are read up to three times.
    """
    n_partitions = _get_shuffle_partitions(left)
    tagged_keys = left.selectExpr(key, "true AS is_left").unionByName(
        right.selectExpr(key, "false AS is_left")
    )
    bucket_counts = (
        f"least(ceil({side} / {stripe_rows}), {n_partitions}) AS {side}_stripes"
        for side in ("_left", "_right")
    )
    hot_keys, metrics = write_with_metrics(
        tagged_keys.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            expr("count_if(is_left) AS _left"), expr("count_if(NOT is_left) AS _right")
        )
        .where(f"double(_left) * _right > {stripe_rows**2}")
        .selectExpr(key, *bucket_counts)
    )
    if not metrics["n_rows"]:
        return left.join(right, key)
    tile_keys = [key, "_left", "_right"]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        # The salt is nondeterministic. Materialize it so that a task retry cannot move a row to another bucket.
        salt = expr(
            f"pmod(xxhash64(monotonically_increasing_id()), {salt_col}_stripes)"
        )
        salted = materialize(rows.join(hot_keys, key).withColumn(salt_col, salt))
        other_salts = (
            f"explode(sequence(0L, {other_salt_col}_stripes - 1)) AS {other_salt_col}"
        )
        return spread(
            salted.selectExpr(*rows.columns, salt_col, other_salts), *tile_keys
        )

    tiled = (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), tile_keys)
        .drop("_left", "_right")
    )
    return left.join(hot_keys, key, "left_anti").join(right, key).unionByName(tiled)


def choose_join_strategy(rows: DataFrame, key: str) -> JoinFn:
    """Pick the inner join for `rows` or any subset: `tiled_join` if a key exceeds `MAX_FAN_OUT`, else `skew_join`.

    Using `skew_join` avoids the key count that `tiled_join` runs on the other side, which may be far more expensive.
    """
    hot_keys = (
        rows.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .where(f"count > {MAX_FAN_OUT}")
    )
    return skew_join if hot_keys.isEmpty() else tiled_join


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
