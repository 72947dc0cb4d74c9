"""Joins that apply lookup results to a corpus with minimal shuffling of its texts, and deterministic sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from offerloom.functions.draws import random_index
from offerloom.functions.joins import is_broadcastable, size_in_memory
from offerloom.functions.measures import write_with_metrics

# Key sets too large to broadcast use a Bloom filter of at most this many 64-bit words, as long as it stays selective.
SIEVE_WORDS = 1 << 20
MAX_KEYS_PER_WORD = 16


def row_key() -> Column:
    """Return a hash of `doc_id` and `text`, which distinguishes documents even when ids are null or duplicated."""
    return xxhash64("doc_id", "text")


def deterministic_uniform(seed: int, purpose: str, *key_cols: str | Column) -> Column:
    """Return a uniform value in (0, 1) that is the same for equal `key_cols`, including across task retries."""
    n_buckets = 1 << 52
    return (random_index(n_buckets, seed, purpose, *key_cols) + 0.5) / n_buckets


def sample_texts(df: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample the rows of at most `count` distinct non-null texts. Only the random keys are shuffled and sorted."""
    df = df.where("text IS NOT NULL")
    sample_key = deterministic_uniform(seed, "sample", "text")
    smallest_keys = (
        df.select(sample_key.alias("lot")).distinct().orderBy("lot").limit(count)
    )
    return df.where(sample_key <= (smallest_keys.agg(F.max("lot")).first()[0] or 0))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def semi_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in the single-column `keys_df`."""
    return _broadcast_or_bloom_join(df, key, keys_df.distinct(), "left_semi")


def anti_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is null or not in the single-column `keys_df`."""
    return _broadcast_or_bloom_join(df, key, keys_df.distinct(), "left_anti")


def left_join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join on `key` and the first column of `lookup_df`, which must be unique, and append its other columns."""
    return _broadcast_or_bloom_join(df, key, lookup_df, "left")


def _broadcast_or_bloom_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Broadcast the lookup table if its measured size is small. Otherwise shuffle only the rows that may match."""
    name = unique_column_name(df, "key")
    value_fields = lookup_df.schema[1:]
    lookup_df = lookup_df.toDF(name, *value_fields.names)
    table, metrics = write_with_metrics(lookup_df, n_bytes=size_in_memory(lookup_df))

    def join_on_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df, key == col(name), how).drop(name)

    if is_broadcastable(metrics["n_bytes"]):
        return join_on_key(df, broadcast(table))
    if metrics["n_rows"] > MAX_KEYS_PER_WORD * SIEVE_WORDS:
        return join_on_key(df, table)
    candidates, unmatched = _split_by_bloom_filter(
        df, key, table.select(name), min(SIEVE_WORDS, 1 + metrics["n_rows"] // 4)
    )
    if how == "left_semi":
        return join_on_key(candidates, table)
    return join_on_key(candidates, table).union(
        unmatched.select(
            "*", *(lit(None).cast(field.dataType) for field in value_fields)
        )
    )


def _split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches of `keys_df` and definite non-matches. Each key sets four bits of one word."""
    index_col = unique_column_name(df, "number")
    word_col = unique_column_name(df, "word")

    def hash_to_index_and_mask(value: Column) -> tuple[Column, Column]:
        digest = xxhash64(value.cast("string"))
        bits = (
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(digest, lit(bit)))
            for bit in range(4)
        )
        return pmod(digest, n_words), reduce(Column.bitwiseOR, bits)

    word_index, bitmask = hash_to_index_and_mask(keys_df[0])
    bloom_filter = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(bitmask).alias(word_col)
    )
    word_index, bitmask = hash_to_index_and_mask(key)
    probed = df.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    may_match = col(word_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(may_match).drop(index_col, word_col), probed.where(
        ~may_match
    ).drop(index_col, word_col)
