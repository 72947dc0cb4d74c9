"""Hash-based pseudorandom values that are deterministic across task retries and input orderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def seeded_hash(seed: int, namespace: str, *key_cols: str | Column) -> Column:
    """Return a uniform 64-bit hash of `key_cols`. Different seeds and namespaces give independent values."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def random_index(
    size: int | Column, seed: int, namespace: str, *key_cols: str | Column
) -> Column:
    """Return a uniformly distributed integer from 0 to `size - 1`."""
    return pmod(seeded_hash(seed, namespace, *key_cols), lit(size))
