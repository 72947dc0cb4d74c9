"""Parquet directories bucketed and sorted by a key, so that joins and aggregations on that key need no shuffle.

Spark only gets bucketing metadata from a catalog, so a directory is registered as an external table just long enough to
write it or plan its scan. Dropping the table leaves the files intact, and no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketSpec:
    """Hash-partitions rows by `key` into `count` buckets. Tables with the same spec are co-partitioned."""

    key: str
    count: int

    def write(self, df: DataFrame, folder: str) -> None:
        """Write one sorted file per bucket to a new directory. All rows with the same key go through one task."""
        self.write_in_place(df.repartition(self.count, self.key), folder)

    def write_in_place(self, df: DataFrame, folder: str) -> None:
        """Write to a new directory without a shuffle. Each task writes a file per bucket, so should hold only a few."""
        with _temp_table_name(df.sparkSession) as table_name:
            df.write.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=folder
            )

    def merge(
        self,
        existing_df: DataFrame,
        new_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> None:
        """Apply `merge_fn` to the union of `existing_df` (from `read`) and `new_df`, and write to a new directory.

        Only the new rows are shuffled, provided that every grouping and window in `merge_fn` includes the bucket key.
        """
        repartitioned_df = new_df.select(*existing_df.columns).repartition(
            self.count, self.key
        )
        self.write_in_place(
            merge_fn(existing_df.union(repartitioned_df)).select(*existing_df.columns),
            folder,
        )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a directory created by `write`, exposing its bucketing to the query planner."""
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {folder!r}"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
