"""Parquet tables with atomic, exactly-once, multi-table commits.

Spark's own overwrite deletes before it writes, and its append exposes files as they are written. Every write here
therefore goes to a new folder, and a small numbered commit file then lists the folders that make up each table. An
interrupted job leaves only unreferenced folders. A commit also stores idempotency markers (`marks`), which let a
restarted job skip completed work. Nothing is deleted unless `clean_up` is called. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, regexp_like, sha2, when
from pyspark.sql.types import StructField, StructType

from offerloom.functions.joins import null_safe_join
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.summaries import union_all
from offerloom.sources.files import HadoopDirectory
from offerloom.sources.schemas import COUNT, FLAG, conform_to_schema, create_empty_df

MAX_FOLDERS = 16
_SAFE_NAME_PATTERN = r"\A[a-z0-9.-]{1,40}"
_REVISION_FIELDS = (StructField("_revision", COUNT), StructField("_removed", FLAG))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, with either a non-null upsert `key` or a string partition column (`split_by`)."""

    schema: StructType
    key: Sequence[str] = ()
    split_by: str | None = None


class TableSet:
    """A group of tables that share a root folder and a commit log."""

    def __init__(
        self, spark: SparkSession, folder: str, layouts: Mapping[str, TableSpec]
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layouts = layouts
        self._commits = HadoopDirectory(spark, f"{self.folder}/_commits")
        self._own_folders: set[str] = set()
        self._own_commits: list[int] = []

    def current(self) -> Commit:
        """Return a snapshot of all tables as of the latest commit."""
        latest_file = self._commits.last_name("*.json")
        return self._commit(
            int(latest_file.removesuffix(".json")) if latest_file else 0
        )

    def previous(self) -> Commit:
        """Return a snapshot of all tables as they were before the latest commit."""
        return self._commit(self.current().number - 1)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit. The result is empty if the table was never written."""
        return self.current().read(name)

    def is_done(self, mark: str, step: int = 0) -> bool:
        """Return whether the idempotency marker `mark` has been committed at `step` or later."""
        return self.current().marks.get(mark, -1) >= step

    @contextmanager
    def change(self, mark: str | None = None, step: int = 0) -> Iterator[PendingCommit]:
        """Open a transaction that commits when the `with` block exits, unless the block raises."""
        txn = PendingCommit(**vars(self.current()))
        txn.number += 1
        yield txn
        if mark is not None:
            txn.marks[mark] = step
        manifest = {
            name: value for name, value in vars(txn).items() if name != "tables"
        }
        self._commits.create_json(_commit_file_name(txn.number), manifest)
        self._own_commits.append(txn.number)

    def new_folder(self, name: str, number: int) -> str:
        """Allocate a unique data folder, relative to the root folder, for table `name` in commit `number`."""
        folder = f"{name}/{number:06d}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the two latest commits, for a retention job to delete between runs."""
        used_folders = self._used_folders()
        all_folders = (
            f"{name}/{entry}"
            for name in self.layouts
            for entry in HadoopDirectory(self.spark, f"{self.folder}/{name}").names()
        )
        return [
            f"{self.folder}/{folder}"
            for folder in all_folders
            if folder not in used_folders
        ]

    def clean_up(self) -> None:
        """Delete the commits and folders written by this instance that the two latest commits do not need."""
        for folder in self._own_folders - self._used_folders():
            HadoopDirectory(self.spark, self.folder).remove(folder)
            self._own_folders.remove(folder)
        while len(self._own_commits) > 2:
            self._commits.remove(_commit_file_name(self._own_commits.pop(0)))

    def _used_folders(self) -> set[str]:
        current = self.current()
        return {
            folder.split("/part=")[0]
            for commit in (current, self._commit(current.number - 1))
            for folders in (*commit.folders.values(), *commit.revisions.values())
            for folder in folders
        }

    def _commit(self, number: int) -> Commit:
        if number < 1:
            return Commit(self)
        return Commit(self, **self._commits.read_json(_commit_file_name(number)))


@dataclass
class Commit:
    """A snapshot of a table set.

    For each table it tracks the base data `folders`, the upsert deltas merged on read (`revisions`) and the number of
    `appends`. `notes` holds metadata that must be committed atomically with the tables, such as training progress.
    """

    tables: TableSet
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    revisions: dict[str, list[str]] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        """Return whether anything has been written to a table."""
        return bool(self.folders.get(name))

    def read(self, name: str) -> DataFrame:
        """Read a table as of this commit. Later writes do not affect the returned DataFrame."""
        spec = self.tables.layouts[name]
        base_df = self._scan(self.folders.get(name, []), spec.schema)
        if not self.revisions.get(name):
            return base_df
        delta_df = self._scan(
            self.revisions[name], StructType([*spec.schema, *_REVISION_FIELDS])
        )
        recency_rank = rank().over(
            Window.partitionBy(*spec.key).orderBy(desc("_revision"))
        )
        latest_df = (
            delta_df.withColumn("_age", recency_rank).where("_age = 1")
            if len(self.revisions[name]) > 1
            else delta_df
        )
        unchanged_df = base_df.join(
            delta_df.select(*spec.key), list(spec.key), "left_anti"
        )
        return (
            latest_df.where("NOT _removed")
            .select(*spec.schema.names)
            .unionByName(unchanged_df)
        )

    def read_since(self, name: str, number: int) -> DataFrame:
        """Read the rows appended to a partitioned table in commit `number` or later."""
        recent_folders = [
            folder
            for folder in self.folders.get(name, [])
            if int(re.search(r"/(\d+)-", folder)[1]) >= number
        ]
        return self._scan(recent_folders, self.tables.layouts[name].schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.tables.spark
        if not folders:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            *(f"{self.tables.folder}/{folder}" for folder in folders)
        )


class PendingCommit(Commit):
    """An open transaction. It reads its own writes, which are invisible to other readers until it commits."""

    def replace(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Overwrite a table with `df` and return the written rows. For `part`, see `append`."""
        self.folders[name] = self._write(name, self._conformed(name, df), part)
        self.revisions.pop(name, None)
        self.appends.pop(name, None)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the written rows by table name."""
        written_dfs = run_concurrently(
            self.tables.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def append(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append `df` to a table without a key and return the written rows.

        If all rows have the same `split_by` value, passing it as `part` avoids sorting them into partitions.
        """
        spec = self.tables.layouts[name]
        new_folders = self._write(name, self._conformed(name, df), part)
        self.folders[name] = [*self.folders.get(name, []), *new_folders]
        if spec.split_by is None:
            self._merge_recent_appends(name)
        return self._scan(new_folders, spec.schema)

    def append_unseen(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        among: Column | str = "true",
    ) -> DataFrame:
        """Append the rows of `df` that match no existing row on `key_columns`, and return the written rows.

        The table is first semi-joined to `df`, so it is scanned but not shuffled when `df` is small. `among` is a
        predicate that all matching rows must be known to satisfy; it lets the scan skip files.
        """
        if self.has(name):
            df = materialize(df)
            existing_keys_df = self.read(name).where(among).select(*key_columns)
            matched_keys_df = null_safe_join(
                existing_keys_df, df.select(*key_columns), key_columns, "left_semi"
            )
            df = null_safe_join(df, matched_keys_df, key_columns, "left_anti")
        return self.append(name, df)

    def upsert(
        self, name: str, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows with the same key, and delete any other keys in `removed`.

        Only deltas are written, until enough have accumulated to be worth compacting into the base table.
        """
        if not self.has(name):
            self.replace(name, df)
            return
        if len(self.revisions.get(name, [])) + 1 >= MAX_FOLDERS:
            self.replace(name, self.read(name))
        change_dfs = [self._conformed(name, df).withColumn("_removed", lit(False))]
        if removed is not None:
            change_dfs.append(
                removed.selectExpr(*self.tables.layouts[name].key, "true AS _removed")
            )
        delta_folders = self.revisions.get(name, [])
        delta_df = union_all(change_dfs).withColumn(
            "_revision", lit(len(delta_folders)).cast(COUNT)
        )
        self.revisions[name] = [*delta_folders, *self._write(name, delta_df)]

    def drop_part(self, name: str, value: str) -> None:
        """Drop the partition whose `split_by` column is exactly `value`, without rewriting the others."""
        part = _partition_name_for_value(value)
        self.folders[name] = [
            folder
            for folder in self.folders.get(name, [])
            if not folder.endswith(f"/part={part}")
        ]

    def _merge_recent_appends(self, name: str) -> None:
        """Compact appends in tiers of `MAX_FOLDERS` folders each, so that old rows are rarely rewritten."""
        count = self.appends[name] = self.appends.get(name, 0) + 1
        while count % MAX_FOLDERS == 0:
            recent_df = self._scan(
                self.folders[name][-MAX_FOLDERS:], self.tables.layouts[name].schema
            )
            self.folders[name][-MAX_FOLDERS:] = self._write(name, recent_df)
            count //= MAX_FOLDERS

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.tables.layouts[name].schema, name)

    def _write(self, name: str, df: DataFrame, value: str | None = None) -> list[str]:
        folder = self.tables.new_folder(name, self.number)
        path = f"{self.tables.folder}/{folder}"
        partition_column = self.tables.layouts[name].split_by
        if partition_column is None:
            df.write.parquet(path)
            return [folder]
        if value is not None:
            df.write.parquet(f"{path}/part={_partition_name_for_value(value)}")
            return [f"{folder}/part={_partition_name_for_value(value)}"]
        df.withColumn("part", _partition_name_expr(partition_column)).write.partitionBy(
            "part"
        ).parquet(path)
        return [
            f"{folder}/{part}"
            for part in HadoopDirectory(self.tables.spark, path).names("part=*")
        ]


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _partition_name_for_value(value: str) -> str:
    """Return the partition name for a single value, matching `_partition_name_expr`."""
    return (
        value
        if re.fullmatch(_SAFE_NAME_PATTERN, value)
        else hashlib.sha256(value.encode()).hexdigest()
    )


def _partition_name_expr(column: str) -> Column:
    """Return the value if it is a safe folder name, otherwise its SHA-256 hash. The rows keep the original value."""
    return when(
        regexp_like(column, lit(_SAFE_NAME_PATTERN + r"\z")), col(column)
    ).otherwise(sha2(column, 256))
