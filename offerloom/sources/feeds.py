"""Streaming sources for database and catalog tables.

Spark can only stream these tables as files, so each is polled and its new rows are written as a *batch* to its *feed*.
A batch is written to a staging directory with a manifest that holds the watermark (the highest ID so far), then
committed by renaming the directory to the next batch number. Rows and watermark are therefore committed together on any
file system with atomic directory renames, such as HDFS. If two streams poll concurrently, one commits the batch and the
other retries from the new watermark.
"""

from __future__ import annotations

import itertools
import threading
import time
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from offerloom.config import Streaming
from offerloom.functions.lineage import run_concurrently
from offerloom.functions.measures import write_with_metrics
from offerloom.sources.files import HadoopDirectory
from offerloom.sources.increments import LOG_TABLES
from offerloom.sources.readers import SourceTables, rewind_watermark
from offerloom.sources.schemas import READABLE_SCHEMAS

# Tables whose IDs increase in arrival order. Any other table needs a full scan to detect new rows.
MONOTONIC_ID_TABLES = (*LOG_TABLES, "offer_changes")

_MANIFEST_FILE = "_receipt.json"


class FeedBatch(NamedTuple):
    """A batch's sequence number, row count and watermark (the highest ID in this or any earlier batch)."""

    number: int = 0
    n_rows: int = 0
    mark: int | None = None


class Feed:
    """An append-only log of a table's rows in the order they were polled. Each row is written exactly once.

    Rows with an ID are deduplicated on it. Rows without one are compared as a multiset, so an additional identical row
    counts as new.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        self._spark = spark
        self._table = table
        self._folder = HadoopDirectory(spark, f"{folder}/{table}")
        self.pattern = f"{self._folder.path}/delivery-*"

    def deliveries(self) -> Iterator[FeedBatch]:
        """Yield the committed batches, newest first."""
        latest_name = self._folder.last_name("delivery-*")
        for batch_number in range(
            int(latest_name.removeprefix("delivery-")) if latest_name else 0, 0, -1
        ):
            yield FeedBatch(
                **self._folder.read_json(
                    f"{_batch_folder_name(batch_number)}/{_MANIFEST_FILE}"
                )
            )

    def pull(self, sources: SourceTables, id_overlap: int = 0) -> int:
        """Commit the new rows as a batch and return the row count. Only the first batch may be empty."""
        while True:
            last_batch = next(self.deliveries(), FeedBatch())
            lower_bound = rewind_watermark(last_batch.mark, id_overlap)
            try:
                return self._deliver(
                    self._undelivered(
                        sources.latest(self._table, lower_bound), lower_bound
                    ),
                    last_batch,
                )
            except FileExistsError:
                if next(self.deliveries(), FeedBatch()) == last_batch:
                    raise

    def _undelivered(self, df: DataFrame, lower_bound: int | None) -> DataFrame:
        """Drop rows that are already in the feed. Only batches with a watermark above `lower_bound` are read."""
        recent_batches = itertools.takewhile(
            lambda batch: _has_ids_above(batch, lower_bound), self.deliveries()
        )
        paths = [
            f"{self._folder.path}/{_batch_folder_name(batch.number)}"
            for batch in recent_batches
        ]
        if not paths:
            return df
        existing_df = self._spark.read.schema(READABLE_SCHEMAS[self._table]).parquet(
            *paths
        )
        if "id" not in df.columns:
            return df.exceptAll(existing_df)
        return df.join(
            (
                existing_df
                if lower_bound is None
                else existing_df.where(col("id") > lower_bound)
            ),
            "id",
            "left_anti",
        )

    def _deliver(self, df: DataFrame, last_batch: FeedBatch) -> int:
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{staging_dir}"
        metric_exprs = (
            {"mark": greatest(F.max("id"), lit(last_batch.mark))}
            if self._table in MONOTONIC_ID_TABLES
            else {}
        )
        try:
            _, metrics = write_with_metrics(
                df, lambda observed_df: observed_df.write.parquet(path), **metric_exprs
            )
            batch = FeedBatch(last_batch.number + 1, **metrics)
            if batch.n_rows or not last_batch.number:
                HadoopDirectory(self._spark, path).create_json(
                    _MANIFEST_FILE, batch._asdict()
                )
                self._folder.rename(staging_dir, _batch_folder_name(batch.number))
            return batch.n_rows
        finally:
            self._folder.remove(staging_dir)


class FeedPoller:
    """Polls source tables to keep the feeds consumed by a run's streams up to date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: SourceTables,
        streaming: Streaming,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._sources = sources
        self._streaming = streaming
        self._feeds: dict[str, Feed] = {}
        self._last_poll = time.monotonic()
        self._turn = threading.Lock()

    def follow(self, table: str) -> Feed:
        """Register a table with `pull_if_due`, poll it immediately and return its feed."""
        feed = self._feeds[table] = Feed(self._spark, self._folder, table)
        self._pull(feed)
        return feed

    def pull_if_due(self) -> None:
        """Poll all registered tables concurrently, unless the last poll ended less than `poll_seconds` ago."""
        with self._turn:
            if time.monotonic() - self._last_poll >= self._streaming.poll_seconds:
                run_concurrently(self._spark, self._pull, self._feeds.values())
                self._last_poll = time.monotonic()

    def _pull(self, feed: Feed) -> None:
        feed.pull(self._sources, self._streaming.id_overlap)


def _has_ids_above(batch: FeedBatch, lower_bound: int | None) -> bool:
    return lower_bound is None or (batch.mark is not None and batch.mark > lower_bound)


def _batch_folder_name(batch_number: int) -> str:
    return f"delivery-{batch_number:012d}"
