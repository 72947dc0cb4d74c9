"""Helpers for running streaming queries with exactly-once output."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerloom.functions.lineage import scratch_space
from offerloom.functions.measures import discard
from offerloom.functions.summaries import union_all
from offerloom.plans.run import Run
from offerloom.sources.readers import UNLIMITED_FILE_AGE
from offerloom.sources.schemas import create_empty_df
from offerloom.sources.tables import Commit, PendingCommit, TableSpec

_BATCH_ID_KEY = "micro-batch"

# Active upstream queries that feed the query being awaited.
_upstream_queries: ContextVar[tuple[StreamingQuery, ...]] = ContextVar(
    "relays", default=()
)


def read_source_stream(run: Run, table: str) -> DataFrame:
    """Read a source table as a stream from its own files, its inbox, or the feed populated by polling it."""
    streaming_config = run.config.streaming
    if table in streaming_config.polled:
        streaming_config = replace(
            streaming_config,
            polled=(),
            inboxes={table: run.poller.follow(table).pattern},
        )
    return run.sources.stream(table, streaming_config)


def read_multiplexed_stream(run: Run, *tables: str) -> DataFrame:
    """Multiplex several source tables into one stream so each batch advances all of them. See `extract_table_rows`."""
    return union_all(
        read_source_stream(run, table).select(struct("*").alias(table))
        for table in tables
    )


def extract_table_rows(batch: DataFrame, table: str) -> DataFrame:
    """Extract one table's rows from a micro-batch of `read_multiplexed_stream`."""
    return batch.where(f"{table} IS NOT NULL").select(f"{table}.*")


def append_to_files(run: Run, name: str, stream: DataFrame) -> DataFrame:
    """Append a stream to a Parquet table using Spark's file sink, which logs each batch, and read the table back."""
    output_dir = f"{run.folder}/{name}"
    _run_query(
        run,
        stream.writeStream.format("parquet").option("path", f"{output_dir}/rows"),
        output_dir,
    )
    return run.spark.read.schema(stream.schema).parquet(f"{output_dir}/rows")


@contextmanager
def relay(run: Run, name: str, updates: DataFrame) -> Iterator[DataFrame]:
    """Stage a streaming aggregation's updated rows in files and yield them as a stream for a downstream query.

    Delivery is at-least-once. With a trigger interval, both queries run concurrently and fail together.
    """
    output_dir = f"{run.folder}/{name}"

    def write_batch(batch: DataFrame, _: int = 0) -> None:
        batch.write.parquet(f"{output_dir}/rows", "append")

    write_batch(create_empty_df(run.spark, updates.schema))
    query = _start(
        run,
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
    )
    token = _upstream_queries.set((*_upstream_queries.get(), query))
    try:
        if not run.config.streaming.interval:
            query.awaitTermination()
        yield run.spark.readStream.schema(updates.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        ).parquet(f"{output_dir}/rows")
    finally:
        _upstream_queries.reset(token)
        query.stop()


def run_stateful_stream(
    run: Run,
    name: str,
    table_specs: Mapping[str, TableSpec],
    stream: DataFrame,
    process_batch: Callable[[DataFrame, PendingCommit], None],
) -> Commit:
    """Apply each micro-batch to a table set with `process_batch`, and return the latest commit when the stream stops.

    A batch's changes are committed atomically with its batch ID, so replays after a restart are idempotent. Either
    the batch was never committed, or it is detected and evaluated without writing, to keep any state store in sync.
    """
    tables = run.outputs(name, table_specs)
    last_batch_id_at_start = tables.current().marks.get(_BATCH_ID_KEY, -1)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > last_batch_id_at_start:
            with scratch_space(run.spark), tables.change(
                _BATCH_ID_KEY, batch_id
            ) as pending:
                process_batch(batch, pending)
            if run.config.streaming.clean_up:
                tables.clean_up()
        else:
            discard(batch)

    _run_query(run, stream.writeStream.foreachBatch(commit_batch), tables.folder)
    return tables.current()


def _start(run: Run, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
    interval = run.config.streaming.interval
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{output_dir}/_progress"
    ).start()


def _run_query(run: Run, writer: DataStreamWriter, output_dir: str) -> None:
    query = _start(run, writer, output_dir)
    try:
        while not query.awaitTermination(timeout=1):
            for error in filter(
                None, (upstream.exception() for upstream in _upstream_queries.get())
            ):
                raise error
            if run.config.streaming.interval:
                run.poller.pull_if_due()
    finally:
        query.stop()
