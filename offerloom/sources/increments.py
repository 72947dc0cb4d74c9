"""Incremental copies of the search and order tables, tracked by ID watermarks.

IDs increase in arrival order regardless of event time. A table's watermark, the highest ID extracted so far, therefore
separates copied rows from new ones, and a row that arrives weeks late is still picked up. The rows of an extract and
their watermarks are committed atomically.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, unix_micros

from offerloom.functions.measures import write_with_metrics
from offerloom.sources.schemas import READABLE_SCHEMAS
from offerloom.sources.tables import Commit, PendingCommit, TableSpec

LOG_TABLES = ("interests", "course_orders")
ORDER_CORRECTIONS_TABLE = "order_corrections"
SEARCH_CORRECTIONS_TABLE = "search_corrections"
COPY_TABLES = {
    **{
        name: TableSpec(READABLE_SCHEMAS[name], key=["id"])
        for name in (*LOG_TABLES, ORDER_CORRECTIONS_TABLE)
    },
    SEARCH_CORRECTIONS_TABLE: TableSpec(
        READABLE_SCHEMAS[SEARCH_CORRECTIONS_TABLE],
        key=READABLE_SCHEMAS[SEARCH_CORRECTIONS_TABLE].names,
    ),
}


class ExtractProgress(NamedTuple):
    """Row counts of a table's last extract, plus the ID watermark and latest event time (microseconds) so far."""

    run_no: int = 0
    n_new: int = 0
    n_late: int = 0
    mark: int | None = None
    latest: int | None = None


def get_extract_progress(commit: Commit, table_name: str) -> ExtractProgress:
    """Return the extract progress recorded for a table in a commit."""
    return ExtractProgress(**commit.notes.get(table_name, {}))


def append_increment(
    pending_commit: PendingCommit, table_name: str, df: DataFrame
) -> None:
    """Write the rows above a table's watermark to a new directory and advance it. Existing rows are not modified.

    A row counts as late if its event time precedes the latest event time of the previous extracts.
    """
    previous = get_extract_progress(pending_commit, table_name)
    event_time = unix_micros("created_at")
    folder = pending_commit.tables.new_folder(table_name, pending_commit.number)
    _, metrics = write_with_metrics(
        df,
        lambda increment_df: increment_df.write.parquet(
            f"{pending_commit.tables.folder}/{folder}"
        ),
        n_late=count_if(event_time < lit(previous.latest)),
        mark=greatest(F.max("id"), lit(previous.mark)),
        latest=greatest(F.max(event_time), lit(previous.latest)),
    )
    progress = ExtractProgress(previous.run_no + 1, metrics.pop("n_rows"), **metrics)
    if progress.n_new or not pending_commit.has(table_name):
        pending_commit.folders.setdefault(table_name, []).append(folder)
    pending_commit.notes[table_name] = progress._asdict()
