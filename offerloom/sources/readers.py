"""Readers that load the source tables and validate them against their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offerloom.config import ConfigError, Sources, Streaming
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.sources import jdbc
from offerloom.sources.files import HadoopDirectory
from offerloom.sources.increments import COPY_TABLES, LOG_TABLES
from offerloom.sources.schemas import (
    READABLE_SCHEMAS,
    SOURCE_SCHEMAS,
    conform_to_schema,
    create_empty_df,
)
from offerloom.sources.tables import TableSpec, TableSet

SNAPSHOT_TABLES = {name: TableSpec(schema) for name, schema in SOURCE_SCHEMAS.items()}
# By default, a file stream silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
MIN_ID = -(2**63)

# Predicates for the rows that can affect recommendations, in SQL portable across Spark and databases, with column names
# in braces. LIKE is used for equality because some databases ignore trailing spaces when comparing strings.
PUSHDOWN_FILTERS = {
    "leads": "{phone_id} IS NOT NULL OR {email_address_id} IS NOT NULL",
    "interests": "{canonical_course_id} IS NOT NULL AND {course_level} IS NOT NULL",
    "wishes": "{canonical_course_id} IS NOT NULL",
    "course_orders": "{checkout_step} LIKE 'paid' AND {dirty} = FALSE",
}
ACTIVE_OFFERS_FILTER = "{enabled} = TRUE AND {visible} = TRUE AND {restricted} = FALSE"


class SourceTables(dict[str, DataFrame]):
    """Source tables by name, loaded lazily on first access.

    Loading pins a table's file listing, or extracts it from the database once, so every step of a run sees the same
    rows. For database sources, a table's entry in `pushdown_filters` limits the rows that are transferred.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        pushdown_filters: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__()
        self._spark = spark
        self._sources = sources
        self._conditions = pushdown_filters or {}
        self._whole = self
        self._snapshot = (
            TableSet(spark, sources.snapshot, SNAPSHOT_TABLES).current()
            if sources.snapshot
            else None
        )
        self._copies = (
            TableSet(spark, sources.log_copies, COPY_TABLES).current()
            if sources.log_copies
            else None
        )

    def __missing__(self, name: str) -> DataFrame:
        schema = READABLE_SCHEMAS[name]
        location = self._sources.address(name)
        if self._whole is not self and not (
            name in self._conditions and self._is_remote(name)
        ):
            self[name] = self._whole[name]
        elif self._is_remote(name):
            self[name] = materialize(self.above(name, None))
        elif self._is_copied(name):
            if not self._copies.number:
                raise ConfigError(
                    f"there are no copies in {self._sources.log_copies}; run incremental_extract_job"
                )
            self[name] = self._copies.read(name)
        elif self._sources.snapshot:
            if not self._snapshot.has(name):
                raise ConfigError(
                    f"there is no table {name} in the snapshot {self._sources.snapshot}"
                )
            self[name] = self._snapshot.read(name)
        elif self._sources.folder:
            self[name] = conform_to_schema(
                self._spark.read.parquet(location), schema, name
            )
        else:
            self[name] = conform_to_schema(
                self._spark.read.table(location), schema, name
            )
        return self[name]

    def narrowed(self, since: datetime | None = None) -> SourceTables:
        """Return these tables with database reads limited by `PUSHDOWN_FILTERS` and a time cutoff just before `since`.

        Other sources are returned unchanged, because Spark already pushes filters down into their scans.
        """
        if not self._sources.database:
            return self
        pushdown_filters = dict(PUSHDOWN_FILTERS)
        if since:
            # Start one day early so that the database's time zone does not matter.
            cutoff = f"CAST('{since.astimezone(UTC) - timedelta(days=1):%Y-%m-%d %H:%M:%S}' AS TIMESTAMP)"
            for name in LOG_TABLES:
                pushdown_filters[
                    name
                ] += f" AND ({{created_at}} IS NULL OR {{created_at}} >= {cutoff})"
        filtered_tables = SourceTables(self._spark, self._sources, pushdown_filters)
        filtered_tables._whole = self
        return filtered_tables

    def above(self, name: str, watermark: int | None) -> DataFrame:
        """Return the rows whose ID (order ID for line items) is above `watermark`, or all rows if it is None.

        For a database, the filter is pushed down and the query reruns on every action. For files, Spark skips row
        groups that contain only lower IDs.
        """
        if self._is_remote(name):
            return self.extract(name, self._conditions.get(name, "1 = 1"), watermark)
        return (
            self[name]
            if watermark is None
            else self[name].where(col(_get_watermark_column(name)) > watermark)
        )

    def latest(self, name: str, watermark: int | None) -> DataFrame:
        """Like `above`, but read the table's current state rather than the version pinned on first access."""
        sources = self._sources
        if not (
            sources.folder
            or sources.snapshot
            or sources.database
            or self._is_copied(name)
        ):
            self._spark.catalog.refreshTable(sources.address(name))
        return SourceTables(self._spark, sources, self._conditions).above(
            name, watermark
        )

    def lines_of(self, orders_df: DataFrame) -> DataFrame:
        """Return the line items from the lowest order ID in `orders_df` onward.

        Line items are read after the orders, so no order is newer than the line item data.
        """
        (min_order_id,) = orders_df.agg(F.min("id")).first()
        if min_order_id is None:
            return create_empty_df(self._spark, SOURCE_SCHEMAS["line_items"])
        line_items_df = self.latest("line_items", rewind_watermark(min_order_id, 1))
        return (
            materialize(line_items_df)
            if self._is_remote("line_items")
            else line_items_df
        )

    def extract(
        self, name: str, condition: str, watermark: int | None = None
    ) -> DataFrame:
        """Lazily read the rows of a database table that match `condition`, written as in `PUSHDOWN_FILTERS`."""
        database = self._sources.database
        schema = READABLE_SCHEMAS[name]
        db_table = self._sources.address(name)
        conform_to_schema(
            jdbc.describe_table(self._spark, database, db_table), schema, name
        )
        partition_column = "id" if watermark is None else _get_watermark_column(name)
        return conform_to_schema(
            jdbc.read_table(
                self._spark, database, db_table, condition, watermark, partition_column
            ),
            schema,
            name,
        )

    def open(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables up front, so that a job fails fast on a schema mismatch."""
        names = list(names)
        return dict(zip(names, run_concurrently(self._spark, self.__getitem__, names)))

    def stream(self, name: str, streaming: Streaming) -> DataFrame:
        """Read a table's incoming Parquet files as a stream."""
        if name not in streaming.inboxes and not self._sources.folder:
            raise ConfigError(
                f"to stream {name}, list it in streaming.polled or name a folder in [streaming.inboxes]"
            )
        schema = READABLE_SCHEMAS[name]
        path = streaming.inboxes.get(name) or self._sources.address(name)
        if self._spark.read.schema(schema).parquet(path).inputFiles():
            conform_to_schema(self._spark.read.parquet(path), schema, name)
        if HadoopDirectory(self._spark, path).is_file():
            # A file stream requires a directory or a glob, so turn a single file's path into a glob matching only it.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=streaming.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(schema).parquet(path).select(*schema.names)

    def _is_copied(self, name: str) -> bool:
        return self._copies is not None and name in COPY_TABLES

    def _is_remote(self, name: str) -> bool:
        return self._sources.database is not None and not self._is_copied(name)


def rewind_watermark(watermark: int | None, n_ids: int) -> int | None:
    """Lower a watermark by `n_ids`. Return None if it is unset or would fall below `MIN_ID`."""
    return (
        None if watermark is None or watermark - n_ids < MIN_ID else watermark - n_ids
    )


def _get_watermark_column(name: str) -> str:
    return "order_id" if name == "line_items" else "id"
