"""The serving table, from which the messaging channels read their recommendations.

Each write atomically updates both the rows and the log of publications that the table contains. A publication is one
model version at one run time. Batch jobs publish a run once; streaming jobs keep upserting theirs by user.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit

from offerloom.config import ConfigError, Database, Serving
from offerloom.functions.lineage import materialize
from offerloom.functions.times import to_utc_ntz
from offerloom.sources import jdbc
from offerloom.sources.catalog import (
    PublishedView,
    PartitionSelection,
    digest,
    filter_partitions_by_value,
)
from offerloom.sources.schemas import (
    SERVING_SCHEMA,
    SchemaError,
    conform_to_schema,
    create_empty_df,
)
from offerloom.sources.tables import TableSpec, TableSet

OPTIONAL_COLUMNS = ("city", "canonical_course_id", "searched", "prob")
SERVING_LAYOUT = TableSpec(SERVING_SCHEMA, split_by="model_version")


class Publication(NamedTuple):
    """One run of a model version."""

    version: str
    run_time: datetime

    @property
    def name(self) -> str:
        return format_publication_name(*self)

    @property
    def condition(self) -> Column:
        """A predicate that matches this run's rows in the serving table."""
        # Spark would push a plain equality filter down to the database, and some databases ignore trailing spaces.
        is_version = col("model_version").startswith(self.version) & (
            length("model_version") == len(self.version)
        )
        return is_version & (col("last_update_recommendation") == self.run_time)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's model version and run time columns to `df`."""
        run_columns = {
            "model_version": lit(self.version),
            "last_update_recommendation": lit(self.run_time),
        }
        return df.withColumns(run_columns)


class ServingTable(Protocol):
    """The interface that jobs use to access a serving table. `replace` and `append` return the rows they wrote.

    If all rows have the same model version, passing it as `version` can avoid sorting them into partitions.
    """

    def read(self) -> DataFrame:
        """Return all rows, in the serving schema."""

    def publications(self) -> set[str]:
        """Return the publication names logged since the table was last overwritten."""

    def replace(
        self,
        df: DataFrame,
        publications: Collection[str] = (),
        version: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and the publication log with `publications`."""

    def append(
        self,
        df: DataFrame,
        publication: str,
        superseding: str | None = None,
        version: str | None = None,
    ) -> DataFrame:
        """Append `df` and log `publication`, deleting existing rows of the model version `superseding`, if given."""

    def revise(
        self, run: Publication, df: DataFrame, users_df: DataFrame | None = None
    ) -> None:
        """Log `run` and replace its rows for the users in `users_df`, or for all users if omitted, with `df`.

        The model version and run time columns are added to `df` from `run`.
        """


def open_serving_table(spark: SparkSession, serving_config: Serving) -> ServingTable:
    """Return the serving table implementation selected by the configuration."""
    if serving_config.database:
        return DatabaseServingTable(
            spark, serving_config.database, serving_config.table
        )
    if serving_config.namespace:
        return CatalogServingTable(
            spark, serving_config.namespace, serving_config.table, serving_config.folder
        )
    return ParquetServingTable(spark, serving_config.folder)


def format_publication_name(version: str, run_time: datetime) -> str:
    """Return the name that identifies a model version's run in the publication log."""
    return f"{version}@{run_time.astimezone(UTC).isoformat()}"


def conform_to_serving_schema(df: DataFrame) -> DataFrame:
    """Validate `df` against the serving schema and add any missing optional columns as nulls.

    An unknown, missing or mistyped column raises immediately. A null in a required column fails the write.
    """
    if unknown_columns := [
        name for name in df.columns if name not in SERVING_SCHEMA.names
    ]:
        raise SchemaError(
            f"the serving table has no column {', '.join(unknown_columns)}"
        )
    missing_columns = [name for name in OPTIONAL_COLUMNS if name not in df.columns]
    filled_df = df.withColumns(
        {
            name: lit(None).cast(SERVING_SCHEMA[name].dataType)
            for name in missing_columns
        }
    )
    return conform_to_schema(filled_df, SERVING_SCHEMA, "recommendations").selectExpr(
        *(
            (
                name
                if name in OPTIONAL_COLUMNS
                else f"coalesce({name}, raise_error('{name} is required')) AS {name}"
            )
            for name in SERVING_SCHEMA.names
        )
    )


class ParquetServingTable:
    """A serving table stored as Parquet and partitioned by model version.

    Runs that receive upserts are stored in a separate table keyed by user, so an upsert writes only its users' rows.
    """

    _SETTLED, _LIVE = "recommendations", "live_runs"
    _LIVE_LAYOUT = TableSpec(
        SERVING_SCHEMA,
        key=["base_user_id", "model_version", "last_update_recommendation"],
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = TableSet(
            spark,
            folder,
            {self._SETTLED: SERVING_LAYOUT, self._LIVE: self._LIVE_LAYOUT},
        )

    def read(self) -> DataFrame:
        snapshot = self.tables.current()
        return snapshot.read(self._SETTLED).union(snapshot.read(self._LIVE))

    def publications(self) -> set[str]:
        return set(self.tables.current().marks)

    def replace(
        self,
        df: DataFrame,
        publications: Collection[str] = (),
        version: str | None = None,
    ) -> DataFrame:
        with self.tables.change() as txn:
            txn.marks = dict.fromkeys(publications, 0)
            txn.folders, txn.revisions, txn.notes = {}, {}, {}
            return txn.replace(self._SETTLED, conform_to_serving_schema(df), version)

    def append(
        self,
        df: DataFrame,
        publication: str,
        superseding: str | None = None,
        version: str | None = None,
    ) -> DataFrame:
        with self.tables.change(publication) as txn:
            if superseding is not None:
                txn.drop_part(self._SETTLED, superseding)
                if superseding in txn.notes.values():
                    txn.replace(
                        self._LIVE,
                        txn.read(self._LIVE).where(col("model_version") != superseding),
                    )
            return txn.append(self._SETTLED, conform_to_serving_schema(df), version)

    def revise(
        self, run: Publication, df: DataFrame, users_df: DataFrame | None = None
    ) -> None:
        with self.tables.change(run.name) as txn:
            version_df = txn.read(self._SETTLED).where(
                col("model_version") == run.version
            )
            if (
                run.name not in txn.notes
                and not version_df.where(run.condition).isEmpty()
            ):
                txn.drop_part(self._SETTLED, run.version)
                txn.append(self._SETTLED, version_df.where(~run.condition))
                txn.upsert(self._LIVE, version_df.where(run.condition))
            txn.notes[run.name] = run.version
            stale_df = (
                txn.read(self._LIVE).where(run.condition)
                if users_df is None
                else run.stamp(users_df)
            )
            txn.upsert(
                self._LIVE, conform_to_serving_schema(run.stamp(df)), removed=stale_df
            )


class CatalogServingTable:
    """A serving table that any SQL client of the Spark catalog can query by name; see `PublishedView`.

    Each write creates one partition per model version, so a version is read or replaced without touching the others.
    An upsert rewrites its own run.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table: str,
        location: str | None = None,
    ) -> None:
        self._name = f"{namespace}.{table}"
        self._view = PublishedView(
            spark, namespace, table, SERVING_SCHEMA, "model_version", location
        )

    def read(self) -> DataFrame:
        return self._view.read()

    def publications(self) -> set[str]:
        return set((self._view.selection() or PartitionSelection()).labels)

    def replace(
        self,
        df: DataFrame,
        publications: Collection[str] = (),
        version: str | None = None,
    ) -> DataFrame:
        new_partitions = self._load(df)
        self._view.publish(new_partitions, publications)
        return self._view.read_parts(new_partitions)

    def append(
        self,
        df: DataFrame,
        publication: str,
        superseding: str | None = None,
        version: str | None = None,
    ) -> DataFrame:
        partitions, publications = self._selection()
        if superseding is not None:
            partitions -= filter_partitions_by_value(partitions, superseding)
        new_partitions = self._load(df)
        self._view.publish(partitions | new_partitions, {*publications, publication})
        return self._view.read_parts(new_partitions)

    def revise(
        self, run: Publication, df: DataFrame, users_df: DataFrame | None = None
    ) -> None:
        (partitions, publications), df = self._selection(), conform_to_serving_schema(
            run.stamp(df)
        )
        suffix = f"-{digest(run.name)}"
        published_df = self.read().where(run.condition)
        stale_partitions = {
            partition for partition in partitions if partition.endswith(suffix)
        }
        if not stale_partitions and not published_df.isEmpty():
            stale_partitions = filter_partitions_by_value(partitions, run.version)
            partitions |= self._load(
                self._view.read_parts(stale_partitions).where(~run.condition)
            )
        if users_df is not None:
            df = df.unionByName(
                published_df.join(users_df, "base_user_id", "left_anti")
            )
        self._view.publish(
            partitions - stale_partitions | self._load(df, suffix),
            {*publications, run.name},
        )

    def unused_parts(self) -> set[str]:
        """Return the unreferenced `part` values in `<table>_parts`, for a retention job to drop between runs."""
        return self._view.unused_parts()

    def _selection(self) -> PartitionSelection:
        selection = self._view.selection()
        if selection is None:
            raise ConfigError(
                f"{self._name} was not made by these jobs; it can only be read or replaced"
            )
        return selection

    def _load(self, df: DataFrame, suffix: str = "") -> set[str]:
        return self._view.load(conform_to_serving_schema(df), suffix)


class DatabaseServingTable:
    """A serving table in a relational database, with its publication log in the table `<name>_runs`.

    Executors write to a staging table, and a single transaction then copies the rows to the target. Timestamps are
    stored as UTC without a time zone. Databases handle NaN and infinity inconsistently, so non-finite probabilities
    are stored as null.
    """

    _COLUMNS = ", ".join(f'"{name}"' for name in SERVING_SCHEMA.names)
    _SHORT_TEXTS = "model_version VARCHAR(1000), channel VARCHAR(1000)"

    def __init__(self, spark: SparkSession, database: Database, table: str) -> None:
        self._spark = spark
        self._database = database
        self._table = table
        self._record = f"{table}_runs"

    def read(self) -> DataFrame:
        with jdbc.transaction(self._spark, self._database) as txn:
            if not txn.has_table(self._table):
                return create_empty_df(self._spark, SERVING_SCHEMA)
        df = jdbc.read_table(self._spark, self._database, self._table)
        return conform_to_schema(df, SERVING_SCHEMA, self._table)

    def publications(self) -> set[str]:
        with jdbc.transaction(self._spark, self._database) as txn:
            if not txn.has_table(self._record):
                return set()
            return set(txn.column(f"SELECT publication FROM {self._record}"))

    def replace(
        self,
        df: DataFrame,
        publications: Collection[str] = (),
        version: str | None = None,
    ) -> DataFrame:
        prepared_df = self._storable(df)
        with self._inserting(prepared_df, publications) as txn:
            for table in filter(txn.has_table, (self._table, self._record)):
                txn.execute(f"DROP TABLE {table}")
        return conform_to_schema(prepared_df, SERVING_SCHEMA, self._table)

    def append(
        self,
        df: DataFrame,
        publication: str,
        superseding: str | None = None,
        version: str | None = None,
    ) -> DataFrame:
        prepared_df = self._storable(df)
        with self._inserting(prepared_df, [publication]) as txn:
            if superseding is not None and txn.has_table(self._table):
                self._delete(txn, superseding)
        return conform_to_schema(prepared_df, SERVING_SCHEMA, self._table)

    def revise(
        self, run: Publication, df: DataFrame, users_df: DataFrame | None = None
    ) -> None:
        # Stage the run time too, so that it goes through the same conversion as the timestamps in the stored rows.
        placeholder_df = self._spark.range(1).selectExpr("bigint(NULL) AS base_user_id")
        keys_df = run.stamp(
            placeholder_df if users_df is None else users_df.select("base_user_id")
        )
        keys_df = keys_df.withColumn(
            "last_update_recommendation", to_utc_ntz("last_update_recommendation")
        )
        join_keys = [
            "last_update_recommendation",
            *([] if users_df is None else ["base_user_id"]),
        ]
        with (
            jdbc.staged(
                materialize(keys_df),
                self._database,
                self._table,
                "model_version VARCHAR(1000)",
            ) as staging,
            self._inserting(
                self._storable(run.stamp(df)), {run.name} - self.publications()
            ) as txn,
        ):
            if txn.has_table(self._table):
                join_condition = " AND ".join(
                    f'{staging}."{name}" = {self._table}."{name}"' for name in join_keys
                )
                self._delete(
                    txn,
                    run.version,
                    f"EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})",
                )

    def _delete(self, txn: jdbc.Transaction, version: str, *conditions: str) -> None:
        # Append a delimiter because some databases ignore trailing spaces in string comparisons.
        condition = " AND ".join([""""model_version" || '|' = ?""", *conditions])
        txn.execute(f"DELETE FROM {self._table} WHERE {condition}", f"{version}|")

    @contextmanager
    def _inserting(
        self, df: DataFrame, publications: Collection[str]
    ) -> Iterator[jdbc.Transaction]:
        """Stage `df`; then, in one transaction, run the `with` block, insert the rows and log `publications`."""
        with (
            jdbc.staged(df, self._database, self._table, self._SHORT_TEXTS) as staging,
            jdbc.transaction(self._spark, self._database) as txn,
        ):
            yield txn
            if not txn.has_table(self._table):
                txn.execute(
                    f"CREATE TABLE {self._table} AS SELECT * FROM {staging} WITH NO DATA"
                )
                # Reads are range-partitioned on this column.
                index_name = f"{self._table.rpartition('.')[2]}_by_user"
                txn.execute(
                    f'CREATE INDEX {index_name} ON {self._table} ("base_user_id")'
                )
            if not txn.has_table(self._record):
                txn.execute(f"CREATE TABLE {self._record} (publication VARCHAR(1100))")
            txn.execute(
                f"INSERT INTO {self._table} ({self._COLUMNS}) SELECT {self._COLUMNS} FROM {staging}"
            )
            for publication in publications:
                txn.execute(f"INSERT INTO {self._record} VALUES (?)", publication)

    @staticmethod
    def _storable(df: DataFrame) -> DataFrame:
        prob_expr = "if(abs(prob) < double('Infinity'), prob, NULL)"
        conversions = {
            "prob": expr(prob_expr),
            "last_update_recommendation": to_utc_ntz("last_update_recommendation"),
        }
        return materialize(conform_to_serving_schema(df).withColumns(conversions))
