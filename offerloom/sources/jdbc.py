"""Parallel JDBC reads and transactional writes for databases that support standard SQL."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from offerloom.config import ConfigError, Database

FETCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    condition: str = "1 = 1",
    watermark: int | None = None,
    partition_column: str = "id",
) -> DataFrame:
    """Read a table over parallel connections, pushing `condition` down to the database.

    The condition is standard SQL with lowercase column names in braces. Each connection reads one index-friendly range
    of `partition_column`, falling back to the first integer column. Range boundaries are the column's quantiles, so a
    few outlier IDs do not skew the partitions. Null keys get a partition of their own.
    If `watermark` is given, only higher keys are read, and the quantiles are computed over those keys.
    """
    dtypes = describe_table(spark, database, table).dtypes
    quoted_columns = {name.lower(): f'"{name}"' for name, _ in dtypes}
    integer_columns = [
        name.lower() for name, dtype in dtypes if dtype in ("smallint", "int", "bigint")
    ]
    range_predicates = ["1 = 1"]
    if integer_columns:
        range_predicates = _build_partition_predicates(
            spark,
            database,
            table,
            quoted_columns[
                (
                    partition_column
                    if partition_column in integer_columns
                    else integer_columns[0]
                )
            ],
            watermark,
        )
    predicates = [
        f"{predicate} AND ({condition.format_map(quoted_columns)})"
        for predicate in range_predicates
    ]
    return spark.read.jdbc(
        database.url,
        table,
        predicates=predicates,
        properties=_read_properties(database),
    )


def describe_table(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.read.jdbc(
        database.url, table, properties=_read_properties(database)
    ).limit(0)


def count_rows(spark: SparkSession, database: Database, table: str) -> int:
    """Return a table's row count, computed in the database."""
    with transaction(spark, database) as txn:
        return int(txn.column(f"SELECT COUNT(*) FROM {table}")[0])


def _read_properties(database: Database) -> dict[str, str]:
    return {
        **database.properties(),
        "fetchsize": str(FETCH_SIZE),
        "preferTimestampNTZ": "true",
    }


def _build_partition_predicates(
    spark: SparkSession, database: Database, table: str, key: str, watermark: int | None
) -> list[str]:
    """Build predicates so that each row to be read matches exactly one.

    Each quantile lookup starts from the previous boundary, so the index is scanned only once.
    """
    predicates, remaining_filter = (
        ([f"{key} IS NULL"], f"{key} IS NOT NULL")
        if watermark is None
        else ([], f"{key} > {watermark}")
    )
    with transaction(spark, database) as txn:
        stride = (
            int(txn.column(f"SELECT COUNT(*) FROM {table} WHERE {remaining_filter}")[0])
            // database.connections
        )
        while len(predicates) < database.connections:
            keys_query = (
                f"SELECT {key} FROM {table} WHERE {remaining_filter} ORDER BY {key}"
            )
            boundary = txn.column(
                f"{keys_query} OFFSET {stride} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if not boundary:
                break
            predicates.append(f"{remaining_filter} AND {key} <= {int(boundary[0])}")
            remaining_filter = f"{key} > {int(boundary[0])}"
    return [*predicates, remaining_filter]


class Transaction:
    """Runs SQL statements in a single driver-side transaction. Bulk data transfer is left to the executors."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection

    def execute(self, sql: str, *params: str) -> None:
        """Execute a statement, binding `params` to its `?` placeholders."""
        with closing(self._connection.prepareStatement(sql)) as statement:
            for position, param in enumerate(params, start=1):
                statement.setString(position, param)
            statement.executeUpdate()

    def column(self, sql: str) -> list[str]:
        """Run a query and return its first column as strings. Intended for small result sets."""
        values = []
        with closing(self._connection.prepareStatement(sql)) as statement, closing(
            statement.executeQuery()
        ) as result:
            while result.next():
                values.append(result.getString(1))
        return values

    def has_table(self, table: str) -> bool:
        """Return whether a table exists, given its unquoted and optionally schema-qualified name."""
        metadata = self._connection.getMetaData()
        normalized_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        schema, _, name = normalized_name.rpartition(".")
        with closing(
            metadata.getTables(None, schema or self._connection.getSchema(), name, None)
        ) as matches:
            while matches.next():
                if matches.getString("TABLE_NAME") == name:
                    return True
        return False


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[Transaction]:
    """Open a transaction that commits when the block exits, or rolls back if it raises."""
    jvm = spark.sparkContext._jvm
    properties = jvm.java.util.Properties()
    properties.putAll(database.properties())
    with closing(
        jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


@contextmanager
def staged(
    rows: DataFrame, database: Database, beside: str, column_types: str
) -> Iterator[str]:
    """Load `rows` from the executors into a staging table prefixed with `beside`, yield its name and drop it on exit.

    If an executor is lost just after a task commits, the task is retried and writes duplicate rows. A load is therefore
    accepted only if the staging table's row count matches the DataFrame's.
    """
    spark = rows.sparkSession
    expected_count = rows.count()
    options = {"batchsize": FETCH_SIZE, "createTableColumnTypes": column_types}
    for _ in range(MAX_STAGING_ATTEMPTS):
        staging_table = f"{beside}_{uuid.uuid4().hex[:12]}"
        try:
            writer = rows.repartition(database.connections).write.options(**options)
            writer.jdbc(database.url, staging_table, properties=database.properties())
            if count_rows(spark, database, staging_table) == expected_count:
                yield staging_table
                return
        finally:
            with transaction(spark, database) as txn:
                if txn.has_table(staging_table):
                    txn.execute(f"DROP TABLE {staging_table}")
    raise RuntimeError(
        f"could not load exactly {expected_count} rows for {beside} in {MAX_STAGING_ATTEMPTS} attempts"
    )


def create_embedded_database(spark: SparkSession, folder: str) -> Database:
    """Configure a Derby database in a new local directory. Derby ships with Spark but allows one process at a time."""
    location = urlparse(folder)
    if spark.sparkContext.master.partition("[")[
        0
    ] != "local" or location.scheme not in ("", "file"):
        raise ConfigError(
            "an embedded database needs a local session and folder; configure [serving.database]"
        )
    system_properties = spark.sparkContext._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:{location.path};create=true", connections=4)
