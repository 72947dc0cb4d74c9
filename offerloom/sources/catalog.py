"""A partitioned table in the Spark catalog, published atomically through a view.

Spark's overwrite mode deletes before it writes, and append mode exposes files as they land. Here, rows are inserted
into new partitions that the view does not select yet, and a single `ALTER VIEW` publishes them. Readers only need SQL
and the view name. The view definition is the only state, and nothing is ever deleted. Concurrent writers are not
supported.

Each partition holds one value of a string column. It is named after a hash of that value, because the catalog would
convert an empty string to null. The view maps the name back to the value, so filters on the column prune partitions.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, substring
from pyspark.sql.types import StructType

from offerloom.functions.lineage import run_concurrently
from offerloom.sources.schemas import conform_to_schema, create_empty_df

_DIGEST_LENGTH = 16
_SELECTION_PATTERN = re.compile(
    r"/\* published:([^*]*)\*/ WHERE (?:false|part IN \(([^)]*)\))\Z"
)


class PartitionSelection(NamedTuple):
    """The partitions that the view selects, and the labels recorded when they were published."""

    parts: frozenset[str] = frozenset()
    labels: frozenset[str] = frozenset()


class PublishedView:
    """The view `namespace.name` over the table `<name>_parts`, stored at `location` or by default in the warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        schema: StructType,
        split_by: str,
        location: str | None,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._split_by = split_by
        self._literals: dict[str, str] = {}
        self._location = location
        self._namespace = ".".join(map(_quote_identifier, namespace.split(".")))
        self._name = name
        self._view, self._table = self._qualified(name), self._qualified(
            f"{name}_parts"
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the view is missing. Later writes do not affect them."""
        if not self._spark.catalog.tableExists(self._view):
            return create_empty_df(self._spark, self._schema)
        return conform_to_schema(
            self._spark.sql(f"SELECT * FROM {self._view}"), self._schema, self._name
        )

    def selection(self) -> PartitionSelection | None:
        """Return the published selection, or None if the name refers to a table or view not created by this class."""
        if not self._spark.catalog.tableExists(self._view):
            return PartitionSelection()
        metadata = {
            name: value
            for name, value, _ in self._spark.sql(
                f"DESCRIBE EXTENDED {self._view}"
            ).collect()
        }
        match = _SELECTION_PATTERN.search(metadata.get("View Text", ""))
        if match is None:
            return None
        partitions = re.findall(r"[\w-]+", match[2] or "")
        labels = map(unquote, match[1].split())
        return PartitionSelection(frozenset(partitions), frozenset(labels))

    def load(self, df: DataFrame, suffix: str = "") -> set[str]:
        """Insert rows into unpublished partitions named `<load ID>-<value digest><suffix>`, and return the names."""
        load_id = uuid.uuid4().hex[:_DIGEST_LENGTH]
        value_digest = substring(sha2(self._split_by, 256), 1, _DIGEST_LENGTH)
        self._create_table()
        insert_df = df.select(
            *self._schema.names, concat(lit(f"{load_id}-"), value_digest, lit(suffix))
        )
        insert_df.write.insertInto(self._table)
        return {
            partition
            for partition in self._stored_parts()
            if partition.startswith(load_id)
        }

    def unused_parts(self) -> set[str]:
        """Return the partitions the view does not select: superseded, or from an aborted or in-progress write."""
        if not self._spark.catalog.tableExists(self._table):
            return set()
        selection = self.selection()
        return set() if selection is None else self._stored_parts() - selection.parts

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, whether or not they are published."""
        return (
            self._spark.table(self._table)
            .where(_build_partition_predicate(partitions))
            .drop("part")
        )

    def publish(self, partitions: Collection[str], labels: Collection[str]) -> None:
        """Atomically point the view at exactly these partitions and record `labels`.

        An existing table with the view's name is renamed, because dropping it could delete its files.
        """
        catalog = self._spark.catalog
        encoded_labels = "".join(
            f" {quote(label, safe='@:+')}" for label in sorted(labels)
        )
        select_list = ", ".join(
            self._value_by_part(partitions) if name == self._split_by else name
            for name in self._schema.names
        )
        if (
            catalog.tableExists(self._view)
            and catalog.getTable(self._view).tableType != "VIEW"
        ):
            backup_table = self._qualified(
                f"{self._name}_replaced_{uuid.uuid4().hex[:8]}"
            )
            self._spark.sql(f"ALTER TABLE {self._view} RENAME TO {backup_table}")
        self._spark.sql(
            f"{'ALTER' if catalog.tableExists(self._view) else 'CREATE'} VIEW {self._view} AS "
            f"SELECT {select_list} FROM {self._table} /* published:{encoded_labels} */ WHERE {_build_partition_predicate(partitions)}"
        )

    def _value_by_part(self, partitions: Collection[str]) -> str:
        """Build SQL that derives the `split_by` column from the partition name. Each value is read from one row."""
        if not partitions:
            return self._split_by
        partition_by_digest = {
            _extract_value_digest(partition): partition
            for partition in sorted(partitions)
        }
        uncached_digests = list(partition_by_digest.keys() - self._literals.keys())

        def fetch_literal(key: str) -> str:
            return _to_sql_literal(
                self.read_parts([partition_by_digest[key]])
                .select(col(self._split_by).cast("binary"))
                .first()[0]
            )

        self._literals.update(
            zip(
                uncached_digests,
                run_concurrently(self._spark, fetch_literal, uncached_digests),
            )
        )
        when_clauses = " ".join(
            f"WHEN '{key}' THEN {self._literals[key]}"
            for key in sorted(partition_by_digest)
        )
        return f"CASE split_part(part, '-', 2) {when_clauses} END AS {self._split_by}"

    def _stored_parts(self) -> set[str]:
        return {
            spec.removeprefix("part=")
            for (spec,) in self._spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        }

    def _create_table(self) -> None:
        location_clause = f"LOCATION {self._location!r}" if self._location else ""
        self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({self._schema.toDDL()}, part STRING) "
            f"USING parquet PARTITIONED BY (part) {location_clause}"
        )

    def _qualified(self, name: str) -> str:
        return f"{self._namespace}.{_quote_identifier(name)}"


def digest(text: str) -> str:
    """Return the truncated SHA-256 digest that represents a string in partition names."""
    return hashlib.sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]


def filter_partitions_by_value(partitions: Collection[str], value: str) -> set[str]:
    """Return the partitions that hold exactly this column value."""
    return {
        partition
        for partition in partitions
        if _extract_value_digest(partition) == digest(value)
    }


def _extract_value_digest(partition: str) -> str:
    return partition.split("-")[1]


def _to_sql_literal(utf8: bytes) -> str:
    """Format text as a SQL literal that is unaffected by quoting, escaping and variable substitution settings."""
    return (
        f"'{utf8.decode()}'"
        if re.fullmatch(rb"[\w .-]*", utf8)
        else f"CAST(X'{utf8.hex()}' AS STRING)"
    )


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def _build_partition_predicate(partitions: Collection[str]) -> str:
    return (
        f"part IN ({', '.join(map(repr, sorted(partitions)))})"
        if partitions
        else "false"
    )
