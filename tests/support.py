"""Test helpers for building tables, querying DuckDB, comparing rows and injecting job failures."""

import math
import re
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from offerloom.definitions import resolve_sql
from offerloom.sources.files import HadoopDirectory
from offerloom.sources.schemas import READABLE_SCHEMAS


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_source_df(spark, table_name, rows):
    """Create a DataFrame from rows, using the schema of the named source table."""
    return spark.createDataFrame(make_arrow_table(READABLE_SCHEMAS[table_name], rows))


def make_df(spark, column_names, rows):
    """Create a DataFrame from rows and space-separated column names."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names.split())
    )


def write_tables(folder, tables):
    """Write every source table as Parquet and return the folder. Tables not in `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in READABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def ask(folder, sql, **extra_tables):
    """Run SQL in DuckDB over the source tables in a folder and any extra Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            if path.stem in READABLE_SCHEMAS:
                connection.register(path.stem, pq.read_table(path))
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder, name):
    """Run the named SQL definition in DuckDB over the tables in a folder."""
    return ask(folder, resolve_sql(name))


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples of the given columns (all columns by default)."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or actual_row == tuple(
            _approx_if_float(value) for value in expected_row
        )


@contextmanager
def stopped_at_commit(folder, number=1, committed=False):
    """Inject a failure at the `number`th commit under `folder` and expect the block to raise it.

    The failure occurs just before the commit is written, or just after it if `committed` is true.
    """
    original_create_json = HadoopDirectory.create_json
    attempted_commits = []

    def failing_create_json(self, name, content):
        if f"/{folder}/_commits" not in self.path:
            return original_create_json(self, name, content)
        attempted_commits.append(name)
        if len(attempted_commits) < number or committed:
            original_create_json(self, name, content)
        if len(attempted_commits) == number:
            raise RuntimeError("the job was stopped")

    with mock.patch.object(
        HadoopDirectory, "create_json", failing_create_json
    ), pytest.raises(Exception, match="the job was stopped"):
        yield


class QueryPlans(list):
    def matching(self, pattern):
        return [plan for plan in self if re.search(pattern, plan)]


@contextmanager
def recorded_plans():
    """Record the physical plans of writes, checkpoints and actions in the block, including intermediate tables."""
    plans = QueryPlans()

    def patch_action(cls, method_name):
        original_action = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original_action(self, *args, **kwargs)

        return mock.patch.object(cls, method_name, record_plan)

    with ExitStack() as patches:
        patches.enter_context(patch_action(DataFrameWriter, "parquet"))
        for method_name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patches.enter_context(patch_action(DataFrame, method_name))
        yield plans
    assert plans


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_key(value):
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 9))
    return (2,) if value is None else (0, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )
