"""Tests for schema validation, source backends and serving table backends."""

import re
import uuid
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from offerloom.config import Serving, Sources
from offerloom.functions.times import to_utc_ntz
from offerloom.plans import activity
from offerloom.plans.run import Run
from offerloom.sources import jdbc
from offerloom.sources.schemas import (
    ID,
    PRICE,
    SOURCE_SCHEMAS,
    TIME,
    SchemaError,
    columns,
    conform_to_schema,
)
from offerloom.sources.serving import Publication, open_serving_table
from tests.support import (
    ask,
    assert_same_rows,
    run_reference_sql,
    make_df,
    collect_sorted_rows,
)

# This wall-clock time falls in a DST gap in the test session's time zone.
TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456, UTC)
FIRST_SEARCH_SOURCES = ("users", "leads", "interests", "canonical_courses")


@pytest.fixture
def database(spark, tmp_path):
    return jdbc.create_embedded_database(spark, f"{tmp_path}/database")


@pytest.fixture(params=["parquet", "catalog", "database"])
def table(spark, request, tmp_path):
    if request.param == "parquet":
        return open_serving_table(spark, Serving(folder=str(tmp_path)))
    if request.param == "catalog":
        return open_serving_table(spark, Serving(namespace=f"shop_{uuid.uuid4().hex}"))
    return open_serving_table(
        spark,
        Serving(database=request.getfixturevalue("database"), table="shop.sent_offers"),
    )


def make_run_df(spark, version, *user_ids):
    column_names = "base_user_id contact_id channel id_offer model_version last_update_recommendation"
    return make_df(
        spark,
        column_names,
        [(user_id, 2**40, "email", 100, version, TIMESTAMP) for user_id in user_ids],
    )


def content(table):
    return collect_sorted_rows(table.read(), "model_version", "base_user_id")


def test_conform_to_schema_widens_types_and_drops_extra_columns(spark):
    source_df = spark.sql(
        "SELECT 'x' AS extra, TIMESTAMP_NTZ '2024-03-10 02:30:00.123456' AS at, 1.5 AS price, 7 AS ID"
    )
    schema = columns(id=ID, price=PRICE, at=TIME)
    conformed_df = conform_to_schema(source_df, schema, "test")
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert collect_sorted_rows(conformed_df) == [(7, Decimal("1.50"), TIMESTAMP)]


@pytest.mark.parametrize(
    "selected", ["1D AS id, 1.5 AS price", "1 AS id, 1.555 AS price", "1 AS id"]
)
def test_conform_to_schema_rejects_lossy_casts_and_missing_columns(spark, selected):
    with pytest.raises(SchemaError, match="table test"):
        conform_to_schema(
            spark.sql(f"SELECT {selected}"), columns(id=ID, price=PRICE), "test"
        )


def test_reads_sources_from_catalog_tables(spark, config, messy):
    for name in FIRST_SEARCH_SOURCES:
        spark.read.parquet(f"{messy}/{name}.parquet").createOrReplaceGlobalTempView(
            name
        )
    actual_df = activity.first_search(
        spark, replace(config, sources=Sources(namespace="global_temp"))
    )
    assert_same_rows(actual_df, run_reference_sql(messy, "first_search"))


@pytest.fixture(scope="module")
def filled(spark, messy, tmp_path_factory):
    """Load the messy tables into two database schemas and return their source config."""
    database = jdbc.create_embedded_database(
        spark, f"{tmp_path_factory.mktemp('filled')}/database"
    )
    sources = Sources(
        database=database, namespace="shop", tables={"users": "crm.accounts"}
    )
    for name in SOURCE_SCHEMAS:
        df = spark.read.parquet(f"{messy}/{name}.parquet")
        ntz_columns = {
            column: to_utc_ntz(column)
            for column, dtype in df.dtypes
            if dtype == "timestamp"
        }
        df.withColumns(ntz_columns).write.jdbc(database.url, sources.address(name))
    return sources


def test_reads_sources_from_multiple_database_schemas(spark, config, messy, filled):
    for query in (activity.first_search, activity.newest_search):
        assert_same_rows(
            query(spark, replace(config, sources=filled)),
            run_reference_sql(messy, query.__name__),
        )


def test_jdbc_partitions_read_each_row_once_and_stay_balanced_with_outlier_ids(
    spark, database, monkeypatch
):
    ids = [*range(400), None, None, -(2**63), 2**63 - 1, *[7] * 20]
    source_df = make_df(spark, "number ID", enumerate(ids))
    source_df.write.jdbc(database.url, "numbers")
    original_read = DataFrameReader.jdbc
    predicates = []

    def spy_read(reader, *args, **kwargs):
        predicates.extend(kwargs.get("predicates", []))
        return original_read(reader, *args, **kwargs)

    monkeypatch.setattr(DataFrameReader, "jdbc", spy_read)
    actual_df = jdbc.read_table(spark, database, "numbers")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(source_df)
    assert all(
        re.fullmatch(r'("ID" (IS NULL|IS NOT NULL|(>|<=) -?\d+) AND )+\(1 = 1\)', pred)
        for pred in predicates
    )
    null_count, *sizes = (
        size
        for _, size in collect_sorted_rows(
            actual_df.groupBy(spark_partition_id()).count()
        )
    )
    assert (null_count, len(sizes)) == (2, database.connections)
    assert max(sizes) < 1.1 * min(sizes)


def test_job_and_merge_filters_are_pushed_down_to_database(
    spark, config, messy, filled
):
    run = Run(spark, replace(config, sources=filled))
    since = config.merge_since
    paid_sql = "SELECT * FROM course_orders WHERE checkout_step = 'paid' AND NOT dirty"
    assert_same_rows(run.market.sources["course_orders"], ask(messy, paid_sql))
    recent_sql = f"{paid_sql} AND (created_at IS NULL OR created_at >= TIMESTAMPTZ '{since}' - INTERVAL 1 DAY)"
    assert_same_rows(
        run.sources.narrowed(since)["course_orders"], ask(messy, recent_sql)
    )
    assert "course_orders" not in run.sources


def test_serving_table_append_supersede_and_replace(spark, table):
    assert table.publications() == set()
    assert table.read().isEmpty()
    table.append(
        make_run_df(spark, "0.0", 1, 1).union(make_run_df(spark, "0.0 ", 2)), "first"
    )
    table.append(make_run_df(spark, "2.0", 3), "second")
    assert content(table) == [("0.0", 1), ("0.0", 1), ("0.0 ", 2), ("2.0", 3)]

    table.append(
        make_run_df(spark, "0.0", 4).where("false"), "third", superseding="0.0"
    )
    assert content(table) == [("0.0 ", 2), ("2.0", 3)]
    assert table.publications() == {"first", "second", "third"}

    table.replace(make_run_df(spark, "1.0", 5), ["fourth"])
    assert collect_sorted_rows(table.read()) == [
        (5, 2**40, None, None, "email", 100, "1.0", None, None, TIMESTAMP)
    ]
    assert table.publications() == {"fourth"}


def test_revise_preserves_other_users_runs_and_versions(spark, table):
    run = Publication("0.0", TIMESTAMP)
    earlier_run = Publication("0.0", TIMESTAMP - timedelta(microseconds=1))
    other_runs_df = earlier_run.stamp(make_run_df(spark, "0.0", 1)).union(
        make_run_df(spark, "0.0 ", 1)
    )

    def revise(row_user_ids, *revised_ids):
        table.revise(
            run,
            make_run_df(spark, "", *row_user_ids),
            make_df(spark, "base_user_id", zip(revised_ids)) if revised_ids else None,
        )
        assert_same_rows(
            table.read().where(~run.condition).select(*other_runs_df.columns),
            other_runs_df,
        )
        return [
            user_id
            for (user_id,) in collect_sorted_rows(
                table.read().where(run.condition), "base_user_id"
            )
        ]

    table.append(other_runs_df.union(make_run_df(spark, "0.0", 1, 2, 3)), "first")
    assert revise([2, 2, 4], 1, 2, 4) == [2, 2, 3, 4]
    assert revise([2], 2) == [2, 3, 4]
    assert table.publications() == {"first", run.name}
    table.replace(spark.createDataFrame(table.read().toArrow()), table.publications())
    assert revise([5], 3, 5) == [2, 4, 5]
    assert revise([6]) == [6]
    table.append(make_run_df(spark, "0.0", 7), "last", superseding="0.0")
    assert content(table) == [("0.0", 7), ("0.0 ", 1)]


def test_invalid_rows_leave_serving_table_unchanged(spark, table):
    valid_df = make_run_df(spark, "1.0", 1)
    table.replace(valid_df, ["good"])
    with pytest.raises(SchemaError, match="no column extra"):
        table.replace(valid_df.withColumn("extra", lit(1)))
    with pytest.raises(SchemaError, match="model_version is double"):
        table.append(valid_df.withColumn("model_version", lit(1.0)), "bad")
    with pytest.raises(PySparkException, match="base_user_id is required"):
        table.replace(make_run_df(spark, "1.0", 2, None), ["bad"])
    assert (content(table), table.publications()) == ([("1.0", 1)], {"good"})


def test_failed_replace_rolls_back_transaction(spark, database):
    table = open_serving_table(spark, Serving(database=database))
    table.replace(make_run_df(spark, "1.0", 1), ["good"])
    with pytest.raises(Exception, match="truncation"):
        table.replace(make_run_df(spark, "1.0", 2), ["too long" * 1000])
    assert (content(table), table.publications()) == ([("1.0", 1)], {"good"})
    with jdbc.transaction(spark, database) as txn:
        table_names = txn.column(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
    assert sorted(table_names) == ["RECOMMENDATIONS", "RECOMMENDATIONS_RUNS"]


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    original_write = DataFrameWriter.jdbc
    load_attempts = []

    def duplicate_first_load(writer, url, table, **kwargs):
        original_write(writer, url, table, **kwargs)
        load_attempts.append(table)
        if len(load_attempts) == 1:
            original_write(writer, url, table, mode="append", **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_load)
    table = open_serving_table(spark, Serving(database=database))
    table.append(make_run_df(spark, "2.0", 1, 2), "run")
    assert (content(table), len(load_attempts)) == ([("2.0", 1), ("2.0", 2)], 2)
