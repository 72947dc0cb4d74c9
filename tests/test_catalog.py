"""Test the serving table in the Spark catalog from the perspective of a SQL-only client."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from offerloom.config import ConfigError, Serving
from offerloom.sources.catalog import digest
from offerloom.sources.schemas import SERVING_SCHEMA
from offerloom.sources.serving import open_serving_table
from tests.support import make_df, collect_sorted_rows
from tests.test_sources import make_run_df


@pytest.fixture
def place(tmp_path):
    return Serving(
        folder=f"{tmp_path}/sent offers",
        namespace=f"shop_{uuid.uuid4().hex}",
        table="sent_offers",
    )


def read_catalog_table(spark, serving_config):
    return spark.sql(f"SELECT * FROM {serving_config.namespace}.{serving_config.table}")


def test_replacing_a_version_leaves_files_of_similar_versions_untouched(spark, place):
    similar_versions = [
        "",
        " ",
        "1",
        "1.00",
        "1.0 ",
        "É",
        "É",
        "__HIVE_DEFAULT_PARTITION__",
        "it's /*",
        "x" * 500,
    ]
    table = open_serving_table(spark, place)
    label = "it's a */ ${label} 100%"
    similar_df = (
        make_run_df(spark, "1.0", 1)
        .drop("model_version")
        .crossJoin(make_df(spark, "model_version", zip(similar_versions)))
    )
    table.replace(similar_df.unionByName(make_run_df(spark, "1.0", 1)), [label])

    def collect_rows_with_file_names():
        return collect_sorted_rows(
            read_catalog_table(spark, place).selectExpr(
                "model_version", "base_user_id", "input_file_name()"
            )
        )

    rows_before = [row for row in collect_rows_with_file_names() if row[0] != "1.0"]
    table.append(make_run_df(spark, "1.0", 2), "second", superseding="1.0")
    assert [row[0] for row in rows_before] == sorted(similar_versions)
    assert [
        row[:2] for row in set(collect_rows_with_file_names()) ^ set(rows_before)
    ] == [("1.0", 2)]
    assert table.publications() == {label, "second"}


def test_version_filter_prunes_other_partitions(spark, place):
    versions = ["1.0", "2.0", "", "it's ${odd} É"]
    for user_id, version in enumerate(versions):
        open_serving_table(spark, place).append(
            make_run_df(spark, version, user_id), f"run {user_id}"
        )
    (corrupt_file,) = Path(place.folder).glob(f"part=*-{digest('1.0')}/*.parquet")
    # Corrupt the file so that any query that opens it fails.
    corrupt_file.write_bytes(b"x" * corrupt_file.stat().st_size)
    df = read_catalog_table(spark.newSession(), place)
    for user_id, version in list(enumerate(versions))[1:]:
        assert collect_sorted_rows(
            df.where(df.model_version == version), "base_user_id", "model_version"
        ) == [(user_id, version)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()


def test_dropping_unused_partitions_preserves_rows(spark, place):
    table = open_serving_table(spark, place)
    assert not table.unused_parts()
    table.replace(
        make_run_df(spark, "1.0", 1).unionByName(make_run_df(spark, "2.0", 2))
    )
    assert not table.unused_parts()
    table.append(make_run_df(spark, "1.0", 3), "second", superseding="1.0")
    (superseded_partition,) = table.unused_parts()
    spark.sql(
        f"ALTER TABLE {place.namespace}.{place.table}_parts DROP PARTITION (part = '{superseded_partition}')"
    )
    assert collect_sorted_rows(
        read_catalog_table(spark, place), "model_version", "base_user_id"
    ) == [("1.0", 3), ("2.0", 2)]
    assert not table.unused_parts()


def test_preexisting_table_is_readable_rejects_append_and_is_backed_up_on_replace(
    spark, place
):
    spark.sql(f"CREATE NAMESPACE {place.namespace}")
    existing_df = spark.createDataFrame([], SERVING_SCHEMA).unionByName(
        make_run_df(spark, "old", 1), allowMissingColumns=True
    )
    existing_df.write.saveAsTable(f"{place.namespace}.{place.table}")
    table = open_serving_table(spark, place)
    assert collect_sorted_rows(table.read(), "model_version") == [("old",)]
    with pytest.raises(ConfigError, match="only be read or replaced"):
        table.append(make_run_df(spark, "2.0", 2), "refused")

    table.replace(make_run_df(spark, "1.0", 1).where("false"))

    assert read_catalog_table(spark, place).isEmpty()
    (backup_table,) = spark.catalog.listTables(place.namespace, "*_replaced_*")
    assert spark.table(f"{place.namespace}.{backup_table.name}").count() == 1
