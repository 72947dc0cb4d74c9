"""Tests for updating table copies and rates through id-based incremental loads, corrections and repairs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.readwriter import DataFrameReader

from offerloom.config import ConfigError, Sources
from offerloom.functions.times import to_utc_ntz
from offerloom.operators import drift
from offerloom.plans import activity, increments, rates
from offerloom.plans.run import Run
from offerloom.sources import jdbc
from offerloom.sources import tables as table_sets
from offerloom.sources.increments import LOG_TABLES
from offerloom.sources.schemas import SchemaError
from tests.messy import BOUNDARY_TIMESTAMPS, make_messy_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    recorded_plans,
    collect_sorted_rows,
    session_settings,
    make_source_df,
    stopped_at_commit,
    write_tables,
)

TABLES = make_messy_tables()
LONG_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def truncate_log_tables(fraction):
    """Return the messy tables, keeping only the first `fraction` of searches and orders."""
    return {
        **TABLES,
        **{
            name: TABLES[name][: int(fraction * len(TABLES[name]))]
            for name in LOG_TABLES
        },
    }


def expected_pull(name, run_no, before, after):
    previous_rows, rows = before[name], after[name]
    max_created_at = max((row[4] for row in previous_rows if row[4]), default=None)
    n_late = sum(
        bool(max_created_at and row[4] and row[4] < max_created_at)
        for row in rows[len(previous_rows) :]
    )
    ids = [row[0] for row in rows]
    return (
        name,
        run_no,
        len(rows) - len(previous_rows),
        n_late,
        max(ids, default=None),
        len(rows),
        sum(ids),
    )


def test_extract_appends_only_new_rows_without_rewriting_files(
    spark, on_day, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_sets, "MAX_FOLDERS", 2)
    previous_tables, previous_files = truncate_log_tables(0), set()
    for day, fraction in enumerate([0, 0.4, 0.4, 0.7, 1]):
        tables = truncate_log_tables(fraction)
        config = on_day(day, tables, log_copies=f"{tmp_path}/copies")
        report = increments.incremental_extract_job(spark, config)
        assert collect_sorted_rows(report) == [
            expected_pull(name, day + 1, previous_tables, tables)
            for name in sorted(LOG_TABLES)
        ]
        current_files = set(Run(spark, config).sources["interests"].inputFiles())
        assert previous_files <= current_files
        previous_tables, previous_files = tables, current_files
    for name in LOG_TABLES:
        assert collect_sorted_rows(Run(spark, config).sources[name]) == TABLES[name]


def test_interrupted_extract_loads_rows_exactly_once_and_jobs_read_copies(
    spark, on_day, messy, tmp_path
):
    copy_options = {"log_copies": f"{tmp_path}/copies"}
    with pytest.raises(ConfigError, match="incremental_extract_job"):
        activity.newest_search(spark, on_day(0, TABLES, **copy_options))
    increments.incremental_extract_job(
        spark, on_day(1, truncate_log_tables(0.5), **copy_options)
    )
    config = on_day(2, TABLES, **copy_options)
    for committed in (False, True):
        with stopped_at_commit("copies", committed=committed):
            increments.incremental_extract_job(spark, config)
    report = increments.incremental_extract_job(spark, config)
    assert collect_sorted_rows(report) == [
        expected_pull(name, 2, truncate_log_tables(0.5), TABLES)
        for name in sorted(LOG_TABLES)
    ]
    assert_same_rows(
        activity.newest_search(
            spark, on_day(3, truncate_log_tables(0), **copy_options)
        ),
        run_reference_sql(messy, "newest_search"),
    )


def test_extract_fails_on_missing_column(spark, config, tmp_path):
    spark.read.parquet(config.sources.address("course_orders")).drop(
        "dirty"
    ).write.parquet(f"{tmp_path}/orders")
    config = replace(
        config,
        sources=replace(config.sources, tables={"course_orders": f"{tmp_path}/orders"}),
    )
    with pytest.raises(SchemaError, match="dirty is missing"):
        increments.incremental_extract_job(spark, config)
    assert not Path(config.work_folder).exists()


def test_jdbc_extract_reads_only_ids_above_watermark_in_balanced_partitions(
    spark, config, tmp_path, monkeypatch
):
    database = jdbc.create_embedded_database(spark, f"{tmp_path}/database")
    config = replace(config, sources=Sources(database=database))

    def append_rows(condition):
        for name in LOG_TABLES:
            df = make_source_df(spark, name, TABLES[name]).where(condition)
            ntz_df = df.withColumn("created_at", to_utc_ntz("created_at"))
            ntz_df.coalesce(1).write.jdbc(database.url, name, "append")

    append_rows("id < 100")
    increments.incremental_extract_job(spark, config)
    append_rows("id >= 100")
    original_jdbc = DataFrameReader.jdbc
    partition_sizes = {}

    def jdbc_spy(reader, url, name, **options):
        df = original_jdbc(reader, url, name, **options)
        if "predicates" in options:
            assert all(
                predicate.startswith('"id" > ') for predicate in options["predicates"]
            )
            partition_sizes[name] = [
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            ]
        return df

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc_spy)
    report = increments.incremental_extract_job(
        spark, replace(config, run_time=BOUNDARY_TIMESTAMPS[0])
    )
    initial_tables = {name: TABLES[name][:100] for name in LOG_TABLES}
    assert collect_sorted_rows(report) == [
        expected_pull(name, 2, initial_tables, TABLES) for name in sorted(LOG_TABLES)
    ]
    assert sum(partition_sizes["interests"]) == 600
    assert max(partition_sizes["interests"]) < 1.1 * 600 / database.connections


def test_rates_catch_up_reads_only_ids_above_watermark_and_matches_full_recompute(
    spark, on_day, messy
):
    initial_config = on_day(0, truncate_log_tables(0.5))
    initial_rates = rates.rates_catch_up_job(spark, initial_config)
    assert_same_rows(
        initial_rates.drop("qtd_before"),
        run_reference_sql(initial_config.sources.folder, "search_buy_rates"),
    )
    config = on_day(1, TABLES)
    with stopped_at_commit(rates.RATES_STATE_NAME):
        rates.rates_catch_up_job(spark, config)
    with session_settings(spark, LONG_METADATA_CONF), recorded_plans() as plans:
        merged_rates = rates.rates_catch_up_job(spark, config)
    for name in LOG_TABLES:
        (scan,) = plans.matching(f"/{name}.parquet")
        assert f"GreaterThan(id,{len(TABLES[name]) // 2 - 1})" in scan
    (scan,) = plans.matching("/line_items.parquet")
    assert f"GreaterThan(order_id,{len(TABLES['course_orders']) // 2 - 1})" in scan
    assert_same_rows(
        merged_rates.drop("qtd_before"), run_reference_sql(messy, "search_buy_rates")
    )
    previous_counts = collect_sorted_rows(
        merged_rates.where("qtd_before > 0"), "searched", "buy", "qtd_before"
    )
    assert previous_counts == collect_sorted_rows(
        initial_rates, "searched", "buy", "qtd"
    )


def test_purchase_is_retracted_for_all_identities_when_no_paid_order_remains(
    spark, on_day
):
    def make_order(order_id, user_id, step="paid", dirty=False):
        return order_id, user_id, step, dirty, None

    tables = {
        "users": [(10, 1), (11, 1), (20, 2)],
        "canonical_courses": [(5, ""), (6, ""), (7, "")],
        "courses": [(6, 0, 6), (7, 0, 7)],
        "offers": [(course, course, None, True, True, False) for course in (6, 7)],
        "interests": [(user, user, 5, "", None, "") for user in (1, 2)],
        "course_orders": [make_order(1, 1), make_order(2, 1), make_order(3, 2)],
        "line_items": [(1, 6), (1, 6), (2, 6), (3, 7)],
    }
    with pytest.raises(ConfigError, match="no rates are stored"):
        rates.purchase_retraction_job(spark, on_day(0, tables))
    rates.incremental_rates_job(spark, on_day(0, tables))
    steps = [
        (
            [make_order(1, 1, "refunded")] * 2,
            [(5, 6, 2, 2, 3, 2 / 3), (5, 7, 1, 1, 3, 1 / 3)],
        ),
        (
            [make_order(1, 1, "refunded"), make_order(2, 1, dirty=True)],
            [(5, 6, 2, 0, None, None), (5, 7, 1, 1, 1, 1)],
        ),
        (
            [make_order(2, 2), make_order(3, 2), make_order(3, 2, "refunded")],
            [(5, 6, 0, 1, 1, 1), (5, 7, 1, 0, None, None)],
        ),
    ]
    for day, (corrections, expected) in enumerate(steps, start=1):
        config = on_day(
            day,
            {
                **tables,
                "interests": [],
                "course_orders": [],
                "order_corrections": corrections,
            },
        )
        assert (
            collect_sorted_rows(rates.purchase_retraction_job(spark, config))
            == expected
        )


def test_repair_updates_copies_and_propagates_corrections_to_rates(
    spark, on_day, tmp_path, monkeypatch
):
    monkeypatch.setattr(drift, "BLOCK_BITS", 2)
    copy_options = {"log_copies": f"{tmp_path}/copies"}
    orders = TABLES["course_orders"]
    swapped_rows = [(700, None, 3, "", None, ""), (700, 3, None, "", None, "")]
    initial_tables = {
        **TABLES,
        "course_orders": orders[9:],
        "interests": [*TABLES["interests"], swapped_rows[0]],
    }
    increments.incremental_extract_job(spark, on_day(0, initial_tables, **copy_options))
    rates.rates_catch_up_job(spark, on_day(0, initial_tables, **copy_options))
    refunded_orders = [(*row[:2], "refunded", *row[3:]) for row in orders[20:90]]
    current_orders = orders[:20] + refunded_orders + orders[120:]
    current_tables = {
        **TABLES,
        "course_orders": current_orders,
        "interests": [*TABLES["interests"], swapped_rows[1]],
    }
    config = on_day(1, current_tables, **copy_options)

    repairs = collect_sorted_rows(increments.extract_repair_job(spark, config))

    ids_by_kind = {
        "missed": range(9),
        "changed": range(20, 90),
        "deleted": range(90, 120),
    }
    expected_order_repairs = [
        ("course_orders", order_id, kind)
        for kind, order_ids in ids_by_kind.items()
        for order_id in order_ids
    ]
    assert repairs == [*expected_order_repairs, ("interests", 700, "changed")]
    assert [
        collect_sorted_rows(Run(spark, config).sources[name]) for name in LOG_TABLES
    ] == [current_tables[name] for name in LOG_TABLES]
    assert increments.extract_repair_job(spark, config).isEmpty()
    for committed in (False, True):
        with stopped_at_commit(rates.RATES_STATE_NAME, committed=committed):
            rates.purchase_retraction_job(spark, config)
    corrected_rates = rates.purchase_retraction_job(spark, config)
    assert not corrected_rates.where("qtd = 0").isEmpty()
    assert_same_rows(
        corrected_rates.where("qtd > 0").drop("qtd_before"),
        run_reference_sql(config.sources.folder, "search_buy_rates"),
    )
    assert (
        rates.purchase_retraction_job(spark, on_day(2, current_tables, **copy_options))
        .where("qtd != qtd_before")
        .isEmpty()
    )
