"""Tests of exactly-once delivery from polled tables across source types, failures and concurrent pulls."""

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.readwriter import DataFrameReader

from offerloom.config import ConfigError, Sources, Streaming
from offerloom.functions.lineage import run_concurrently
from offerloom.functions.times import to_utc_ntz
from offerloom.plans.rates import RATE_TABLES
from offerloom.plans.run import Run
from offerloom.sources import jdbc
from offerloom.sources.feeds import Feed
from offerloom.sources.files import HadoopDirectory
from offerloom.sources.increments import LOG_TABLES
from offerloom.sources.readers import SourceTables
from offerloom.streaming import orders
from tests.messy import make_messy_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    recorded_plans,
    collect_sorted_rows,
    session_settings,
    make_source_df,
    write_tables,
)
from tests.test_increments import LONG_METADATA_CONF

TABLES = make_messy_tables()
INCREMENTAL_TABLES = (*LOG_TABLES, "line_items")
LOOKUP_TABLES = ("users", "offers", "courses", "canonical_courses")


@pytest.fixture
def source(spark, tmp_path):
    """Return a factory for source tables containing only the given rows."""

    def make_sources(**tables):
        return SourceTables(
            spark, Sources(str(write_tables(tmp_path / uuid.uuid4().hex, tables)))
        )

    return make_sources


def paid(*order_ids):
    return [(order_id, 1, "paid", False, None) for order_id in order_ids]


def delivered(spark, feed):
    return collect_sorted_rows(spark.read.parquet(feed.pattern))


def test_pull_reads_only_recent_ids_and_captures_late_commits(spark, source, tmp_path):
    feed = Feed(spark, str(tmp_path), "course_orders")
    min_id = -(2**63)
    snapshots = [[], [min_id], [min_id, 10], [min_id, 10], [min_id, 10, 20, 22]]
    assert [
        feed.pull(source(course_orders=paid(*ids)), id_overlap=5) for ids in snapshots
    ] == [0, 1, 1, 0, 2]

    with session_settings(spark, LONG_METADATA_CONF), recorded_plans() as plans:
        feed.pull(source(course_orders=paid(min_id, 10, 20, 21, 22)), id_overlap=5)

    (plan,) = plans
    assert plan.count("GreaterThan(id,17)") == 2
    assert plan.count("/delivery-") == 1
    assert delivered(spark, feed) == paid(min_id, 10, 20, 21, 22)
    assert list(feed.deliveries()) == [
        (5, 1, 22),
        (4, 2, 22),
        (3, 1, 10),
        (2, 1, min_id),
        (1, 0, None),
    ]


def test_tables_without_monotonic_ids_use_full_comparison(spark, source, tmp_path):
    leads_feed = Feed(spark, str(tmp_path), "leads")
    offers_feed = Feed(spark, str(tmp_path), "offers")
    lead = (1, None, 7)
    offer = (9, 1, None, True, True, False)
    before = source(leads=[lead], offers=[offer])
    after = source(
        leads=[lead, lead, (2, None, None)],
        offers=[(3, *offer[1:]), (*offer[:3], False, False, False)],
    )
    assert [
        feed.pull(snapshot)
        for feed in (leads_feed, offers_feed)
        for snapshot in (before, after, after)
    ] == [1, 2, 0, 1, 1, 0]
    assert delivered(spark, leads_feed) == [lead, lead, (2, None, None)]
    assert delivered(spark, offers_feed) == [(3, *offer[1:]), offer]


def test_failed_and_concurrent_pulls_do_not_lose_or_duplicate_rows(
    spark, source, tmp_path
):
    feed, concurrent_feed = (
        Feed(spark, str(tmp_path), "course_orders") for _ in range(2)
    )
    feed.pull(source(course_orders=paid(1)))
    with mock.patch.object(
        HadoopDirectory, "create_json", side_effect=RuntimeError
    ), mock.patch.object(HadoopDirectory, "remove"):
        with pytest.raises(RuntimeError):
            feed.pull(source(course_orders=paid(1, 2)))
    assert delivered(spark, feed) == paid(1)

    slow_source = source(course_orders=paid(1, 2, 3))

    def read_after_concurrent_pull(name, watermark):
        concurrent_feed.pull(source(course_orders=paid(1, 2)))
        return slow_source.above(name, watermark)

    with mock.patch.object(
        slow_source, "latest", read_after_concurrent_pull
    ), mock.patch.object(feed, "_undelivered", lambda df, _: df):
        assert feed.pull(slow_source) == 1
    assert delivered(spark, feed) == paid(1, 2, 3)
    assert len(list(Path(tmp_path).glob("course_orders/_staged-*"))) == 1


def test_rates_stream_reads_only_new_searches_orders_and_line_items_over_jdbc(
    spark, config, messy, tmp_path
):
    database = jdbc.create_embedded_database(spark, f"{tmp_path}/database")
    config = replace(
        config,
        sources=Sources(database=database),
        streaming=Streaming(polled=LOG_TABLES, id_overlap=0),
    )

    def append_rows(table_names, id_filter):
        for name in table_names:
            df = make_source_df(
                spark, name, [row for row in TABLES[name] if id_filter(row[0])]
            )
            ntz_df = (
                df.withColumn("created_at", to_utc_ntz("created_at"))
                if name in LOG_TABLES
                else df
            )
            output_df = (
                ntz_df.selectExpr("0L AS id", "*") if name == "line_items" else ntz_df
            )
            output_df.coalesce(1).write.jdbc(database.url, name, "append")

    append_rows(LOOKUP_TABLES, lambda _: True)
    append_rows(INCREMENTAL_TABLES, lambda row_id: row_id < 100)
    orders.stream_search_buy_rates(spark, config)
    append_rows(INCREMENTAL_TABLES, lambda row_id: row_id >= 100)
    with mock.patch.object(
        DataFrameReader, "jdbc", autospec=True, side_effect=DataFrameReader.jdbc
    ) as jdbc_spy:
        assert_same_rows(
            orders.stream_search_buy_rates(spark, config),
            run_reference_sql(messy, "search_buy_rates"),
        )
    predicates = {
        call.args[2]: call.kwargs["predicates"][0]
        for call in jdbc_spy.call_args_list
        if "predicates" in call.kwargs
    }
    assert [predicates[name].split(" AND ")[0] for name in INCREMENTAL_TABLES] == [
        '"id" > 99',
        '"id" > 99',
        '"order_id" > 99',
    ]


def test_running_stream_polls_catalog_and_reads_line_items_of_new_orders(
    spark, config, messy
):
    namespace = f"shop_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    streaming = Streaming(
        interval="100 milliseconds", polled=LOG_TABLES, poll_seconds=1
    )
    config = replace(config, sources=Sources(namespace=namespace), streaming=streaming)
    rate_tables = Run(spark, config).outputs("search_buy_rates", RATE_TABLES)

    def append_rows(name, id_filter=lambda _: True):
        df = make_source_df(
            writer_session, name, [row for row in TABLES[name] if id_filter(row[0])]
        )
        df.coalesce(1).write.saveAsTable(f"{namespace}.{name}", mode="append")

    def wait_for_batch(batch_number):
        deadline = time.monotonic() + 120
        while (
            rate_tables.current().number < batch_number
            and not stream_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    spark.sql(f"CREATE NAMESPACE {namespace}")
    run_concurrently(spark, append_rows, [*LOOKUP_TABLES, "interests"])
    for name in ("line_items", "course_orders"):
        append_rows(name, lambda order_id: order_id < 80)
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(orders.stream_search_buy_rates, spark, config)
        try:
            wait_for_batch(1)
            for name in ("line_items", "course_orders"):
                append_rows(name, lambda order_id: order_id >= 80)
            wait_for_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_same_rows(
            stream_future.result(), run_reference_sql(messy, "search_buy_rates")
        )


@pytest.mark.parametrize(
    "settings",
    [{"polled": ["leads"], "inboxes": {"leads": "/inbox"}}, {"id_overlap": -1}],
)
def test_invalid_streaming_settings_are_rejected(settings):
    with pytest.raises(ConfigError):
        Streaming(**settings)
