"""Streaming jobs that process searches and orders together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence

from offerloom.functions.lineage import materialize
from offerloom.functions.times import MICROS_PER_DAY, period_index
from offerloom.operators import attribution, purchases, searches
from offerloom.plans.marketplace import PURCHASE_LOOKUPS
from offerloom.plans.rates import RATE_TABLES, merge_rates, find_reweighted_buyers
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import ID, SOURCE_SCHEMAS, TIME, columns, create_empty_df
from offerloom.sources.tables import PendingCommit, TableSpec
from offerloom.streaming.runner import (
    read_multiplexed_stream,
    run_stateful_stream,
    extract_table_rows,
)

ACTIVITY_SOURCES = ("interests", "course_orders")
MAX_PUSHDOWN_DAYS = 1000

ATTRIBUTION_TABLES = {
    "searches": TableSpec(
        columns(id=ID, base_user_id=ID, canonical_course_id=ID, created_at=TIME)
    ),
    "orders": TableSpec(
        columns(
            order_id=ID, base_user_id=ID, created_at=TIME, search_id=ID, searched=ID
        ),
        key=["order_id"],
    ),
}


def stream_search_buy_rates(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Incrementally update search-to-purchase rates as searches and orders arrive, in either order.

    Identities added to or removed from buyers are picked up each time the stream starts. An order that is
    redelivered in a later batch, for example after a refund, replaces its previous version. Each batch re-reads
    the line items for its own orders.
    """
    run = Run(spark, source)
    run.market.keep(*PURCHASE_LOOKUPS)
    tables = run.outputs("search_buy_rates", RATE_TABLES)
    if tables.current().has("rates"):
        reweighted_buyers = materialize(
            find_reweighted_buyers(tables.current(), run.market)
        )
        if not reweighted_buyers.isEmpty():
            market_without_activity = run.market.with_activity(
                *(
                    create_empty_df(spark, SOURCE_SCHEMAS[name])
                    for name in ACTIVITY_SOURCES
                )
            )
            with tables.change() as pending:
                merge_rates(pending, market_without_activity, reweighted_buyers)

    def merge_batch(batch: DataFrame, pending: PendingCommit) -> None:
        merge_rates(
            pending,
            run.market.with_arrivals(
                *(extract_table_rows(batch, name) for name in ACTIVITY_SOURCES)
            ),
        )

    return run_stateful_stream(
        run,
        "search_buy_rates",
        RATE_TABLES,
        read_multiplexed_stream(run, *ACTIVITY_SOURCES),
        merge_batch,
    ).read("rates")


def stream_search_to_order(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Attribute each paid order to the user's last search in the prior week, re-attributing when searches arrive late."""
    run = Run(spark, source)
    courses = run.sources["canonical_courses"]

    def attribute_batch(batch: DataFrame, pending: PendingCommit) -> None:
        valid_searches = searches.valid_searches(
            extract_table_rows(batch, "interests"), courses
        )
        new_searches = pending.append(
            "searches",
            valid_searches.where("created_at IS NOT NULL").sortWithinPartitions(
                "created_at"
            ),
        )
        new_orders = purchases.paid_orders(
            extract_table_rows(batch, "course_orders")
        ).where("created_at IS NOT NULL")
        affected_orders = _filter_to_event_window(
            pending.read("orders"), new_searches, after=attribution.LOOKBACK_DAYS
        )
        orders = materialize(
            new_orders.unionByName(affected_orders.select(*new_orders.columns))
        )
        candidate_searches = materialize(
            _filter_to_event_window(
                pending.read("searches"), orders, before=attribution.LOOKBACK_DAYS
            )
        )
        pending.upsert(
            "orders", attribution.attribute_orders(orders, candidate_searches)
        )

    stream = read_multiplexed_stream(run, *ACTIVITY_SOURCES)
    return (
        run_stateful_stream(
            run, "attribution", ATTRIBUTION_TABLES, stream, attribute_batch
        )
        .read("orders")
        .drop("created_at")
    )


def _filter_to_event_window(
    stored_df: DataFrame, events: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Return stored rows from `before` UTC days before to `after` UTC days after any event of the same user.

    If the windows cover at most `MAX_PUSHDOWN_DAYS` distinct days, they are also pushed down as literal predicates
    so that files outside them are skipped.
    """
    day = period_index("created_at", MICROS_PER_DAY)
    window_days = events.select(
        "base_user_id", explode(sequence(day - before, day + after)).alias("day")
    )
    user_days = materialize(window_days.distinct())
    days = {
        day_index
        for (day_index,) in user_days.select("day")
        .distinct()
        .take(MAX_PUSHDOWN_DAYS + 1)
    }
    if len(days) <= MAX_PUSHDOWN_DAYS:
        next_days = {day_index + 1 for day_index in days}
        range_predicates = (
            f"created_at >= timestamp_micros({start * MICROS_PER_DAY}) AND created_at < timestamp_micros({end * MICROS_PER_DAY})"
            for start, end in zip(sorted(days - next_days), sorted(next_days - days))
        )
        stored_df = stored_df.where(" OR ".join(range_predicates) or "false")
    return (
        stored_df.withColumn("day", day)
        .join(user_days, user_days.columns, "left_semi")
        .select(*stored_df.columns)
    )
