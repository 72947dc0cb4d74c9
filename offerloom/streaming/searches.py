"""Streaming jobs over the search log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.summaries import union_all
from offerloom.operators import demand, recommendations, searches
from offerloom.operators.offers import MARKET_KEYS
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import COUNT, DATE, ID, TEXT, columns
from offerloom.sources.tables import PendingCommit, TableSpec
from offerloom.streaming.runner import (
    append_to_files,
    read_source_stream,
    run_stateful_stream,
)

TOP_SEARCH_TABLES = {
    "top_searches": TableSpec(
        columns(
            base_user_id=ID,
            canonical_course_id=ID,
            city=TEXT,
            search_rank=COUNT,
            places=COUNT,
        ),
        key=["base_user_id"],
    )
}
DEMAND_TABLES = {
    "visitors": TableSpec(
        columns(search_day=DATE, canonical_course_id=ID, base_user_id=ID)
    ),
    "demand": TableSpec(
        columns(
            search_day=DATE, canonical_course_id=ID, n_searches=COUNT, n_users=COUNT
        ),
        key=demand.COURSE_DAY_KEYS,
    ),
}


def stream_search_ingest(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Ingest valid searches, quarantine invalid ones with a reason, and return the union of both.

    Other jobs can use the ingested searches as their `interests` table.
    """
    run = Run(spark, source)
    validated = searches.with_validation_status(
        read_source_stream(run, "interests"), run.sources["canonical_courses"]
    )
    streams_by_sink = {
        "searches": validated.where("status = 'valid'"),
        "search_quarantine": validated.where("status != 'valid'"),
    }
    return union_all(
        run_concurrently(
            spark,
            lambda name: append_to_files(run, name, streams_by_sink[name]),
            streams_by_sink,
        )
    )


def stream_search_offers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Join each incoming search by a reachable user to the baseline offers for its course and city."""
    run = Run(spark, source)
    market = run.market
    lookups = [
        market.user_contacts,
        recommendations.build_baseline_lookup(
            market.top_copurchased, market.cheapest_offers
        ),
    ]
    user_contacts, baseline_offers = run_concurrently(spark, materialize, lookups)
    search_offers = searches.filter_reachable_searches(
        _read_valid_search_stream(run), user_contacts
    ).join(baseline_offers, MARKET_KEYS)
    outbox = search_offers.selectExpr(
        "id AS search_id",
        "id_offer",
        "base_user_id",
        "contact_id",
        "channel",
        "buy",
        "prob",
    )
    return append_to_files(run, "outbox", outbox)


def stream_top_searches(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Incrementally maintain each reachable user's searches ranked in the top five.

    New searches can only demote existing ones, so the only state needed is the stored rows and the number of rank
    positions each occupies (`places`).
    """
    run = Run(spark, source)
    user_contacts = materialize(run.market.user_contacts)

    def explode_searches(top_searches: DataFrame) -> DataFrame:
        return top_searches.selectExpr(
            *searches.USER_COURSE_CITY_KEYS, "explode(sequence(1, places))"
        )

    def rerank_batch(batch: DataFrame, pending: PendingCommit) -> None:
        new_searches = materialize(
            searches.leading_searches(batch).join(
                user_contacts, "base_user_id", "left_semi"
            )
        )
        stored_searches = pending.read("top_searches").join(
            new_searches, "base_user_id", "left_semi"
        )
        pending.upsert(
            "top_searches",
            searches.leading_searches(
                explode_searches(stored_searches.unionByName(new_searches))
            ),
        )

    tables = run_stateful_stream(
        run,
        "top_searches",
        TOP_SEARCH_TABLES,
        _read_valid_search_stream(run),
        rerank_batch,
    )
    return tables.read("top_searches").drop("places")


def stream_daily_demand(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Incrementally count searches and distinct users per course and UTC day, including arbitrarily late data."""
    run = Run(spark, source)

    def update_counts(batch: DataFrame, pending: PendingCommit) -> None:
        visits = materialize(demand.count_daily_visits(batch))
        in_batch_date_range = col("search_day").between(
            *visits.agg(F.min("search_day"), F.max("search_day")).first()
        )
        new_visitors = pending.append_unseen(
            "visitors",
            visits,
            [*demand.COURSE_DAY_KEYS, "base_user_id"],
            among=in_batch_date_range,
        )
        affected_keys = visits.select(*demand.COURSE_DAY_KEYS).distinct()
        partial_counts = [
            pending.read("demand")
            .where(in_batch_date_range)
            .join(affected_keys, demand.COURSE_DAY_KEYS, "left_semi"),
            visits.select(*demand.COURSE_DAY_KEYS, "n_searches"),
            new_visitors.selectExpr(*demand.COURSE_DAY_KEYS, "1L AS n_users"),
        ]
        sum_exprs = (F.sum(name).alias(name) for name in ("n_searches", "n_users"))
        pending.upsert(
            "demand",
            union_all(partial_counts).groupBy(*demand.COURSE_DAY_KEYS).agg(*sum_exprs),
        )

    return run_stateful_stream(
        run,
        "daily_demand",
        DEMAND_TABLES,
        _read_valid_search_stream(run),
        update_counts,
    ).read("demand")


def _read_valid_search_stream(run: Run) -> DataFrame:
    return searches.valid_searches(
        read_source_stream(run, "interests"), run.sources["canonical_courses"]
    )
