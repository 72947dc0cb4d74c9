"""Baseline recommendations, updated incrementally from four input streams."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.functions.joins import lookup_table, null_safe_join
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.measures import write_with_metrics
from offerloom.functions.summaries import symmetric_difference, union_all
from offerloom.operators import rates, recommendations, searches
from offerloom.plans.marketplace import PURCHASE_LOOKUPS
from offerloom.plans.rates import RATE_TABLES, merge_rates
from offerloom.plans.run import Run, ConfigSource
from offerloom.plans.versions import BASELINE, BASELINE_COLUMNS, CONTEXT_COLUMNS
from offerloom.sources.schemas import ID, REAL, TEXT, columns
from offerloom.sources.tables import Commit, PendingCommit, TableSpec
from offerloom.streaming.contacts import CONTACT_TABLES, reassign_contacts
from offerloom.streaming.offers import CHANGE_TABLES, upsert_offers
from offerloom.streaming.runner import (
    read_multiplexed_stream,
    run_stateful_stream,
    extract_table_rows,
)
from offerloom.streaming.served import resolve_stream_publication

STREAMED_SOURCES = ("leads", "interests", "course_orders", "offer_changes")
BASELINE_TABLES = {
    **CONTACT_TABLES,
    **RATE_TABLES,
    **CHANGE_TABLES,
    "anchors": TableSpec(
        columns(base_user_id=ID, canonical_course_id=ID, city=TEXT),
        key=["base_user_id"],
    ),
    "proposals": TableSpec(
        columns(searched=ID, buy=ID, mean_rank=REAL, prob=REAL), key=["searched"]
    ),
}


def stream_baseline_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Incrementally update one run of version 0.0 as leads, searches, orders and offer changes arrive.

    After every micro-batch the run matches what `baseline_job` would publish from all data so far. Each micro-batch
    updates contacts, first searches, proposed courses and cheapest offers, then rewrites the rows of only those users
    affected by a change to any of the four. The initial offers snapshot is loaded in the first micro-batch.
    """
    ctx = Run(spark, source)
    market = ctx.market
    market.keep("course_places", *PURCHASE_LOOKUPS)

    def process_batch(batch_df: DataFrame, txn: PendingCommit) -> None:
        # Each use of the raw batch rereads all columns of all four streams; materializing it allows column pruning.
        materialized_df = materialize(batch_df)
        leads_df, interests_df, orders_df, changes_df = (
            extract_table_rows(materialized_df, name) for name in STREAMED_SOURCES
        )
        batch_market = market.with_arrivals(interests_df, orders_df)
        is_first_batch = not txn.has("offers")
        new_offers_df = (
            market.sources["offers"]
            if is_first_batch
            else market.sources["offers"].limit(0)
        )
        update_tasks = [
            lambda: reassign_contacts(txn, market.sources["users"], leads_df),
            lambda: _update_anchors(txn, batch_market.valid_searches),
            lambda: _recompute_top_courses(txn, merge_rates(txn, batch_market)),
            lambda: upsert_offers(txn, market.course_places, new_offers_df, changes_df),
        ]
        changed_dfs = run_concurrently(spark, operator.call, update_tasks)
        publication = resolve_stream_publication(ctx, txn, BASELINE)
        if is_first_batch or publication.name not in ctx.serving.publications():
            ctx.serving.revise(publication, _recommend(txn, txn.read("anchors")))
            return
        affected_users_df, metrics = write_with_metrics(
            _concerned_users(txn, *changed_dfs)
        )
        if metrics["n_rows"]:
            anchors_df = materialize(
                txn.read("anchors").join(affected_users_df, "base_user_id", "left_semi")
            )
            ctx.serving.revise(
                publication, _recommend(txn, anchors_df), affected_users_df
            )

    stream_df = read_multiplexed_stream(ctx, *STREAMED_SOURCES).withColumn(
        "interests", col("interests").dropFields("id", "created_at")
    )
    snapshot = run_stateful_stream(
        ctx, "baseline", BASELINE_TABLES, stream_df, process_batch
    )
    published_df = ctx.serving.read().where(
        resolve_stream_publication(ctx, snapshot, BASELINE).condition
    )
    return published_df.select(*BASELINE_COLUMNS, "last_update_recommendation")


def _update_anchors(txn: PendingCommit, valid_searches_df: DataFrame) -> DataFrame:
    """Upsert each user's first search (anchor) and return the new or changed rows.

    All users are tracked, since any of them may become reachable later.
    """
    incoming_df = searches.leading_searches(valid_searches_df, ranks=1).select(
        *searches.USER_COURSE_CITY_KEYS
    )
    if not txn.has("anchors"):
        return txn.replace("anchors", incoming_df)
    incoming_df = materialize(incoming_df)
    existing_df = materialize(
        txn.read("anchors").join(incoming_df, "base_user_id", "left_semi")
    )
    merged_df = searches.leading_searches(
        existing_df.union(incoming_df), ranks=1
    ).select(*searches.USER_COURSE_CITY_KEYS)
    changed_df = materialize(
        null_safe_join(
            merged_df, existing_df, searches.USER_COURSE_CITY_KEYS, "left_anti"
        )
    )
    txn.upsert("anchors", changed_df)
    return changed_df


def _recompute_top_courses(
    txn: PendingCommit, updated_courses_df: DataFrame
) -> DataFrame:
    """Recompute the top co-purchased courses for the searched courses in `updated_courses_df`.

    Return the searched courses whose proposed courses or probabilities changed.
    """
    existing_df, rates_df = (
        txn.read(name).join(updated_courses_df, "searched", "left_semi")
        for name in ("proposals", "rates")
    )
    recomputed_df = materialize(
        rates.top_copurchased(rates_df).select(*existing_df.columns)
    )
    txn.upsert("proposals", recomputed_df, removed=updated_courses_df)
    return (
        symmetric_difference(
            existing_df.drop("mean_rank"), recomputed_df.drop("mean_rank")
        )
        .select("searched")
        .distinct()
    )


def _concerned_users(
    snapshot: Commit,
    contact_changes_df: DataFrame,
    anchor_changes_df: DataFrame,
    proposal_changes_df: DataFrame,
    market_changes_df: DataFrame,
) -> DataFrame:
    """Return the users affected by a change to their contact, first search, proposed courses or cheapest offers."""
    proposal_changes_df, market_changes_df = run_concurrently(
        snapshot.tables.spark, materialize, [proposal_changes_df, market_changes_df]
    )
    anchors_df = snapshot.read("anchors").withColumnRenamed(
        "canonical_course_id", "searched"
    )
    same_city_df = anchors_df.join(
        market_changes_df.select("city").distinct(), "city", "left_semi"
    )
    candidates_df = same_city_df.join(snapshot.read("proposals"), "searched", "left")
    offer_affected_df = null_safe_join(
        candidates_df,
        market_changes_df.toDF("city", "buy"),
        ["city", "buy"],
        "left_semi",
    )
    affected_dfs = (
        contact_changes_df,
        anchor_changes_df,
        anchors_df.join(proposal_changes_df, "searched", "left_semi"),
        offer_affected_df,
    )
    return union_all(df.select("base_user_id") for df in affected_dfs).distinct()


def _recommend(snapshot: Commit, anchors_df: DataFrame) -> DataFrame:
    first_search_df = snapshot.read("user_contacts").join(anchors_df, "base_user_id")
    lookup_dfs = [
        snapshot.read("proposals"),
        snapshot.read("cheapest").drop("offered_price"),
    ]
    proposals_df, cheapest_df = run_concurrently(
        snapshot.tables.spark, lookup_table, lookup_dfs
    )
    candidates_df = recommendations.baseline_candidates(first_search_df, proposals_df)
    return recommendations.baseline_offers(candidates_df, cheapest_df).drop(
        *CONTEXT_COLUMNS
    )
