"""Streaming jobs that update the cheapest offers from new offers and offer changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerloom.functions.joins import null_safe_join
from offerloom.functions.lineage import materialize
from offerloom.functions.summaries import symmetric_difference
from offerloom.operators import offer_changes, offers
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import ID, PRICE, SOURCE_SCHEMAS, TEXT, TIME, columns
from offerloom.sources.tables import PendingCommit, TableSpec
from offerloom.streaming.runner import (
    read_source_stream,
    read_multiplexed_stream,
    run_stateful_stream,
    extract_table_rows,
)

OFFER_TABLES = {
    "cheapest": TableSpec(
        columns(id_offer=ID, city=TEXT, canonical_course_id=ID, offered_price=PRICE),
        key=["id_offer"],
    )
}
CHANGE_TABLES = {
    **OFFER_TABLES,
    "offers": TableSpec(
        StructType(
            [*SOURCE_SCHEMAS["offers"], *columns(changed_at=TIME, change_id=ID)]
        ),
        key=["id"],
    ),
}


def stream_cheapest_offers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Update the cheapest active offers for each city and course as new offers arrive.

    An offer that has been undercut can never be the cheapest again, so the output table is the only state needed.
    """
    ctx = Run(spark, source)
    active_df = offers.active_offers(
        read_source_stream(ctx, "offers"), ctx.market.course_places
    ).select(*offers.OFFER_COLUMNS)

    def process_batch(batch_df: DataFrame, txn: PendingCommit) -> None:
        incoming_df = materialize(batch_df)
        markets_df = incoming_df.select(*offers.MARKET_KEYS).distinct()
        existing_df = null_safe_join(
            txn.read("cheapest"), markets_df, offers.MARKET_KEYS, "left_semi"
        )
        txn.upsert(
            "cheapest",
            offers.cheapest_offers(existing_df.unionByName(incoming_df)),
            removed=existing_df,
        )

    return run_stateful_stream(
        ctx, "cheapest_offers", OFFER_TABLES, active_df, process_batch
    ).read("cheapest")


def stream_offer_changes(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Update the cheapest offers as offers are added, repriced, deactivated and reactivated.

    The state holds the latest version of every offer, or the latest change if the offer has not arrived yet, so arrival
    order does not matter and an undercut offer can become the cheapest again. Only the markets that a micro-batch
    touches are recomputed.
    """
    ctx = Run(spark, source)
    ctx.market.keep("course_places")
    places_df = ctx.market.course_places

    def process_batch(batch_df: DataFrame, txn: PendingCommit) -> None:
        upsert_offers(
            txn,
            places_df,
            extract_table_rows(batch_df, "offers"),
            extract_table_rows(batch_df, "offer_changes"),
        )

    stream_df = read_multiplexed_stream(ctx, "offers", "offer_changes")
    return run_stateful_stream(
        ctx, "offer_changes", CHANGE_TABLES, stream_df, process_batch
    ).read("cheapest")


def upsert_offers(
    txn: PendingCommit,
    places_df: DataFrame,
    new_offers_df: DataFrame,
    changes_df: DataFrame,
) -> DataFrame:
    """Upsert offers and changes into `CHANGE_TABLES`, and return the markets whose set of cheapest offers changed."""
    incoming_df = offer_changes.get_latest_versions(
        offer_changes.build_offer_versions(new_offers_df, changes_df)
    )
    if txn.has("offers"):
        incoming_df = materialize(incoming_df)
        existing_df = txn.read("offers").join(incoming_df, "id", "left_semi")
        merged_df = materialize(
            offer_changes.get_latest_versions(existing_df.unionByName(incoming_df))
        )
        txn.upsert("offers", merged_df)
    else:
        merged_df = txn.replace("offers", incoming_df)
    markets_df = materialize(
        places_df.join(merged_df, "course_id", "left_semi")
        .select(*offers.MARKET_KEYS)
        .distinct()
    )
    affected_places_df = materialize(
        null_safe_join(places_df, markets_df, offers.MARKET_KEYS, "left_semi")
    )
    new_cheapest_df = offers.cheapest_offers(
        materialize(offers.active_offers(txn.read("offers"), affected_places_df))
    )
    old_cheapest_df = null_safe_join(
        txn.read("cheapest"), markets_df, offers.MARKET_KEYS, "left_semi"
    )
    txn.upsert("cheapest", new_cheapest_df, removed=old_cheapest_df)
    return (
        symmetric_difference(
            old_cheapest_df.drop("offered_price"), new_cheapest_df.drop("offered_price")
        )
        .select(*offers.MARKET_KEYS)
        .distinct()
    )
