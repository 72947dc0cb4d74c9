"""Offer change history. Each change is a full snapshot of price and flags; the highest id breaks timestamp ties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from offerloom.functions import intervals
from offerloom.functions.joins import disable_broadcast, skew_join
from offerloom.functions.lineage import materialize
from offerloom.functions.ranking import with_row_index
from offerloom.functions.summaries import union_all
from offerloom.operators.offers import ACTIVE_CONDITION, MARKET_KEYS

OFFER_STATE_COLUMNS = ["offered_price", "enabled", "visible", "restricted"]

# The bid (effective price) of an active offer with a null price, above any valid price. Inactive offers have a null bid.
NULL_PRICE_SENTINEL = 10**8
# Sentinels in epoch microseconds that sort before and after any real timestamp.
DAWN, DUSK = -(2**63), 2**63 - 1


def build_offer_versions(offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Union initial offer states (null `changed_at`) with timestamped changes (null `course_id`), keyed by offer `id`."""
    valid_changes = changes.where("offer_id IS NOT NULL AND changed_at IS NOT NULL")
    return union_all(
        [
            offers,
            valid_changes.selectExpr(
                "offer_id AS id", *OFFER_STATE_COLUMNS, "changed_at", "id AS change_id"
            ),
        ]
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest `build_offer_versions` row per id. `course_id` is null until the initial offer row arrives."""
    latest = F.max(struct("changed_at", "change_id", *OFFER_STATE_COLUMNS)).alias(
        "latest"
    )
    return (
        versions.groupBy("id")
        .agg(F.max("course_id").alias("course_id"), latest)
        .select("id", "course_id", "latest.*")
    )


def compute_cheapest_periods(
    offers: DataFrame, changes: DataFrame, course_locations: DataFrame
) -> DataFrame:
    """Return the maximal periods in which an offer was among the cheapest in its market at a constant price.

    Each distinct change timestamp in a market gets a sequential index (`tick`). An offer's bids (effective prices) form
    tick intervals, the market's minimum bid is a step function over ticks, and the periods are where the two are equal.
    However many changes an offer or market has, they are never cross-joined with its offers or sorted in a single task.
    """
    markets = course_locations.where("city_entries IS NOT NULL").select(
        "course_id", struct(*MARKET_KEYS).alias("market")
    )
    offer_markets = offers.join(markets, "course_id").select("id", "market")
    bid_expr = (
        f"if({ACTIVE_CONDITION}, coalesce(offered_price, {NULL_PRICE_SENTINEL}), NULL)"
    )
    event_micros = coalesce(unix_micros("changed_at"), lit(DAWN)).alias("moment")
    bids = build_offer_versions(offers, changes).select(
        "id", event_micros, "change_id", expr(bid_expr).alias("bid")
    )
    events = materialize(_filter_candidate_bids(bids, offer_markets))
    ticks = materialize(
        with_row_index(
            events.select("market", "moment").distinct(), ["market", "moment"], "tick"
        )[0]
    )
    indexed_bids = materialize(
        skew_join(events, disable_broadcast(ticks), ["market", "moment"]).select(
            "id", "tick", "bid"
        )
    )
    offer_intervals = intervals.spans(indexed_bids, "id", "bid")
    min_bids = materialize(
        intervals.lowest_at(ticks.select("tick"), offer_intervals, "bid").join(
            disable_broadcast(ticks), "tick"
        )
    )
    periods = intervals.intersect_intervals(
        offer_intervals, intervals.spans(min_bids, "market", "bid"), "bid"
    )
    event_time = when(~col("moment").isin(DAWN, DUSK), timestamp_micros("moment"))
    return (
        periods.join(
            disable_broadcast(
                ticks.select("tick", "market", event_time).toDF(
                    "start", "market", "valid_from"
                )
            ),
            "start",
        )
        .join(
            disable_broadcast(ticks.select("tick", event_time).toDF("end", "valid_to")),
            "end",
        )
        .selectExpr(
            "id AS id_offer",
            "market.*",
            f"CAST(nullif(bid, {NULL_PRICE_SENTINEL}) AS decimal(10, 2)) AS offered_price",
            "valid_from",
            "valid_to",
        )
    )


def _filter_candidate_bids(bids: DataFrame, offer_markets: DataFrame) -> DataFrame:
    """Return the market and the last bid per timestamp of each offer that could ever be the cheapest.

    The maximum bid of an always-active offer is an upper bound (`ceiling`) on its market's minimum bid. A bid above it
    can neither be the cheapest nor end another offer's period, so it is set to null. Each offer gets a closing null bid
    at `DUSK`, the maximum timestamp sentinel.
    """
    bid_ranges = bids.groupBy("id").agg(
        F.min("bid").alias("lowest"),
        expr("if(count(bid) = count(*), max(bid), NULL) AS highest"),
    )
    offers_with_bids = materialize(
        offer_markets.join(
            disable_broadcast(bid_ranges.where("lowest IS NOT NULL")), "id"
        )
    )
    upper_bounds = offers_with_bids.groupBy("market").agg(
        expr(f"coalesce(min(highest), {NULL_PRICE_SENTINEL}) AS ceiling")
    )
    offers_within_bound = skew_join(
        offers_with_bids, disable_broadcast(upper_bounds), "market"
    ).where("lowest <= ceiling")
    candidate_offers = materialize(
        offers_within_bound.select("id", "market", "ceiling")
    )
    candidate_bids = (
        skew_join(bids, disable_broadcast(candidate_offers), "id")
        .groupBy("id", "market", "moment")
        .agg(
            expr("max_by(if(bid <= ceiling, bid, NULL), coalesce(change_id, 0)) AS bid")
        )
    )
    return union_all(
        [
            candidate_bids,
            candidate_offers.select("id", "market", lit(DUSK).alias("moment")),
        ]
    )
