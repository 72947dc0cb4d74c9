"""Track the cheapest offers in Spark's state store, so a micro-batch's cost depends only on the keys it touches.

A change identifies only an offer, but prices are compared per market. Two grouping keys require two chained queries:

1. Keyed by offer, a streaming aggregation keeps the latest version. Changes are partially aggregated before the
   shuffle, so a frequently updated offer is not a hot key. Each offer that a micro-batch touches is emitted as a *bid*.
2. Keyed by market, a *book* keeps the latest bid for each offer and emits the lowest bids whenever they change. A large
   market is hash-partitioned into several books.

Bids are versioned, so the result is unaffected by out-of-order delivery or by duplicates after a restart.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from offerloom.functions.joins import null_safe_join
from offerloom.functions.lineage import materialize
from offerloom.operators import offers
from offerloom.operators.offer_changes import (
    DAWN,
    OFFER_STATE_COLUMNS,
    NULL_PRICE_SENTINEL,
    build_offer_versions,
)
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import COUNT, ID, PRICE, TEXT, columns
from offerloom.sources.tables import PendingCommit, TableSpec
from offerloom.streaming.runner import read_source_stream, run_stateful_stream, relay

OFFERS_PER_BOOK = 4096
# Bids are in cents. An inactive offer stays in its book to retain its version, with a sentinel bid that never wins.
UNPRICED = 100 * NULL_PRICE_SENTINEL
INACTIVE = 100 * NULL_PRICE_SENTINEL + 1

BID_COLUMNS = ["id_offer", "moment", "change_id", "cents"]
BEST_BIDS_SCHEMA = columns(book=TEXT, id_offer=ID, cents=COUNT)
BOOK_TABLES = {
    "leaders": TableSpec(
        columns(
            book=TEXT,
            id_offer=ID,
            city=TEXT,
            canonical_course_id=ID,
            offered_price=PRICE,
        ),
        key=["book"],
    )
}


def stream_offer_books(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Update the cheapest offers like `stream_offer_changes`, without scanning stored offers in any micro-batch.

    This suits many offers and small, frequent micro-batches. The stored table holds each book's best bids, and the
    result is the cheapest of these per market. An offer stays in the market that its course had when the offer arrived.
    """
    ctx = Run(spark, source)

    def process_batch(batch_df: DataFrame, txn: PendingCommit) -> None:
        updates_df = materialize(batch_df)
        market_col = from_json("book", "city string, canonical_course_id bigint").alias(
            "market"
        )
        price_expr = f"CAST(CAST(nullif(cents, {UNPRICED}) AS decimal(12, 0)) / 100 AS decimal(10, 2)) AS offered_price"
        active_df = updates_df.where(f"cents != {INACTIVE}").select("*", market_col)
        txn.upsert(
            "leaders",
            active_df.selectExpr("book", "id_offer", "market.*", price_expr),
            removed=updates_df,
        )

    with relay(ctx, "offer_bids", _read_bid_stream(ctx)) as bids_df:
        best_bids_df = bids_df.groupBy("book").applyInPandasWithState(
            _update_book_state,
            BEST_BIDS_SCHEMA,
            "bids binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        snapshot = run_stateful_stream(
            ctx, "offer_books", BOOK_TABLES, best_bids_df, process_batch
        )
    return offers.cheapest_offers(snapshot.read("leaders"))


def merge_bids(book: np.ndarray, new_bids: np.ndarray) -> np.ndarray:
    """Return the latest bid for each offer, sorted by offer ID. Array columns follow `BID_COLUMNS`."""
    bids = np.concatenate([book, new_bids])
    bids = bids[np.lexsort(bids.T[::-1])]
    return bids[np.append(bids[1:, 0] != bids[:-1, 0], True)]


def get_best_bids(book: np.ndarray) -> np.ndarray:
    """Return the offer ID and price in cents of the lowest active bids."""
    cents = book[:, -1]
    return book[cents == cents.min(initial=UNPRICED)][:, [0, -1]]


def _update_book_state(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new bids into a book's state and emit its best bids if they changed.

    A book that loses its last active offer emits one inactive bid as a tombstone.
    """
    book = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, len(BID_COLUMNS)
    )
    previous_best = get_best_bids(book)
    for batch in batches:
        book = merge_bids(book, np.column_stack([batch[name] for name in BID_COLUMNS]))
    state.update((book.tobytes(),))
    current_best = get_best_bids(book)
    if not np.array_equal(previous_best, current_best):
        id_offer, cents = (current_best if len(current_best) else book[:1, [0, -1]]).T
        yield pd.DataFrame({"book": key[0], "id_offer": id_offer, "cents": cents})


def _read_bid_stream(ctx: Run) -> DataFrame:
    """Stream the `book` and latest `BID_COLUMNS` values of each received offer whose course is in a known city."""
    book = to_json(
        struct(*offers.MARKET_KEYS, expr("pmod(xxhash64(id), n_books) AS number"))
    ).alias("book")
    offers_df = (
        read_source_stream(ctx, "offers")
        .join(_with_book_counts(ctx), "course_id")
        .select("id", *OFFER_STATE_COLUMNS, book)
    )
    cents_expr = f"if({offers.ACTIVE_CONDITION}, coalesce(bigint(100 * offered_price), {UNPRICED}), {INACTIVE}) AS cents"
    bids_df = build_offer_versions(
        offers_df, read_source_stream(ctx, "offer_changes")
    ).selectExpr(
        "id AS id_offer",
        "book",
        f"coalesce(unix_micros(changed_at), {DAWN}L) AS moment",
        "coalesce(change_id, 0) AS change_id",
        cents_expr,
    )
    latest_df = bids_df.groupBy("id_offer").agg(
        F.max("book").alias("book"), F.max(struct(*BID_COLUMNS[1:])).alias("latest")
    )
    return latest_df.where("book IS NOT NULL").select("book", "id_offer", "latest.*")


def _with_book_counts(ctx: Run) -> DataFrame:
    """Return the courses in known cities, with the number of books their market needs for the current offers table.

    Offers stay in the book they were first assigned to, so the number can safely change between restarts.
    """
    ctx.market.keep("course_places")
    places_df = ctx.market.course_places.where("city_entries IS NOT NULL").select(
        "course_id", *offers.MARKET_KEYS
    )
    offer_counts_df = (
        ctx.sources["offers"]
        .join(places_df, "course_id")
        .groupBy(*offers.MARKET_KEYS)
        .count()
    )
    large_markets_df = materialize(offer_counts_df.where(f"count > {OFFERS_PER_BOOK}"))
    n_books_expr = f"coalesce(ceil(count / {OFFERS_PER_BOOK}), 1) AS n_books"
    return materialize(
        null_safe_join(
            places_df, large_markets_df, offers.MARKET_KEYS, "left"
        ).selectExpr(*places_df.columns, n_books_expr)
    )
