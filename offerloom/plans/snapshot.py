"""A snapshot of per-user data, stored in tables bucketed by user id.

Every recommendation job joins a user's contact, searches and purchases, which would otherwise shuffle each table. With
a snapshot, these become bucketed joins. The raw logs are not bucketed because of skew: a shared account would put a
third of their rows in one bucket. They are first reduced to tables whose rows per user are bounded by the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from offerloom.config import ConfigError
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.measures import Metrics
from offerloom.operators import purchases, rates, searches
from offerloom.plans.marketplace import Marketplace
from offerloom.sources.buckets import BucketSpec
from offerloom.sources.schemas import COUNT, ID, TEXT, columns
from offerloom.sources.tables import Commit, PendingCommit, TableSpec

USER_KEY = "base_user_id"
BUCKETED_SCHEMAS = {
    "user_contacts": columns(base_user_id=ID, contact_id=ID, channel=TEXT),
    "identity_counts": columns(base_user_id=ID, n_identities=COUNT),
    "leading_searches": columns(
        base_user_id=ID,
        canonical_course_id=ID,
        city=TEXT,
        search_rank=COUNT,
        places=COUNT,
    ),
    "searched_courses": columns(base_user_id=ID, searched=ID),
    "bought_courses": columns(base_user_id=ID, buy=ID),
}
# Wish lists are unbounded in size, so they are stored unbucketed alongside the other tables.
_WISH_LISTS_SCHEMA = columns(
    base_user_id=ID,
    contact_id=ID,
    channel=TEXT,
    canonical_course_id=ID,
    n_rows=COUNT,
    city=TEXT,
)
USER_TABLES = {
    name: TableSpec(schema)
    for name, schema in {**BUCKETED_SCHEMAS, "wish_lists": _WISH_LISTS_SCHEMA}.items()
}
# Source tables that the recommendation jobs no longer read once there is a snapshot.
SNAPSHOTTED_SOURCES = {
    "users",
    "leads",
    "interests",
    "wishes",
    "course_orders",
    "line_items",
}
# Per-table functions that reduce the union of two partial results to the result for the full search log.
_SEARCH_MERGE_FUNCTIONS = {
    "leading_searches": searches.merged_leaders,
    "searched_courses": lambda df: df.distinct(),
}


def write_snapshot(
    market: Marketplace,
    pending_commit: PendingCommit,
    n_buckets: int,
    incremental: bool = False,
) -> Metrics:
    """Write `USER_TABLES` to a pending commit, and return the count and id range of the searches read.

    If `incremental`, only searches above the last snapshot's high-water mark are read and merged into its buckets.
    Falls back to a full scan if the bucket count or the catalogue, which determines the valid searches, has changed.
    """
    spark = pending_commit.tables.spark
    bucket_spec = BucketSpec(USER_KEY, n_buckets)
    (catalogue_hash,) = (
        market.sources["canonical_courses"]
        .selectExpr("bit_xor(DISTINCT xxhash64(id))")
        .first()
    )
    fingerprint = {"n_buckets": n_buckets, "catalogue": catalogue_hash}
    can_merge = incremental and all(
        pending_commit.notes.get(name) == value for name, value in fingerprint.items()
    )
    watermark = pending_commit.notes.get("search_mark") if can_merge else None
    if watermark is not None:
        new_searches_df = materialize(market.sources.above("interests", watermark))
        market = market.with_activity(new_searches_df, market.sources["course_orders"])
    n_searches, max_id = (
        market.sources["interests"]
        .agg(count("*"), greatest(F.max("id"), lit(watermark)))
        .first()
    )
    market.keep_searches()

    def write_table(name: str) -> None:
        df = getattr(market, name)
        if name not in BUCKETED_SCHEMAS:
            pending_commit.replace(name, df)
            return
        folder = pending_commit.tables.new_folder(name, pending_commit.number)
        path = f"{pending_commit.tables.folder}/{folder}"
        if watermark is not None and name in _SEARCH_MERGE_FUNCTIONS:
            bucket_spec.merge(
                _read_bucketed_table(pending_commit, name),
                df,
                _SEARCH_MERGE_FUNCTIONS[name],
                path,
            )
        else:
            bucket_spec.write(df.select(*BUCKETED_SCHEMAS[name].names), path)
        pending_commit.folders[name] = [folder]

    run_concurrently(spark, write_table, USER_TABLES)
    pending_commit.notes.update(
        fingerprint,
        search_mark=max_id,
        figures={"user_contacts": market.figures["user_contacts"]},
    )
    return {"n_searches": n_searches, "above_id": watermark, "up_to_id": max_id}


class SnapshotMarketplace(Marketplace):
    """A marketplace that reads user tables from a snapshot, and offers and all other tables from `sources`."""

    def __init__(self, sources: Mapping[str, DataFrame], snapshot: Commit) -> None:
        super().__init__(sources)
        if not snapshot.number:
            raise ConfigError(
                f"there is no user snapshot in {snapshot.tables.folder}; run user_snapshot_job"
            )
        self.use(
            {name: _read_bucketed_table(snapshot, name) for name in BUCKETED_SCHEMAS}
        )
        # Treat these as already materialized too, because writing them out again would lose their partitioning.
        top_searches_df = self.user_contacts.join(
            self.leading_searches.drop("places"), USER_KEY
        )
        purchases_df = purchases.counted_purchases(
            self.bought_courses, self.identity_counts
        )
        self.use(
            {
                "top_searches": top_searches_df,
                "first_search": searches.first_search(top_searches_df),
                "counted_purchases": purchases_df,
            }
        )
        self.use({"wish_lists": snapshot.read("wish_lists")})
        self.figures.update(snapshot.notes["figures"])

    def open(self, names: Iterable[str]) -> None:
        super().open(name for name in names if name not in SNAPSHOTTED_SOURCES)

    def keep_searches(self, *names: str) -> None:
        self.keep("user_contacts", *names)

    @cached_property
    def search_buy_rates(self) -> DataFrame:
        pair_counts_df = rates.count_pairs(
            self.searched_courses, self.counted_purchases, join=_bucketed_join
        )
        return rates.normalize_pair_counts(pair_counts_df)


def _read_bucketed_table(snapshot: Commit, name: str) -> DataFrame:
    (folder,) = snapshot.folders[name]
    bucket_spec = BucketSpec(USER_KEY, snapshot.notes["n_buckets"])
    return bucket_spec.read(
        snapshot.tables.spark,
        f"{snapshot.tables.folder}/{folder}",
        BUCKETED_SCHEMAS[name],
    )


def _bucketed_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.join(right, key)
