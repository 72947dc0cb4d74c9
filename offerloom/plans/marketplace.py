"""Definitions of the derived tables and their dependencies on the source tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame

from offerloom.functions.joins import JoinFn, broadcast_if_small, choose_join_strategy
from offerloom.functions.lineage import run_concurrently
from offerloom.functions.measures import Metrics, conditional_counts, write_with_metrics
from offerloom.operators import (
    contacts,
    interactions,
    offers,
    purchases,
    rates,
    recommendations,
    searches,
    wishes,
)

# Lookup tables used to derive purchases from orders. They do not depend on the orders themselves.
PURCHASE_LOOKUPS = ("offer_courses", "identity_counts")
# Small lookup tables joined to user-level rows, for the baseline and the trained versions respectively.
BASELINE_LOOKUPS = ("cheapest_offers", "top_copurchased")
MODEL_LOOKUPS = ("cheapest_offers", "search_buy_rates")
# Conditional row counts collected while each table is written.
OBSERVED_METRICS = {
    "user_contacts": {
        f"n_{channel}": f"channel = '{channel}'" for channel in contacts.CHANNEL_COLUMNS
    },
    "cheapest_offers": {
        "n_unpriced": "offered_price IS NULL",
        "n_unknown_course": "canonical_course_id IS NULL",
    },
    "top_copurchased": {
        "n_single_purchase": "qtd = 1",
        "n_same_course": "searched = buy",
    },
}


class Marketplace:
    """Derived tables for one set of sources. Each is a lazy plan that opens only the sources it needs."""

    def __init__(self, sources: Mapping[str, DataFrame]) -> None:
        self.sources = sources
        self.figures: dict[str, Metrics] = {}
        self._computed: set[str] = set()

    def open(self, names: Iterable[str]) -> None:
        """Open the named sources eagerly, so that a job fails fast on an invalid column."""
        self.sources.open(names)

    def keep(self, *names: str) -> None:
        """Materialize the named tables concurrently, so that plans built afterwards read the results.

        Use this for tables that are reused, and for small tables joined to large ones: Spark can only broadcast the
        small side without first shuffling the large side once its size is known. The same writes record each
        table's row count and `OBSERVED_METRICS` in `figures`.
        """
        spark = getattr(self, names[0]).sparkSession
        plans = {
            name: getattr(self, name) for name in names if name not in self._computed
        }

        def materialize_table(name: str) -> DataFrame:
            table, self.figures[name] = write_with_metrics(
                plans[name], **conditional_counts(OBSERVED_METRICS.get(name, {}))
            )
            return table

        self.use(dict(zip(plans, run_concurrently(spark, materialize_table, plans))))

    def use(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the lazy plans of the given tables with precomputed DataFrames."""
        for name, table in tables.items():
            setattr(self, name, table)
        self._computed.update(tables)

    def share_lookups(self) -> None:
        """Prune the materialized `MODEL_LOOKUPS` to the columns recommendations need, and broadcast each if small.

        This avoids shuffling the much larger user-level side of the joins.
        """
        self.cheapest_offers = broadcast_if_small(
            self.cheapest_offers.select("id_offer", *offers.MARKET_KEYS)
        )
        self.search_buy_rates = broadcast_if_small(
            self.search_buy_rates.select("searched", "buy", "prob")
        )

    def keep_searches(self, *names: str) -> None:
        """Materialize search counts with the named tables, so that rates and top searches share one scan of the log."""
        self.keep("counted_searches", "user_contacts", *names)
        self.searched_courses = searches.searched_courses(self.counted_searches)
        expanded_searches = searches.expand_search_counts(self.counted_searches)
        self.leading_searches = searches.leading_searches(expanded_searches)
        self.top_searches = searches.top_searches(expanded_searches, self.user_contacts)

    def keep_reachable_users(self, *names: str) -> None:
        """Materialize `user_contacts`, the named tables and `top_searches`, then prune `user_contacts` to user ids.

        Wish counts built afterwards have the same rows, but do not shuffle or return the contact columns. Searches
        retain them: with a narrower join side, adaptive query execution would coalesce more searches into the most
        memory-intensive tasks.
        """
        self.keep("user_contacts", *names)
        self.keep("top_searches")
        self.user_contacts = self.user_contacts.select("base_user_id")

    def with_activity(
        self,
        interests: DataFrame,
        course_orders: DataFrame,
        **source_overrides: DataFrame,
    ) -> Marketplace:
        """Return a new marketplace with the given searches and orders, reusing this one's `PURCHASE_LOOKUPS`."""
        market = Marketplace(
            ChainMap(
                {"interests": interests, "course_orders": course_orders},
                source_overrides,
                self.sources,
            )
        )
        market.use({name: getattr(self, name) for name in PURCHASE_LOOKUPS})
        return market

    def with_arrivals(
        self, interests: DataFrame, course_orders: DataFrame
    ) -> Marketplace:
        """Like `with_activity`, for orders that may be newer than the opened sources. See `SourceTables.lines_of`."""
        return self.with_activity(
            interests, course_orders, line_items=self.sources.lines_of(course_orders)
        )

    def during(self, time_filter: Column) -> Marketplace:
        """Return a new marketplace with searches and orders filtered by a predicate on `created_at`."""
        return self.with_activity(
            self.sources["interests"].where(time_filter),
            self.sources["course_orders"].where(time_filter),
        )

    @cached_property
    def channel_contacts(self) -> DataFrame:
        return contacts.channel_contacts(self.sources["users"], self.sources["leads"])

    @cached_property
    def user_contacts(self) -> DataFrame:
        return contacts.select_preferred_contacts(self.channel_contacts)

    @cached_property
    def course_places(self) -> DataFrame:
        return offers.course_places(
            self.sources["courses"], self.sources["campuses"], self.sources["cities"]
        )

    @cached_property
    def active_offers(self) -> DataFrame:
        return offers.active_offers(self.sources["offers"], self.course_places)

    @cached_property
    def cheapest_offers(self) -> DataFrame:
        return offers.cheapest_offers(self.active_offers)

    @cached_property
    def offer_statuses(self) -> DataFrame:
        return offers.offer_statuses(self.sources["offers"], self.course_places)

    @cached_property
    def valid_searches(self) -> DataFrame:
        return searches.valid_searches(
            self.sources["interests"], self.sources["canonical_courses"]
        )

    @cached_property
    def counted_searches(self) -> DataFrame:
        return searches.counted_searches(self.valid_searches)

    @cached_property
    def searched_courses(self) -> DataFrame:
        return searches.searched_courses(self.valid_searches)

    @cached_property
    def leading_searches(self) -> DataFrame:
        return searches.leading_searches(self.valid_searches)

    @cached_property
    def top_searches(self) -> DataFrame:
        return searches.top_searches(self.valid_searches, self.user_contacts)

    @cached_property
    def first_search(self) -> DataFrame:
        return searches.first_search(
            searches.top_searches(self.valid_searches, self.user_contacts, ranks=1)
        )

    @cached_property
    def search_interactions(self) -> DataFrame:
        return interactions.to_implicit_ratings(
            self.top_searches.select(*searches.USER_COURSE_KEYS).distinct()
        )

    @cached_property
    def reachable_identities(self) -> DataFrame:
        return wishes.reachable_identities(self.sources["users"], self.user_contacts)

    @cached_property
    def identity_join(self) -> JoinFn:
        return choose_join_strategy(self.sources["users"], "global_user_id")

    @cached_property
    def counted_wishes(self) -> DataFrame:
        return wishes.counted_wishes(
            self.sources["wishes"], self.reachable_identities, self.identity_join
        )

    @cached_property
    def wish_lists(self) -> DataFrame:
        return wishes.with_city_names(self.counted_wishes, self.sources["cities"])

    @cached_property
    def wish_interactions(self) -> DataFrame:
        pairs = wishes.wished_courses(
            self.sources["wishes"], self.reachable_identities, self.identity_join
        )
        return interactions.to_implicit_ratings(pairs)

    @cached_property
    def wished_courses(self) -> DataFrame:
        accounts = contacts.accounts(self.sources["users"])
        return wishes.wished_courses(
            self.sources["wishes"], accounts, self.identity_join
        )

    @cached_property
    def paid_orders(self) -> DataFrame:
        return purchases.paid_orders(self.sources["course_orders"])

    @cached_property
    def offer_courses(self) -> DataFrame:
        sources = self.sources
        return purchases.offer_courses(
            sources["offers"], sources["courses"], sources["canonical_courses"]
        )

    @cached_property
    def bought_courses(self) -> DataFrame:
        return purchases.bought_courses(
            self.paid_orders, self.sources["line_items"], self.offer_courses
        )

    @cached_property
    def order_courses(self) -> DataFrame:
        return purchases.order_courses(
            self.paid_orders, self.sources["line_items"], self.offer_courses
        )

    @cached_property
    def identity_counts(self) -> DataFrame:
        return purchases.identity_counts(self.sources["users"])

    @cached_property
    def purchases(self) -> DataFrame:
        return purchases.purchases(self.bought_courses, self.sources["users"])

    @cached_property
    def counted_purchases(self) -> DataFrame:
        return purchases.counted_purchases(self.bought_courses, self.identity_counts)

    @cached_property
    def search_buy_rates(self) -> DataFrame:
        return rates.compute_buy_rates(self.searched_courses, self.counted_purchases)

    @cached_property
    def top_copurchased(self) -> DataFrame:
        return rates.top_copurchased(self.search_buy_rates)

    @cached_property
    def baseline_candidates(self) -> DataFrame:
        return recommendations.baseline_candidates(
            self.first_search, self.top_copurchased
        )

    @cached_property
    def baseline_offers(self) -> DataFrame:
        return recommendations.baseline_offers(
            self.baseline_candidates, self.cheapest_offers
        )
