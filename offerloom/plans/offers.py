"""Queries on offer pricing and eligibility for recommendation."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import estimates, offer_changes, offers
from offerloom.plans.run import Run, ConfigSource


def ranked_offers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Rank all active offers by price within each city and course."""
    market = Run(spark, source).market
    market.keep("active_offers")
    return offers.rank_offers_by_price(market.active_offers)


def cheapest_offers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the cheapest active offers per city and course. Only these offers are ever recommended."""
    return Run(spark, source).market.cheapest_offers


def cheapest_offer_history(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Reconstruct from the change log when, and at what price, each offer was among the cheapest."""
    run = Run(spark, source)
    return offer_changes.compute_cheapest_periods(
        run.sources["offers"], run.sources["offer_changes"], run.market.course_places
    )


def offer_exclusion_report(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count offers by their reason for exclusion from recommendations, such as disabled flags or unknown cities."""
    return offers.build_exclusion_report(Run(spark, source).market.offer_statuses)


def same_name_city_offers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Find courses offered in different cities with the same name, where users may get offers from another state."""
    return offers.find_same_name_city_offers(Run(spark, source).market.active_offers)


def approx_offer_prices(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Estimate price quantiles per course, to show how competitive its cheapest offer is."""
    return estimates.estimate_price_quantiles(Run(spark, source).market.active_offers)
