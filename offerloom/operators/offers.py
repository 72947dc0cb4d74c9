"""Determine which offers are eligible for recommendation.

Offers are compared within a market, defined by city name (regardless of state) and canonical course. A null course
forms its own market. Offers with a null price rank after all priced offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, min_by

from offerloom.functions.joins import null_safe_join
from offerloom.functions.ranking import weighted_rank

MARKET_KEYS = ["city", "canonical_course_id"]
OFFER_COLUMNS = ["id_offer", "city", "canonical_course_id", "offered_price"]
ACTIVE_CONDITION = "enabled AND visible AND NOT restricted"

# Reasons an offer is inactive, in order of precedence: the first matching rule applies.
EXCLUSION_RULES = {
    "disabled": "enabled IS NOT TRUE",
    "hidden": "visible IS NOT TRUE",
    "restricted": "restricted IS NOT FALSE",
    "no_course": "has_course IS NULL",
    "no_campus": "has_campus IS NULL",
    "no_city": "city_entries IS NULL",
}


def course_places(
    courses: DataFrame, campuses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return every course with the city and state of its campus.

    `city_entries` is the number of rows in `cities` with that name and state, or null if there are none.
    """
    city_counts = cities.groupBy(expr("name AS city"), "state").agg(
        count("*").alias("city_entries")
    )
    campus_locations = campuses.selectExpr(
        "id AS campus_id", "city", "state", "true AS has_campus"
    )
    campus_courses = courses.selectExpr(
        "id AS course_id", "campus_id", "canonical_course_id", "true AS has_course"
    )
    return campus_courses.join(
        campus_locations.join(city_counts, ["city", "state"], "left"),
        "campus_id",
        "left",
    ).drop("campus_id")


def active_offers(offers: DataFrame, course_locations: DataFrame) -> DataFrame:
    """Return enabled, visible and unrestricted offers whose course has a known city in `course_places`."""
    return (
        offers.where(ACTIVE_CONDITION)
        .join(course_locations.where("city_entries IS NOT NULL"), "course_id")
        .withColumnRenamed("id", "id_offer")
        .select(*OFFER_COLUMNS, "state", "city_entries")
    )


def cheapest_offers(active: DataFrame) -> DataFrame:
    """Return the lowest-priced offers in each market, including ties."""
    min_prices = active.groupBy(*MARKET_KEYS).agg(
        F.min("offered_price").alias("offered_price")
    )
    return null_safe_join(
        active.select(*OFFER_COLUMNS),
        min_prices,
        [*MARKET_KEYS, "offered_price"],
        "left_semi",
    )


def rank_offers_by_price(active: DataFrame) -> DataFrame:
    """Add `price_rank` to active offers: 1 plus the number of cheaper offers in the market, weighted by `city_entries`.

    Only distinct prices are ranked, so tied offers collapse into a single row for the ranking.
    """
    price_counts = active.groupBy(*MARKET_KEYS, "offered_price").agg(
        F.sum("city_entries").alias("n_entries")
    )
    ranks = weighted_rank(
        price_counts,
        MARKET_KEYS,
        [asc_nulls_last("offered_price")],
        "n_entries",
        "price_rank",
    )
    return null_safe_join(
        active.select(*OFFER_COLUMNS), ranks, [*MARKET_KEYS, "offered_price"]
    )


def offer_statuses(offers: DataFrame, course_locations: DataFrame) -> DataFrame:
    """Return every offer with its campus city, course and `status`: an exclusion reason, `cheapest` or `undercut`."""
    min_prices = (
        active_offers(offers, course_locations)
        .groupBy(*MARKET_KEYS)
        .agg(F.min("offered_price").alias("lowest_price"))
    )
    enriched_offers = offers.withColumnRenamed("id", "id_offer").join(
        course_locations, "course_id", "left"
    )
    exclusion_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in EXCLUSION_RULES.items()
    )
    status_expr = f"CASE {exclusion_clauses} WHEN offered_price <=> lowest_price THEN 'cheapest' ELSE 'undercut' END AS status"
    return null_safe_join(enriched_offers, min_prices, MARKET_KEYS, "left").selectExpr(
        *OFFER_COLUMNS, status_expr
    )


def build_exclusion_report(statuses: DataFrame) -> DataFrame:
    """Count total and unpriced offers for each status from `offer_statuses`."""
    return statuses.groupBy("status").agg(
        count("*").alias("n_offers"),
        expr("count_if(offered_price IS NULL) AS n_unpriced"),
    )


def find_same_name_city_offers(active: DataFrame) -> DataFrame:
    """Find markets that span multiple states, with per-state counts of all offers and of those that can be served."""
    market_window = Window.partitionBy(*MARKET_KEYS)
    return (
        active.where("canonical_course_id IS NOT NULL")
        .groupBy(*MARKET_KEYS, "state", "offered_price")
        .agg(count("*").alias("n_at_price"))
        .groupBy(*MARKET_KEYS, "state")
        .agg(
            F.sum("n_at_price").alias("n_offers"),
            F.min("offered_price").alias("lowest_price"),
            min_by("n_at_price", "offered_price").alias("n_at_lowest"),
        )
        .withColumns(
            {
                "n_states": count("*").over(market_window),
                "market_price": F.min("lowest_price").over(market_window),
            }
        )
        .where("n_states > 1")
        .withColumn(
            "n_served",
            expr(
                "if(lowest_price <=> market_price, coalesce(n_at_lowest, n_offers), 0)"
            ),
        )
        .select(*MARKET_KEYS, "state", "n_offers", "lowest_price", "n_served")
    )
