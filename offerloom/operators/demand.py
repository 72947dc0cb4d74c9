"""Demand metrics that compare searches with offers and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    sort_array,
)

from offerloom.functions.joins import skew_join, spread
from offerloom.functions.ranking import top_n_per_group
from offerloom.functions.summaries import union_with_label
from offerloom.functions.text import folded
from offerloom.functions.times import utc_date
from offerloom.operators.offers import MARKET_KEYS
from offerloom.operators.searches import USER_COURSE_KEYS

NUM_NEIGHBORS = 4
COURSES_PER_STRIPE = 16
COURSE_DAY_KEYS = ["search_day", "canonical_course_id"]


def compute_unmet_demand(
    valid_searches_df: DataFrame,
    cities_df: DataFrame,
    active_offers_df: DataFrame,
    user_contacts_df: DataFrame,
) -> DataFrame:
    """Count searches, users and reachable users for each known city and course with no active offer."""
    unmet_df = (
        valid_searches_df.join(
            cities_df.selectExpr("name AS city"), "city", "left_semi"
        )
        .groupBy(*MARKET_KEYS, "base_user_id")
        .agg(count("*").alias("n_searches"))
        .transform(
            skew_join,
            active_offers_df.select(*MARKET_KEYS).distinct(),
            MARKET_KEYS,
            "left_anti",
        )
        .transform(
            skew_join,
            user_contacts_df.select("base_user_id", "contact_id"),
            "base_user_id",
            "left",
        )
    )
    return unmet_df.groupBy(*MARKET_KEYS).agg(
        F.sum("n_searches").alias("n_searches"),
        count("*").alias("n_users"),
        count("contact_id").alias("n_reachable"),
    )


def find_city_mismatches(
    valid_searches_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Return unknown searched cities, suggesting a known city that differs only in accents, case or outer spaces."""
    suggestions_df = cities_df.groupBy(folded("name").alias("folded")).agg(
        F.min("name").alias("suggested_city")
    )
    return (
        valid_searches_df.where("city IS NOT NULL")
        .join(cities_df.selectExpr("name AS city"), "city", "left_anti")
        .groupBy("city")
        .agg(
            count("*").alias("n_searches"),
            count_distinct("base_user_id").alias("n_users"),
        )
        .withColumn("folded", folded("city"))
        .join(suggestions_df, "folded", "left")
        .drop("folded")
    )


def compute_course_conversion(
    canonical_courses_df: DataFrame,
    valid_searches_df: DataFrame,
    wishes_df: DataFrame,
    counted_purchases_df: DataFrame,
) -> DataFrame:
    """Count searchers, wishers and buyers per catalog course, and compute the search and wish conversion rates."""
    signals = {
        "searched": valid_searches_df.select(*USER_COURSE_KEYS),
        "wished": wishes_df.select(*USER_COURSE_KEYS),
        "bought": counted_purchases_df.selectExpr(
            "base_user_id", "buy AS canonical_course_id"
        ),
    }
    course_metrics_df = (
        union_with_label("signal", signals)
        .groupBy(*USER_COURSE_KEYS)
        .agg(*(expr(f"bool_or(signal = '{signal}') AS {signal}") for signal in signals))
        .groupBy("canonical_course_id")
        .agg(
            count_if("searched").alias("n_searchers"),
            count_if("wished").alias("n_wishers"),
            count_if("bought").alias("n_buyers"),
            expr(
                "try_divide(count_if(searched AND bought), count_if(searched)) AS search_conversion"
            ),
            expr(
                "try_divide(count_if(wished AND bought), count_if(wished)) AS wish_conversion"
            ),
        )
    )
    catalog_df = canonical_courses_df.selectExpr("id AS canonical_course_id")
    return catalog_df.join(course_metrics_df, "canonical_course_id", "left").fillna(
        0, ["n_searchers", "n_wishers", "n_buyers"]
    )


def find_cosearched_courses(
    valid_searches_df: DataFrame, n_neighbors: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return the `n_neighbors` most similar courses for each course, by Jaccard similarity of their searchers.

    Each user's course set is bounded by the catalog size, and large sets are split into stripes that are distributed
    across tasks. Pairs are aggregated map-side, so only per-pair counts are shuffled.
    """
    baskets_df = valid_searches_df.groupBy("base_user_id").agg(
        sort_array(collect_set("canonical_course_id")).alias("courses")
    )
    searcher_counts_df = (
        baskets_df.select(explode("courses").alias("course")).groupBy("course").count()
    )
    similarities_df = (
        baskets_df.where("size(courses) > 1")
        .withColumn(
            "stripe",
            expr(f"explode(sequence(1, size(courses) - 1, {COURSES_PER_STRIPE}))"),
        )
        .transform(spread, "base_user_id", "stripe")
        .selectExpr(
            "courses",
            "stripe",
            f"posexplode(slice(courses, stripe, {COURSES_PER_STRIPE})) AS (place, low)",
        )
        .selectExpr(
            "low", "explode(slice(courses, stripe + place + 1, size(courses))) AS high"
        )
        .groupBy("low", "high")
        .agg(count("*").alias("n_shared"))
        .join(searcher_counts_df.toDF("low", "n_low"), "low")
        .join(searcher_counts_df.toDF("high", "n_high"), "high")
        .selectExpr(
            "stack(2, low, high, high, low) AS (canonical_course_id, similar_course_id)",
            "n_shared",
            "n_shared / (n_low + n_high - n_shared) AS jaccard",
        )
    )
    neighbors_df = top_n_per_group(
        similarities_df,
        ["canonical_course_id"],
        [desc("jaccard"), "similar_course_id"],
        n_neighbors,
        "slot",
    )
    return neighbors_df.select(
        "canonical_course_id", "slot", "similar_course_id", "n_shared", "jaccard"
    )


def count_daily_visits(valid_searches_df: DataFrame) -> DataFrame:
    """Count searches by UTC day, course and user, excluding those with no timestamp."""
    dated_df = valid_searches_df.where("created_at IS NOT NULL").withColumn(
        "search_day", utc_date("created_at")
    )
    return dated_df.groupBy(*COURSE_DAY_KEYS, "base_user_id").agg(
        count("*").alias("n_searches")
    )
