"""Turn candidate courses into recommendations: the cheapest local offers, scored by purchase probability."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit

from offerloom.functions.draws import random_index
from offerloom.functions.joins import null_safe_join, skew_join, tiled_join
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.ranking import with_row_index
from offerloom.operators.offers import MARKET_KEYS
from offerloom.operators.rates import DEFAULT_PROB, with_probability
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.operators.wishes import RECIPIENT_COLUMNS

CONTROL_SAMPLE_SIZE = 4
RECOMMENDATION_COLUMNS = [
    "base_user_id",
    "contact_id",
    *MARKET_KEYS,
    "channel",
    "id_offer",
    "searched",
    "prob",
]


def baseline_candidates(
    first_search: DataFrame, top_copurchased: DataFrame
) -> DataFrame:
    """Return the top co-purchased courses (`buy`) for each user's first search, or one null course if there are none."""
    anchors = first_search.withColumnRenamed("canonical_course_id", "searched")
    candidates = skew_join(anchors, top_copurchased, "searched", "left")
    return candidates.select(
        *RECIPIENT_COLUMNS, "city", "searched", "buy", "mean_rank", "prob"
    ).fillna({"prob": DEFAULT_PROB})


def baseline_offers(
    candidates: DataFrame, cheapest: DataFrame, match_null_course: bool = True
) -> DataFrame:
    """Return the cheapest offers for each candidate course in the searched city.

    Users without a candidate get that city's offers with a null course, unless `match_null_course` is false.
    """
    user_markets = candidates.where("city IS NOT NULL").withColumnRenamed(
        "buy", "canonical_course_id"
    )
    join_fn = null_safe_join if match_null_course else skew_join
    return join_fn(user_markets, cheapest, MARKET_KEYS).select(*RECOMMENDATION_COLUMNS)


def offers_for_searchers(
    proposed: DataFrame, top: DataFrame, cheapest: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the cheapest offers for a few proposed courses per user in every city of their `top_searches`.

    The probability is conditioned on the user's first search.
    """
    profiles = top.groupBy("base_user_id").agg(
        expr(
            "min_by(struct(contact_id, channel, canonical_course_id AS searched), search_rank) AS anchor"
        ),
        collect_set("city").alias("cities"),
    )
    course_sets = proposed.groupBy("base_user_id").agg(
        collect_set("canonical_course_id").alias("courses")
    )
    user_markets = (
        profiles.join(course_sets, "base_user_id")
        .select("base_user_id", "anchor.*", "courses", explode("cities").alias("city"))
        .withColumn("canonical_course_id", explode("courses"))
    )
    return _score_offers(user_markets.join(cheapest, MARKET_KEYS), rates)


def offers_for_wishers(
    proposed: DataFrame, wishes: DataFrame, cheapest: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the cheapest offers for the proposed courses in every city on the user's wish list.

    Each offer appears once per wished course, with the probability conditioned on that wish. A long wish list therefore
    fans out twice (cities by courses, then offers by wishes), so both joins are tiled. Cities and courses with no offers
    are filtered out first.
    """
    user_cities = wishes.join(
        cheapest.select("city").distinct(), "city", "left_semi"
    ).select(*RECIPIENT_COLUMNS, "city")
    offered_courses = cheapest.select("canonical_course_id").distinct()
    user_courses = proposed.join(
        offered_courses, "canonical_course_id", "left_semi"
    ).select(*USER_COURSE_KEYS)
    cities, courses = run_concurrently(
        wishes.sparkSession,
        materialize,
        [user_cities.distinct(), user_courses.distinct()],
    )
    user_offers = materialize(
        tiled_join(cities, courses, "base_user_id").join(
            cheapest.select(*MARKET_KEYS, "id_offer"), MARKET_KEYS
        )
    )
    wished_courses = wishes.selectExpr(
        "base_user_id", "canonical_course_id AS searched"
    ).distinct()
    return _score_offers(tiled_join(user_offers, wished_courses, "base_user_id"), rates)


def build_baseline_lookup(top_copurchased: DataFrame, cheapest: DataFrame) -> DataFrame:
    """The baseline as a lookup: the offers that answer a search for `canonical_course_id` in `city`."""
    course_pairs = top_copurchased.selectExpr(
        "searched AS canonical_course_id", "buy", "prob"
    )
    return course_pairs.join(
        cheapest.selectExpr("canonical_course_id AS buy", "city", "id_offer"), "buy"
    )


def sample_random_offers(
    user_contacts: DataFrame,
    cheapest: DataFrame,
    seed: int,
    sample_size: int = CONTROL_SAMPLE_SIZE,
) -> DataFrame:
    """Sample `sample_size` offers per user, uniformly and with replacement, from all cheapest offers."""
    indexed_offers, num_offers = with_row_index(
        cheapest.select("id_offer"), ["id_offer"], "drawn"
    )
    return (
        user_contacts.withColumn(
            "draw_no", expr(f"explode(sequence(1, {sample_size}))")
        )
        .withColumn(
            "drawn",
            random_index(
                max(num_offers, 1), seed, "control offer", "base_user_id", "draw_no"
            ),
        )
        .join(indexed_offers, "drawn")
        .select("base_user_id", "draw_no", "contact_id", "channel", "id_offer")
    )


def with_run_metadata(
    df: DataFrame, model_version: str, run_time: datetime
) -> DataFrame:
    """Add the model version and run time under which the recommendations are published."""
    return df.withColumns(
        {
            "model_version": lit(model_version),
            "last_update_recommendation": lit(run_time),
        }
    )


def _score_offers(user_offers: DataFrame, rates: DataFrame) -> DataFrame:
    return with_probability(
        user_offers, rates, "searched", "canonical_course_id"
    ).select(*RECOMMENDATION_COLUMNS)
