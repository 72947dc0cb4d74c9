"""Denormalized user profiles that combine identity, contact, search and purchase data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set


def user_profiles(
    identities: DataFrame,
    user_contacts: DataFrame,
    ranked_searches: DataFrame,
    searched: DataFrame,
    purchased_courses: DataFrame,
) -> DataFrame:
    """Enrich each user in `identities` with their contact, first search and counts of courses searched, bought and both.

    Every join and aggregation is keyed by user alone, so inputs bucketed by user are never shuffled. The two collected
    course sets are bounded by the catalog size.
    """
    first_search = ranked_searches.where("search_rank = 1").selectExpr(
        "base_user_id", "canonical_course_id AS first_course_id", "city AS first_city"
    )
    profiles = identities.join(user_contacts, "base_user_id", "left").join(
        first_search, "base_user_id", "left"
    )
    for df, course_col in ((searched, "searched"), (purchased_courses, "buy")):
        course_sets = df.groupBy("base_user_id").agg(
            collect_set(course_col).alias(course_col)
        )
        profiles = profiles.join(course_sets, "base_user_id", "left")
    array_exprs = {
        "n_searched": "searched",
        "n_bought": "buy",
        "n_searched_and_bought": "array_intersect(searched, buy)",
    }
    count_exprs = (
        f"bigint(coalesce(array_size({array_expr}), 0)) AS {name}"
        for name, array_expr in array_exprs.items()
    )
    return profiles.selectExpr(*profiles.drop("searched", "buy").columns, *count_exprs)
