"""Operators for user wish lists. Wishes are keyed by identity and may reference courses missing from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from offerloom.functions.joins import (
    JoinFn,
    choose_join_strategy,
    skew_join,
    tiled_join,
)

RECIPIENT_COLUMNS = ["base_user_id", "contact_id", "channel"]


def reachable_identities(users: DataFrame, user_contacts: DataFrame) -> DataFrame:
    """Return the identities of reachable users with their contact. `n_links` counts each pair's rows in `users`."""
    grouped_users = users.where("base_user_id IS NOT NULL").groupBy(
        "global_user_id", "base_user_id"
    )
    return skew_join(
        grouped_users.agg(count("*").alias("n_links")), user_contacts, "base_user_id"
    )


def user_wishes(
    wishes: DataFrame, users: DataFrame, user_contacts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per course wish and matching `users` row of a reachable user, with the city name if known."""
    recipients = skew_join(users, user_contacts, "base_user_id")
    join_fn = choose_join_strategy(users, "global_user_id")
    joined = join_fn(
        with_city_names(_drop_null_courses(wishes), cities),
        recipients,
        "global_user_id",
    )
    return joined.select(
        *RECIPIENT_COLUMNS, "canonical_course_id", "university_id", "city"
    )


def counted_wishes(
    wishes: DataFrame, identities: DataFrame, join_fn: JoinFn = tiled_join
) -> DataFrame:
    """Count the rows of `user_wishes` by user, course and city id, pre-aggregating to avoid join fan-out.

    The result includes the contact columns if `identities` has them.
    """
    recipient_cols = [name for name in RECIPIENT_COLUMNS if name in identities.columns]
    wish_keys = ["canonical_course_id", "city_id"]
    wish_counts = (
        _drop_null_courses(wishes)
        .groupBy("global_user_id", *wish_keys)
        .agg(count("*").alias("n_wishes"))
    )
    joined = join_fn(wish_counts, identities, "global_user_id")
    return joined.groupBy(*recipient_cols, *wish_keys).agg(
        expr("sum(n_wishes * n_links) AS n_rows")
    )


def wished_courses(
    wishes: DataFrame, identities: DataFrame, join_fn: JoinFn = tiled_join
) -> DataFrame:
    """Return each user's distinct wish-listed courses across the given identities."""
    identity_courses = (
        _drop_null_courses(wishes)
        .select("global_user_id", "canonical_course_id")
        .distinct()
    )
    return (
        join_fn(identity_courses, identities, "global_user_id")
        .select("base_user_id", "canonical_course_id")
        .distinct()
    )


def with_city_names(wishes: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace `city_id` with the `city` name, or null if the city is unknown."""
    return wishes.join(
        cities.selectExpr("id AS city_id", "name AS city"), "city_id", "left"
    ).drop("city_id")


def _drop_null_courses(wishes: DataFrame) -> DataFrame:
    return wishes.where("canonical_course_id IS NOT NULL")
