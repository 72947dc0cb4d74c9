"""Operators for validating, ranking and aggregating user searches.

A user's searches are ordered by course id and then city, not by time, and duplicates consume ranks. Shared accounts
and crawlers heavily skew the log, so every operator here reduces a user's rows before shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, max_by

from offerloom.functions.joins import skew_join
from offerloom.functions.ranking import Order, top_n_per_group, weighted_rank

MAX_SEARCH_RANK = 5
USER_COURSE_KEYS = ["base_user_id", "canonical_course_id"]
USER_SEARCHED_KEYS = ["base_user_id", "searched"]
USER_COURSE_CITY_KEYS = [*USER_COURSE_KEYS, "city"]

# The maximum value identifies the latest search: null timestamps sort as latest, and the highest id breaks ties.
_RECENCY_ORDER_EXPR = "struct(created_at IS NULL AS undated, created_at, id)"


def filter_catalog_courses(df: DataFrame, canonical_courses: DataFrame) -> DataFrame:
    """The rows whose `canonical_course_id` is in the catalogue."""
    catalog = canonical_courses.selectExpr("id AS canonical_course_id")
    return df.join(catalog, "canonical_course_id", "left_semi")


def valid_searches(interests: DataFrame, canonical_courses: DataFrame) -> DataFrame:
    """Return searches with a non-null user and course level, and a course that exists in the catalog."""
    return filter_catalog_courses(
        interests.where("base_user_id IS NOT NULL AND course_level IS NOT NULL"),
        canonical_courses,
    )


def with_validation_status(
    interests: DataFrame, canonical_courses: DataFrame
) -> DataFrame:
    """Add a `status` column to every search: `valid`, or the first validation check that it fails."""
    catalog = canonical_courses.selectExpr(
        "id AS canonical_course_id", "true AS is_listed"
    )
    status_expr = """CASE WHEN base_user_id IS NULL THEN 'no_user'
                     WHEN canonical_course_id IS NULL THEN 'no_course'
                     WHEN is_listed IS NULL THEN 'unknown_course'
                     WHEN course_level IS NULL THEN 'no_level'
                     ELSE 'valid' END AS status"""
    return interests.join(catalog, "canonical_course_id", "left").selectExpr(
        *interests.columns, status_expr
    )


def searched_courses(valid_df: DataFrame) -> DataFrame:
    """Return each user's distinct searched courses, with the course id aliased as `searched`."""
    return valid_df.selectExpr(
        "base_user_id", "canonical_course_id AS searched"
    ).distinct()


def get_current_searches(ledger: DataFrame) -> DataFrame:
    """Aggregate a ledger of signed deltas into the current `searched_courses`, each with a `sign` of 1."""
    return (
        ledger.groupBy(*USER_SEARCHED_KEYS)
        .agg(F.sum("sign").alias("sign"))
        .where("sign > 0")
    )


def compute_search_deltas(
    current_df: DataFrame,
    searched_df: DataFrame,
    retraction_candidates: DataFrame | None = None,
) -> DataFrame:
    """Return ledger deltas that insert new pairs from `searched_df` and retract `retraction_candidates` not in it."""
    inserts = searched_df.join(current_df, USER_SEARCHED_KEYS, "left_anti").selectExpr(
        *USER_SEARCHED_KEYS, "1L AS sign"
    )
    if retraction_candidates is None:
        return inserts
    retractions = current_df.join(
        retraction_candidates, USER_SEARCHED_KEYS, "left_semi"
    ).join(searched_df, USER_SEARCHED_KEYS, "left_anti")
    return inserts.union(retractions.selectExpr(*USER_SEARCHED_KEYS, "-1L AS sign"))


def counted_searches(valid_df: DataFrame) -> DataFrame:
    """Count searches per user, course and city as `n_searches`."""
    return valid_df.groupBy(*USER_COURSE_CITY_KEYS).agg(count("*").alias("n_searches"))


def expand_search_counts(search_counts: DataFrame) -> DataFrame:
    """Explode each count into at most `MAX_SEARCH_RANK` rows, which yield the same top searches as the full log."""
    return search_counts.select(
        *USER_COURSE_CITY_KEYS,
        expr(f"explode(sequence(1, least(n_searches, {MAX_SEARCH_RANK})))"),
    ).drop("col")


def rank_searches(valid_df: DataFrame) -> DataFrame:
    """Return each user's distinct (course, city) pairs with their `search_rank` and the user's latest search id."""
    ranked = weighted_rank(
        counted_searches(valid_df),
        ["base_user_id"],
        _search_sort_order(),
        "n_searches",
        "search_rank",
    )
    latest_ids = valid_df.groupBy("base_user_id").agg(
        expr(f"max({_RECENCY_ORDER_EXPR}).id AS id")
    )
    return skew_join(ranked, latest_ids, "base_user_id").select(
        *USER_COURSE_CITY_KEYS, "id", "search_rank"
    )


def leading_searches(valid_df: DataFrame, ranks: int = MAX_SEARCH_RANK) -> DataFrame:
    """Return each user's (course, city) pairs with a `search_rank` up to `ranks`.

    `places` is the number of top positions that a pair occupies. A pair's rank is the position of its first search,
    so only a user's first `ranks` searches affect the result.
    """
    return (
        top_n_per_group(
            valid_df.select(*USER_COURSE_CITY_KEYS),
            ["base_user_id"],
            _search_sort_order(),
            ranks,
            "position",
        )
        .groupBy(*USER_COURSE_CITY_KEYS)
        .agg(expr("bigint(min(position)) AS search_rank"), count("*").alias("places"))
    )


def merged_leaders(parts: DataFrame, ranks: int = MAX_SEARCH_RANK) -> DataFrame:
    """Merge the union of partial `leading_searches` results into the result for the full log.

    A search in a user's overall top `ranks` is also in the top `ranks` of its own batch, so no other rows are needed.
    """
    user_window = Window.partitionBy("base_user_id").orderBy(*_search_sort_order())
    return (
        parts.groupBy(*USER_COURSE_CITY_KEYS)
        .agg(F.sum("places").alias("places"))
        .withColumn(
            "search_rank", F.sum("places").over(user_window) - col("places") + 1
        )
        .where(f"search_rank <= {ranks}")
        .selectExpr(
            *USER_COURSE_CITY_KEYS,
            "search_rank",
            f"least(places, {ranks + 1} - search_rank) AS places",
        )
    )


def top_searches(
    valid_df: DataFrame, user_contacts: DataFrame, ranks: int = MAX_SEARCH_RANK
) -> DataFrame:
    """Return the top-ranked searches of reachable users, joined with their contact."""
    return user_contacts.join(
        leading_searches(valid_df, ranks).drop("places"), "base_user_id"
    )


def first_search(top: DataFrame) -> DataFrame:
    """Return each user's rank-1 row from `top_searches`, which anchors their recommendations."""
    return top.where("search_rank = 1").drop("search_rank")


def newest_search(valid_df: DataFrame) -> DataFrame:
    """Return each user's most recent search."""
    latest_df = valid_df.groupBy("base_user_id").agg(
        expr(
            f"max_by(struct(id, canonical_course_id, city, created_at), {_RECENCY_ORDER_EXPR}) AS newest"
        )
    )
    return latest_df.select("base_user_id", "newest.*")


def build_search_history(
    interests: DataFrame, canonical_courses: DataFrame
) -> DataFrame:
    """Return each user's distinct searched courses and latest search id. Anonymous searches count as one user."""
    searches = filter_catalog_courses(
        interests.where("course_level IS NOT NULL"), canonical_courses
    )
    max_recency = F.max("recency").over(Window.partitionBy("base_user_id"))
    return (
        _aggregate_by_user_course(searches)
        .select(*USER_COURSE_KEYS, max_recency["id"])
        .toDF("base_user_id", "searched", "id")
    )


def select_anchor_courses(valid_df: DataFrame) -> DataFrame:
    """Select three candidate anchor courses per user, from their `first`, `newest` and `most_repeated` search."""
    return (
        _aggregate_by_user_course(valid_df)
        .groupBy("base_user_id")
        .agg(
            F.min("canonical_course_id").alias("first"),
            max_by("canonical_course_id", "recency").alias("newest"),
            expr(
                "min_by(canonical_course_id, struct(-n_searches, canonical_course_id)) AS most_repeated"
            ),
        )
    )


def filter_reachable_searches(
    searches: DataFrame, user_contacts: DataFrame
) -> DataFrame:
    """Return the searches of reachable users with their contact, using a skew join to handle high-volume users."""
    return skew_join(searches, user_contacts, "base_user_id")


def _aggregate_by_user_course(searches: DataFrame) -> DataFrame:
    """Aggregate to one row per user and course, so that a user's row count is bounded by the catalog size."""
    return searches.groupBy(*USER_COURSE_KEYS).agg(
        count("*").alias("n_searches"), expr(f"max({_RECENCY_ORDER_EXPR}) AS recency")
    )


def _search_sort_order() -> Order:
    return ["canonical_course_id", asc_nulls_last("city")]
