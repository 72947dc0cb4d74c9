"""Queries on user activity: searches, wishes and purchases."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import searches, wishes
from offerloom.plans.run import Run, ConfigSource


def ranked_searches(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Rank each user's searched (course, city) pairs. Every search model builds on this ranking."""
    return searches.rank_searches(Run(spark, source).market.valid_searches)


def newest_search(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return each user's most recent valid search."""
    return searches.newest_search(Run(spark, source).market.valid_searches)


def first_search(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return each reachable user's rank-1 search, which anchors their recommendations and probabilities."""
    return Run(spark, source).market.first_search


def top_searches(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return each reachable user's searches up to rank five, used to train the search models and select cities."""
    return Run(spark, source).market.top_searches


def search_history(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """List each user's distinct searched courses, with the id of the user's latest search."""
    sources = Run(spark, source).sources
    return searches.build_search_history(
        sources["interests"], sources["canonical_courses"]
    )


def user_wishes(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Join wishes to reachable users and city names, keeping duplicates and wishes without a city."""
    run = Run(spark, source)
    sources = run.sources
    return wishes.user_wishes(
        sources["wishes"], sources["users"], run.market.user_contacts, sources["cities"]
    )


def purchases(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """List the courses that each user paid for, once per identity of the user."""
    return Run(spark, source).market.purchases
