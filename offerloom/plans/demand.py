"""Queries on course demand: search volume, supply gaps and conversion."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import demand, estimates
from offerloom.plans.run import Run, ConfigSource


def unmet_demand(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Find searched (city, course) pairs that have no active offer."""
    run = Run(spark, source)
    market = run.market
    return demand.compute_unmet_demand(
        market.valid_searches,
        run.sources["cities"],
        market.active_offers,
        market.user_contacts,
    )


def course_conversion(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute search-to-purchase and wish-to-purchase conversion rates per course, to compare the two signals."""
    run = Run(spark, source)
    market = run.market
    catalog = run.sources["canonical_courses"]
    return demand.compute_course_conversion(
        catalog, market.valid_searches, market.wished_courses, market.counted_purchases
    )


def cosearched_courses(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Find the top four co-searched courses for each course, as a fallback when purchase data is sparse."""
    return demand.find_cosearched_courses(Run(spark, source).market.valid_searches)


def search_city_mismatches(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """List user-entered cities that match no known city, and so never get an offer, with a suggested correction."""
    run = Run(spark, source)
    return demand.find_city_mismatches(run.market.valid_searches, run.sources["cities"])


def approx_interaction_report(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Estimate the size and density of the full user-course search matrix, to size a training run."""
    return estimates.estimate_matrix_size(Run(spark, source).market.valid_searches)


def approx_course_audience(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Estimate how many users search for each course, per month and overall, to size campaigns."""
    return estimates.estimate_course_audience(Run(spark, source).market.valid_searches)


def approx_search_hot_spots(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Find heavy-hitter accounts, courses and cities in the search log, such as shared accounts and crawlers."""
    return estimates.find_heavy_hitters(Run(spark, source).sources["interests"])
