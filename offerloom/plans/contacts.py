"""Queries on user contacts and reachability."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import contacts
from offerloom.plans.run import Run, ConfigSource


def channel_contacts(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Assign each phone number and email address to one user, so that nobody is messaged for multiple accounts."""
    return Run(spark, source).market.channel_contacts


def user_contacts(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Select one contact per reachable user for sending recommendations, preferring phone over email."""
    return Run(spark, source).market.user_contacts


def contact_reach_report(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count reachable users per channel, and users who are unreachable because they have no contact of their own."""
    run = Run(spark, source)
    return contacts.build_reachability_report(
        run.sources["users"], run.sources["leads"], run.market.user_contacts
    )


def shared_contacts(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """List contacts shared by multiple users (e.g. family phones, placeholders) and the users left unreachable."""
    run = Run(spark, source)
    return contacts.find_shared_contacts(
        run.sources["users"], run.sources["leads"], run.market.user_contacts
    )


def identity_clusters(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Cluster accounts linked by shared identities or contacts, to find households and duplicates."""
    run = Run(spark, source)
    return contacts.build_identity_clusters(run.sources["users"], run.sources["leads"])
