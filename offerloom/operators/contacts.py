"""Resolve which users are reachable and which contact to use for each.

A user is an account (`base_user_id`). Contact forms are keyed by identity (`global_user_id`), and the users table is a
many-to-many mapping between the two. A contact is owned by the user with the lowest id among those who submitted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from offerloom.functions.graph import connected_components, build_star_edges
from offerloom.functions.joins import choose_join_strategy, skew_join
from offerloom.functions.lineage import materialize
from offerloom.functions.summaries import union_all, user_shares

# Channels in priority order, each mapped to the leads column that holds its contact ids.
CHANNEL_COLUMNS = {"whatsapp": "phone_id", "email": "email_address_id"}
CONTACT_KEYS = ["channel", "contact_id"]


def accounts(users_df: DataFrame) -> DataFrame:
    """Return the distinct identity-user pairs, excluding anonymous visitors."""
    return (
        users_df.where("base_user_id IS NOT NULL")
        .select("global_user_id", "base_user_id")
        .distinct()
    )


def channel_contacts(users_df: DataFrame, leads_df: DataFrame) -> DataFrame:
    """Return each contact with its owner, which is null if only anonymous visitors submitted it."""
    return (
        _get_owner_candidates(users_df, leads_df)
        .groupBy(*CONTACT_KEYS)
        .agg(F.min("base_user_id").alias("base_user_id"))
    )


def select_preferred_contacts(owners_df: DataFrame) -> DataFrame:
    """Select one contact per owner from `channel_contacts`: the lowest id in their highest-priority channel."""
    min_contact_ids = [
        expr(f"min(contact_id) FILTER (WHERE channel = '{channel}') AS {channel}")
        for channel in CHANNEL_COLUMNS
    ]
    channel_cases = " ".join(
        f"WHEN {channel} IS NOT NULL THEN '{channel}'" for channel in CHANNEL_COLUMNS
    )
    return (
        owners_df.where("base_user_id IS NOT NULL")
        .groupBy("base_user_id")
        .agg(*min_contact_ids)
        .select(
            "base_user_id",
            coalesce(*CHANNEL_COLUMNS).alias("contact_id"),
            expr(f"CASE {channel_cases} END channel"),
        )
    )


def build_reachability_report(
    users_df: DataFrame, leads_df: DataFrame, user_contacts_df: DataFrame
) -> DataFrame:
    """Summarize users by status: their channel, `shared_only` if others own all their contacts, or `no_contact`."""
    submitters_df = (
        _unpivot_contacts(leads_df)
        .selectExpr("global_user_id", "true AS gave_contact")
        .distinct()
    )
    known_users_df = skew_join(
        users_df.where("base_user_id IS NOT NULL"),
        submitters_df,
        "global_user_id",
        "left",
    )
    combined_df = union_all(
        [
            known_users_df.select("base_user_id", "gave_contact"),
            user_contacts_df.select("base_user_id", "channel"),
        ]
    )
    status_expr = "coalesce(max(channel), if(bool_or(gave_contact), 'shared_only', 'no_contact')) AS status"
    return user_shares(
        combined_df.groupBy("base_user_id").agg(expr(status_expr)), "status"
    )


def find_shared_contacts(
    users_df: DataFrame, leads_df: DataFrame, user_contacts_df: DataFrame
) -> DataFrame:
    """Return contacts submitted by multiple users, with their total and unreachable user counts.

    An identity with many users and many contacts would cause a join explosion. To avoid it, the users of each contact's
    largest identity are pre-aggregated, and only the users of its other identities are expanded and deduplicated.
    """
    reachable_df = user_contacts_df.selectExpr("base_user_id", "true AS reachable")
    identity_users_df = materialize(
        skew_join(accounts(users_df), reachable_df, "base_user_id", "left")
    )
    contacts_df = _unpivot_contacts(leads_df)
    largest_identities_df = materialize(
        _find_largest_identities(contacts_df, identity_users_df)
    )
    remaining_users_df = (
        contacts_df.join(
            largest_identities_df.select(*CONTACT_KEYS, "largest_identity"),
            CONTACT_KEYS,
        )
        .where("global_user_id != largest_identity")
        .distinct()
        .transform(
            choose_join_strategy(identity_users_df, "global_user_id"),
            identity_users_df,
            "global_user_id",
        )
        .selectExpr(
            *CONTACT_KEYS,
            "largest_identity AS global_user_id",
            "base_user_id",
            "reachable",
        )
        .distinct()
        .join(identity_users_df, ["global_user_id", "base_user_id"], "left_anti")
    )
    return (
        union_all(
            [largest_identities_df, _count_users(remaining_users_df, CONTACT_KEYS)]
        )
        .groupBy(*CONTACT_KEYS)
        .agg(
            F.min("owner_id").alias("owner_id"),
            F.sum("n_users").alias("n_users"),
            F.sum("n_unreachable").alias("n_unreachable"),
        )
    )


def build_identity_clusters(users_df: DataFrame, leads_df: DataFrame) -> DataFrame:
    """Return each user with the id and size of their cluster.

    A cluster is a connected component of users who share identities or contacts, identified by its lowest user id.
    """
    known_users_df = users_df.where("base_user_id IS NOT NULL")
    identity_edges_df = build_star_edges(
        known_users_df, ["global_user_id"], "base_user_id"
    )
    contact_edges_df = build_star_edges(
        _get_owner_candidates(known_users_df, leads_df), CONTACT_KEYS, "base_user_id"
    )
    components_df = connected_components(
        identity_edges_df.unionByName(contact_edges_df)
    ).toDF("base_user_id", "cluster_id")
    cluster_sizes_df = components_df.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clusters_df = (
        known_users_df.selectExpr("base_user_id", "base_user_id AS cluster_id")
        .unionByName(components_df)
        .groupBy("base_user_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return skew_join(clusters_df, cluster_sizes_df, "cluster_id", "left").selectExpr(
        "base_user_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def _find_largest_identities(
    contacts_df: DataFrame, identity_users_df: DataFrame
) -> DataFrame:
    """For each contact shared by multiple users, return the identity with the most users and its user counts."""
    return (
        skew_join(
            contacts_df,
            _count_users(identity_users_df, ["global_user_id"]),
            "global_user_id",
        )
        .groupBy(*CONTACT_KEYS)
        .agg(
            expr(
                "max(struct(n_users, global_user_id AS largest_identity, owner_id, n_unreachable)) AS largest"
            ),
            expr("max(n_users) > 1 OR min(owner_id) < max(owner_id) AS is_shared"),
        )
        .where("is_shared")
        .select(*CONTACT_KEYS, "largest.*")
    )


def _count_users(users_df: DataFrame, group_keys: list[str]) -> DataFrame:
    return users_df.groupBy(*group_keys).agg(
        F.min("base_user_id").alias("owner_id"),
        count("*").alias("n_users"),
        expr("count_if(reachable IS NULL) AS n_unreachable"),
    )


def _get_owner_candidates(users_df: DataFrame, leads_df: DataFrame) -> DataFrame:
    """Pair each submitted contact with its identity's lowest user id, since no higher id could own it."""
    min_user_ids_df = users_df.groupBy("global_user_id").agg(
        F.min("base_user_id").alias("base_user_id")
    )
    return _unpivot_contacts(skew_join(leads_df, min_user_ids_df, "global_user_id"))


def _unpivot_contacts(leads_df: DataFrame) -> DataFrame:
    """Unpivot the channel columns into one row per non-null contact of each lead."""
    id_columns = [
        column for column in leads_df.columns if column not in CHANNEL_COLUMNS.values()
    ]
    renamed_df = leads_df.withColumnsRenamed(
        {column: channel for channel, column in CHANNEL_COLUMNS.items()}
    )
    return renamed_df.unpivot(id_columns, list(CHANNEL_COLUMNS), *CONTACT_KEYS).where(
        "contact_id IS NOT NULL"
    )
