"""Streaming job that updates user contacts from leads (contact form submissions)."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.joins import skew_join
from offerloom.functions.lineage import materialize
from offerloom.operators import contacts
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import ID, TEXT, columns
from offerloom.sources.tables import PendingCommit, TableSpec
from offerloom.streaming.runner import read_source_stream, run_stateful_stream

CONTACT_TABLES = {
    "owners": TableSpec(
        columns(channel=TEXT, contact_id=ID, base_user_id=ID), key=contacts.CONTACT_KEYS
    ),
    "user_contacts": TableSpec(
        columns(base_user_id=ID, contact_id=ID, channel=TEXT), key=["base_user_id"]
    ),
}


def stream_user_contacts(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Update each user's contact as leads arrive, assigning a shared contact to the lowest user ID that submitted it.

    When a contact is reassigned, the preferred contact is recomputed for both its new and its former owner.
    """
    ctx = Run(spark, source)
    users_df = ctx.sources["users"]

    def process_batch(batch_df: DataFrame, txn: PendingCommit) -> None:
        reassign_contacts(txn, users_df, batch_df)

    return run_stateful_stream(
        ctx,
        "user_contacts",
        CONTACT_TABLES,
        read_source_stream(ctx, "leads"),
        process_batch,
    ).read("user_contacts")


def reassign_contacts(
    txn: PendingCommit, users_df: DataFrame, leads_df: DataFrame
) -> DataFrame:
    """Merge new leads into `CONTACT_TABLES` within `txn`, and return the users who gained or lost a contact."""
    incoming_df = contacts.channel_contacts(
        users_df.where("base_user_id IS NOT NULL"), leads_df
    )
    if not txn.has("owners"):
        preferred_df = contacts.select_preferred_contacts(
            txn.replace("owners", incoming_df)
        )
        return txn.replace("user_contacts", preferred_df).select("base_user_id")
    incoming_df = materialize(incoming_df)
    existing_df = txn.read("owners").join(
        incoming_df, contacts.CONTACT_KEYS, "left_semi"
    )
    joined_df = incoming_df.join(
        existing_df.withColumnRenamed("base_user_id", "former_owner"),
        contacts.CONTACT_KEYS,
        "left",
    )
    new_owners_df = materialize(
        joined_df.where("former_owner IS NULL OR base_user_id < former_owner")
    )
    txn.upsert("owners", new_owners_df)
    owner_ids_expr = (
        "explode(array_compact(array(base_user_id, former_owner))) AS base_user_id"
    )
    affected_users_df = new_owners_df.selectExpr(owner_ids_expr).distinct()
    owned_contacts_df = skew_join(
        txn.read("owners"), affected_users_df, "base_user_id", "left_semi"
    )
    txn.upsert(
        "user_contacts",
        contacts.select_preferred_contacts(owned_contacts_df),
        removed=affected_users_df,
    )
    return affected_users_df
