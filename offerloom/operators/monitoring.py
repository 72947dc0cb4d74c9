"""Monitor the serving table: latest runs, differences between runs, and stale recommendations.

A run is the set of rows with the same model version and `last_update_recommendation`. A single run can make up most of
the table, so to avoid skew, rows are always aggregated before they are partitioned by version or run alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    struct,
)

from offerloom.functions.joins import skew_join
from offerloom.functions.lineage import materialize
from offerloom.functions.summaries import union_all
from offerloom.operators.contacts import CONTACT_KEYS
from offerloom.operators.offers import MARKET_KEYS

RUN_KEYS = ["model_version", "last_update_recommendation"]
USER_OFFER_KEYS = ["base_user_id", "id_offer"]

_VERSION_PAIRS_EXPR = """inline(flatten(transform(versions, (a, place) ->
    transform(slice(versions, place + 2, size(versions)), b -> named_struct('a', a, 'b', b)))))"""


def filter_latest_runs(served: DataFrame) -> DataFrame:
    """Return the rows from the latest run of each model version."""
    return served.join(_get_latest_run_keys(served), RUN_KEYS, "left_semi").select(
        *served.columns
    )


def filter_older_runs(served: DataFrame) -> DataFrame:
    """Return the rows from all but the latest run of each model version."""
    return served.join(_get_latest_run_keys(served), RUN_KEYS, "left_anti").select(
        *served.columns
    )


def compute_run_churn(served: DataFrame) -> DataFrame:
    """Count the user-offer pairs that each run kept, added and dropped since the version's previous run."""
    pair_window = Window.partitionBy("model_version", *USER_OFFER_KEYS).orderBy(
        "run_time"
    )
    run_window = Window.partitionBy("model_version").orderBy("run_time")
    return (
        served.selectExpr(
            "model_version", "last_update_recommendation AS run_time", *USER_OFFER_KEYS
        )
        .distinct()
        .withColumn("last_seen", lag("run_time").over(pair_window))
        .groupBy("model_version", "run_time", "last_seen")
        .agg(count("*").alias("n_pairs"))
        .groupBy("model_version", "run_time")
        .agg(
            F.sum("n_pairs").alias("size"),
            F.max(struct("last_seen", "n_pairs")).alias("recent"),
        )
        .withColumns(
            {
                "previous_run_time": lag("run_time").over(run_window),
                "before": lag("size", 1, 0).over(run_window),
            }
        )
        .withColumn(
            "n_kept",
            expr("if(recent.last_seen = previous_run_time, recent.n_pairs, 0)"),
        )
        .withColumns(
            {"n_added": expr("size - n_kept"), "n_dropped": expr("before - n_kept")}
        )
        .select(
            "model_version",
            "run_time",
            "previous_run_time",
            "n_kept",
            "n_added",
            "n_dropped",
        )
    )


def compute_version_overlap(served: DataFrame) -> DataFrame:
    """Count the user-offer pairs and users shared by the latest runs of every two model versions.

    Pairs and users are pre-aggregated by the set of versions they appear in, so only those few sets are exploded.
    """
    latest_runs = filter_latest_runs(served)

    def count_by_version_set(keys: list[str], count_col: str) -> DataFrame:
        version_sets = latest_runs.groupBy(*keys).agg(
            sort_array(collect_set("model_version")).alias("versions")
        )
        return version_sets.groupBy("versions").agg(count("*").alias(count_col))

    pair_counts = count_by_version_set(USER_OFFER_KEYS, "n_pairs")
    overlap_counts = (
        union_all([pair_counts, count_by_version_set(["base_user_id"], "n_users")])
        .selectExpr(
            f"{_VERSION_PAIRS_EXPR} AS (version_a, version_b)", "n_pairs", "n_users"
        )
        .groupBy("version_a", "version_b")
        .agg(
            F.sum("n_pairs").alias("n_shared"), F.sum("n_users").alias("n_shared_users")
        )
    )
    return (
        pair_counts.select(explode("versions").alias("version"), "n_pairs")
        .groupBy("version")
        .agg(F.sum("n_pairs").alias("size"))
        .agg(sort_array(collect_list(struct("version", "size"))).alias("versions"))
        .selectExpr(_VERSION_PAIRS_EXPR)
        .selectExpr(
            "a.version AS version_a",
            "b.version AS version_b",
            "a.size AS n_a",
            "b.size AS n_b",
        )
        .join(overlap_counts, ["version_a", "version_b"], "left")
        .fillna(0, ["n_shared", "n_shared_users"])
        .withColumn("jaccard", expr("n_shared / (n_a + n_b - n_shared)"))
    )


def find_stale_offers(served: DataFrame, statuses: DataFrame) -> DataFrame:
    """Find current recommendations whose offer is not `cheapest` in `offer_statuses`, and suggest a replacement."""
    replacements = (
        statuses.where("status = 'cheapest'")
        .groupBy(*MARKET_KEYS)
        .agg(F.min("id_offer").alias("replacement_offer"))
    )
    status_lookup = skew_join(statuses, replacements, MARKET_KEYS, "left").select(
        "id_offer", "status", "replacement_offer"
    )
    reason_expr = "CASE WHEN status IS NULL THEN 'gone' WHEN status = 'undercut' THEN status ELSE 'inactive' END AS reason"
    return (
        filter_latest_runs(served)
        .select("model_version", *USER_OFFER_KEYS)
        .distinct()
        .join(status_lookup, "id_offer", "left")
        .where("status IS DISTINCT FROM 'cheapest'")
        .selectExpr("model_version", *USER_OFFER_KEYS, reason_expr, "replacement_offer")
    )


def find_outdated_contacts(
    served: DataFrame, contact_owners: DataFrame, user_contacts: DataFrame
) -> DataFrame:
    """Find current recipients whose contact is out of date, with the reason and their new contact, if any.

    The old contact belongs to another user (`other_owner`), has no owner (`unowned`), or still belongs to the recipient
    but is no longer their preferred contact (`superseded`).
    """
    current_contacts = user_contacts.selectExpr(
        "base_user_id", "channel AS new_channel", "contact_id AS new_contact_id"
    )
    reason_expr = "CASE WHEN owner IS NULL THEN 'unowned' WHEN owner = base_user_id THEN 'superseded' ELSE 'other_owner' END"
    recipient_keys = ["model_version", "base_user_id", *CONTACT_KEYS]
    return (
        filter_latest_runs(served)
        .select(*recipient_keys)
        .distinct()
        .transform(skew_join, current_contacts, "base_user_id", "left")
        .where("NOT (channel <=> new_channel AND contact_id <=> new_contact_id)")
        .transform(
            skew_join,
            contact_owners.withColumnRenamed("base_user_id", "owner"),
            CONTACT_KEYS,
            "left",
        )
        .selectExpr(
            *recipient_keys, f"{reason_expr} AS reason", "new_channel", "new_contact_id"
        )
    )


def find_already_purchased(
    served: DataFrame, offer_to_course: DataFrame, purchased_courses: DataFrame
) -> DataFrame:
    """Find current recommendations of courses the user already bought. `offer_to_course` comes from `offer_courses`."""
    return (
        filter_latest_runs(served)
        .select("model_version", *USER_OFFER_KEYS)
        .distinct()
        .join(offer_to_course.withColumnRenamed("offer_id", "id_offer"), "id_offer")
        .transform(skew_join, purchased_courses, ["base_user_id", "buy"], "left_semi")
        .selectExpr("model_version", *USER_OFFER_KEYS, "buy AS canonical_course_id")
    )


def build_contact_lists(served: DataFrame) -> DataFrame:
    """List the current offers per version and contact by descending probability, along with the highest probability."""
    group_keys = ["model_version", *CONTACT_KEYS]
    return (
        filter_latest_runs(served)
        .groupBy(*group_keys, "id_offer")
        .agg(expr("max(nanvl(prob, NULL)) AS prob"))
        .groupBy(*group_keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(prob IS NULL, -prob, id_offer, prob))) AS offers"
            )
        )
        .selectExpr(
            *group_keys, "offers.id_offer AS offer_ids", "offers[0].prob AS best_prob"
        )
    )


def build_offer_history(served: DataFrame) -> DataFrame:
    """Return when each user-offer pair was first and last recommended. `status` and `prob` are null until a merge."""
    return served.groupBy(*USER_OFFER_KEYS).agg(
        expr("CAST(NULL AS string) AS status"),
        expr("CAST(NULL AS double) AS prob"),
        F.min("last_update_recommendation").alias("first_recommended"),
        F.max("last_update_recommendation").alias("last_recommended"),
    )


def compute_history_changes(
    history: DataFrame, new_run: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the history rows (see `build_offer_history`) that a new run inserts, updates or withdraws."""
    incoming = new_run.select(*USER_OFFER_KEYS, "prob", lit(run_time).alias("run_time"))
    status_expr = """CASE WHEN run_time IS NULL THEN 'withdrawn'
                     WHEN first_recommended IS NULL THEN 'inserted'
                     ELSE 'updated' END AS status"""
    return (
        history.drop("prob")
        .join(incoming, USER_OFFER_KEYS, "full")
        .where("run_time IS NOT NULL OR status IS DISTINCT FROM 'withdrawn'")
        .selectExpr(
            *USER_OFFER_KEYS,
            status_expr,
            "prob",
            "coalesce(first_recommended, run_time) AS first_recommended",
            "coalesce(run_time, last_recommended) AS last_recommended",
        )
    )


def _get_latest_run_keys(served: DataFrame) -> DataFrame:
    """Return the latest run keys, materialized so Spark knows they are small and does not shuffle the table by run."""
    return materialize(
        served.groupBy("model_version")
        .agg(F.max("last_update_recommendation"))
        .toDF(*RUN_KEYS)
    )
