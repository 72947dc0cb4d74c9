"""Derive course purchases from paid orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from offerloom.functions.joins import choose_join_strategy, tiled_join
from offerloom.operators.contacts import accounts
from offerloom.operators.searches import filter_catalog_courses

ORDER_COURSE_KEYS = ["order_id", "base_user_id", "buy"]


def paid_orders(course_orders: DataFrame) -> DataFrame:
    """Return `order_id`, `base_user_id` and `created_at` for paid orders that have a user and are not flagged `dirty`."""
    valid_orders = course_orders.where(
        "checkout_step = 'paid' AND NOT dirty AND base_user_id IS NOT NULL"
    )
    return valid_orders.selectExpr("id AS order_id", "base_user_id", "created_at")


def offer_courses(
    offers: DataFrame, courses: DataFrame, canonical_courses: DataFrame
) -> DataFrame:
    """Map each offer, active or not, to the catalog course (`buy`) that it sells."""
    catalog_courses = filter_catalog_courses(courses, canonical_courses).selectExpr(
        "id AS course_id", "canonical_course_id AS buy"
    )
    return (
        offers.selectExpr("id AS offer_id", "course_id")
        .join(catalog_courses, "course_id")
        .select("offer_id", "buy")
    )


def bought_courses(
    orders: DataFrame, line_items: DataFrame, offer_to_course: DataFrame
) -> DataFrame:
    """Return the distinct courses (`buy`) in each user's paid `orders`. `offer_to_course` comes from `offer_courses`."""
    return (
        orders.join(line_items, "order_id")
        .join(offer_to_course, "offer_id")
        .select("base_user_id", "buy")
        .distinct()
    )


def purchases(purchased_courses: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per purchased course and identity of its buyer."""
    join_fn = choose_join_strategy(users, "base_user_id")
    return join_fn(purchased_courses, accounts(users), "base_user_id").select(
        "global_user_id", "base_user_id", "buy"
    )


def identity_counts(users: DataFrame) -> DataFrame:
    """Count the distinct identities of each user."""
    return accounts(users).groupBy("base_user_id").agg(count("*").alias("n_identities"))


def counted_purchases(purchased_courses: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the row count of `purchases` per user and course. `identities` comes from `identity_counts`."""
    return purchased_courses.join(identities, "base_user_id")


def order_courses(
    orders: DataFrame, line_items: DataFrame, offer_to_course: DataFrame
) -> DataFrame:
    """Return the distinct courses in each of the paid `orders`, i.e. `bought_courses` at order grain."""
    return (
        orders.join(line_items, "order_id")
        .join(offer_to_course, "offer_id")
        .select(*ORDER_COURSE_KEYS)
        .distinct()
    )


def resolve_corrections(corrections: DataFrame) -> DataFrame:
    """Merge corrections into one row per order id. Conflicting columns become null, so the order counts as unpaid."""
    resolved_cols = (
        expr(
            f"if(count({name}) = count(*) AND min({name}) = max({name}), min({name}), NULL) AS {name}"
        )
        for name in corrections.drop("id").columns
    )
    return corrections.where("id IS NOT NULL").groupBy("id").agg(*resolved_cols)


def compute_ledger_deltas(
    ledger: DataFrame, orders: DataFrame, current_courses: DataFrame
) -> DataFrame:
    """Compute the deltas that reconcile an `order_courses` ledger with the `current_courses` of the given `orders`.

    `n_orders` is 1 where an order now counts toward a purchase and -1 where it no longer does. Orders that already
    match the ledger produce no delta, so reprocessing them is idempotent.
    """
    existing_entries = ledger.join(
        orders.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    return (
        current_courses.selectExpr(*ORDER_COURSE_KEYS, "1L AS n_orders")
        .union(existing_entries.selectExpr(*ORDER_COURSE_KEYS, "-n_orders"))
        .groupBy(*ORDER_COURSE_KEYS)
        .agg(F.sum("n_orders").alias("n_orders"))
        .where("n_orders != 0")
    )


def compute_weight_deltas(
    purchase_counts: DataFrame, ledger_deltas: DataFrame, identities: DataFrame
) -> DataFrame:
    """Compute the signed deltas that bring the `n_orders` and `n_identities` totals in `purchase_counts` up to date.

    `ledger_deltas` comes from `compute_ledger_deltas` and supplies the change in order counts. A purchase is weighted by
    its buyer's current identity count while it has at least one order, and by zero otherwise.
    """
    order_deltas = ledger_deltas.selectExpr(
        "base_user_id", "buy", "n_orders", "n_orders AS gained", "0L AS n_identities"
    )
    weight_expr = "if(n_orders > 0, coalesce(today, 0), 0)"
    return (
        purchase_counts.withColumn("gained", lit(0))
        .unionByName(order_deltas)
        .groupBy("base_user_id", "buy")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_orders", "gained", "n_identities")
            )
        )
        .join(
            identities.withColumnRenamed("n_identities", "today"),
            "base_user_id",
            "left",
        )
        .selectExpr(
            "base_user_id",
            "buy",
            "gained AS n_orders",
            f"{weight_expr} - n_identities AS n_identities",
        )
        .where("n_orders != 0 OR n_identities != 0")
    )


def build_search_buy_pairs(
    identity_purchases: DataFrame, searched: DataFrame
) -> DataFrame:
    """Pair each `purchases` row with every course its user searched. Rates are computed without building these rows."""
    return tiled_join(identity_purchases, searched, "base_user_id").select(
        "global_user_id", "base_user_id", "searched", "buy"
    )
