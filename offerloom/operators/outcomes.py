"""Recommendation outcome metrics: reach, conversion and hit rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    lit,
    stack,
)

from offerloom.functions.joins import null_safe_join, skew_join
from offerloom.functions.summaries import (
    union_with_label,
    union_all,
    user_shares,
    fill_missing_labels,
)
from offerloom.functions.times import MICROS_PER_DAY, period_index
from offerloom.operators.monitoring import USER_OFFER_KEYS
from offerloom.operators.offers import MARKET_KEYS
from offerloom.operators.searches import USER_COURSE_KEYS

# An order is attributed to a run if it falls in [run_time, run_time + CONVERSION_WINDOW).
CONVERSION_WINDOW = 30 * MICROS_PER_DAY
NUM_PROBABILITY_BINS = 10

# Funnel stages of the baseline job, ordered from worst to best outcome.
FUNNEL_STAGES = (
    "unreachable",
    "no_search",
    "no_city",
    "no_course",
    "no_offer",
    "served_unknown_course",
    "served",
)


def compute_baseline_funnel(
    users: DataFrame, user_contacts: DataFrame, candidates: DataFrame, active: DataFrame
) -> DataFrame:
    """Count users by the furthest funnel stage they reach in the baseline job."""
    markets = active.selectExpr(
        "city", "canonical_course_id AS buy", "true AS offered"
    ).distinct()
    candidate_stage_expr = """CASE WHEN city IS NULL THEN 'no_city'
                   WHEN offered THEN if(buy IS NULL, 'served_unknown_course', 'served')
                   ELSE if(buy IS NULL, 'no_course', 'no_offer') END"""
    stage_inputs = [
        (users.where("base_user_id IS NOT NULL"), "'unreachable'"),
        (user_contacts, "'no_search'"),
        (
            null_safe_join(candidates, markets, ["city", "buy"], "left"),
            candidate_stage_expr,
        ),
    ]
    user_stages = union_all(
        df.selectExpr("base_user_id", f"{stage_expr} AS outcome")
        for df, stage_expr in stage_inputs
    )
    stages = lit(list(FUNNEL_STAGES))
    furthest_stage = element_at(
        stages, F.max(array_position(stages, col("outcome"))).cast("int")
    )
    return user_shares(
        user_stages.groupBy("base_user_id").agg(furthest_stage.alias("outcome")),
        "outcome",
    )


def compute_offer_exposure(cheapest: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the baseline's recipients, WhatsApp recipients and expected purchases for each cheapest offer.

    All cheapest offers in a market go to the same users, so users are aggregated per market before the join to offers.
    """
    market_exposure = candidates.groupBy(
        "city", expr("buy AS canonical_course_id")
    ).agg(
        count("*").alias("n_users"),
        expr("count_if(channel = 'whatsapp') AS n_whatsapp"),
        F.sum("prob").alias("expected_purchases"),
    )
    offer_exposure = null_safe_join(
        cheapest.select("id_offer", *MARKET_KEYS), market_exposure, MARKET_KEYS, "left"
    )
    return offer_exposure.fillna(0, ["n_users", "n_whatsapp", "expected_purchases"])


def compute_version_conversion(
    served: DataFrame, paid_orders: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Count recipients, buyers, and buyers of a recommended offer per run and channel, within the conversion window."""
    group_keys = ["model_version", "run_time", "channel"]
    recommendations = served.withColumnRenamed(
        "last_update_recommendation", "run_time"
    ).select(*group_keys, *USER_OFFER_KEYS)
    recipients = (
        _with_conversion_flag(
            recommendations,
            _join_paid_offers(paid_orders, line_items),
            USER_OFFER_KEYS,
            "bought_offer",
        )
        .groupBy(*group_keys, "base_user_id")
        .agg(bool_or("bought_offer").alias("converted"))
    )
    return (
        _with_conversion_flag(recipients, paid_orders, ["base_user_id"], "bought")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_users"),
            count_if("bought").alias("n_buyers"),
            count_if("converted").alias("n_converted"),
        )
        .withColumn("conversion", expr("n_converted / n_users"))
    )


def compute_probability_calibration(
    served: DataFrame, paid_orders: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Compute the share of recommendations bought within the conversion window, per version and probability bin."""
    recommendations = (
        served.where("prob BETWEEN 0 AND 1")
        .groupBy(
            "model_version",
            expr("last_update_recommendation AS run_time"),
            *USER_OFFER_KEYS,
        )
        .agg(F.max("prob").alias("prob"))
    )
    prob_bin = expr(
        f"int(least(floor({NUM_PROBABILITY_BINS} * prob), {NUM_PROBABILITY_BINS - 1})) AS prob_band"
    )
    return (
        _with_conversion_flag(
            recommendations,
            _join_paid_offers(paid_orders, line_items),
            USER_OFFER_KEYS,
            "bought",
        )
        .groupBy("model_version", prob_bin)
        .agg(
            count("*").alias("n_recommended"),
            count_if("bought").alias("n_bought"),
            avg("prob").alias("mean_prob"),
        )
        .withColumn("bought_share", expr("n_bought / n_recommended"))
    )


def classify_purchase_eligibility(
    paid_orders: DataFrame,
    line_items: DataFrame,
    user_contacts: DataFrame,
    statuses: DataFrame,
    city_sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Count purchased user-offer pairs by the first eligibility rule they fail, if any, for each source of user cities.

    Pairs are pre-aggregated by user and city, so a high-volume account has one row per city. Sources are carried
    through the joins as flag columns and unpivoted into rows only after the last join.
    """
    user_cities = union_with_label(
        "city_source",
        {name: df.select("base_user_id", "city") for name, df in city_sources.items()},
    )

    def build_source_flags(prefix: str, *keys: str) -> DataFrame:
        flags = (
            bool_or(col("city_source") == name).alias(f"{prefix}_{i}")
            for i, name in enumerate(city_sources)
        )
        return user_cities.where("city IS NOT NULL").groupBy(*keys).agg(*flags)

    city_flags = build_source_flags("is_local", "base_user_id", "city")
    user_flags = build_source_flags("located", "base_user_id")
    reachable_users = user_contacts.selectExpr(
        "base_user_id", "true AS reachable"
    ).join(user_flags, "base_user_id", "left")
    stack_args = [
        arg
        for i, name in enumerate(city_sources)
        for arg in (lit(name), f"located_{i}", f"is_local_{i}")
    ]
    unpivot_sources = stack(lit(len(city_sources)), *stack_args).alias(
        "city_source", "located", "is_local"
    )
    unpivot_statuses = "stack(3, 'cheapest', n_cheapest, 'undercut', n_undercut, 'inactive', n_inactive) AS (status, n_pairs)"
    outcome_expr = """CASE WHEN reachable IS NULL THEN 'unreachable'
                      WHEN located IS NOT TRUE THEN 'no_city'
                      WHEN status = 'inactive' THEN 'inactive'
                      WHEN is_local IS NOT TRUE THEN 'other_city'
                      ELSE if(status = 'cheapest', 'recommendable', 'dearer') END AS outcome"""
    return (
        _join_paid_offers(paid_orders, line_items)
        .where("id_offer IS NOT NULL")
        .select(*USER_OFFER_KEYS)
        .distinct()
        .join(statuses, "id_offer", "left")
        .groupBy("base_user_id", "city")
        .agg(
            expr("count_if(status = 'cheapest') AS n_cheapest"),
            expr("count_if(status = 'undercut') AS n_undercut"),
            expr(
                "count_if((status IN ('cheapest', 'undercut')) IS NOT TRUE) AS n_inactive"
            ),
        )
        .join(city_flags, ["base_user_id", "city"], "left")
        .transform(skew_join, reachable_users, "base_user_id", "left")
        .selectExpr("*", unpivot_statuses)
        .where("n_pairs > 0")
        .select("*", unpivot_sources)
        .groupBy("city_source", expr(outcome_expr))
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .withColumn(
            "pair_share",
            col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("city_source")),
        )
    )


def recommend_most_popular(pairs: DataFrame, users: DataFrame, top_n: int) -> DataFrame:
    """Recommend to every user the `top_n` courses with the most distinct `pairs`, breaking ties by lowest id."""
    top_courses = (
        pairs.groupBy("canonical_course_id")
        .count()
        .orderBy(desc("count"), "canonical_course_id")
        .take(top_n)
    )
    course_ids = lit([course_id for course_id, _ in top_courses]).cast("array<bigint>")
    return users.select(
        "base_user_id", explode(course_ids).alias("canonical_course_id")
    )


def count_recommendation_hits(
    candidates_by_method: Mapping[str, DataFrame],
    eval_users: DataFrame,
    purchased_courses: DataFrame,
) -> DataFrame:
    """Count the distinct user-course pairs each method recommends to `eval_users`, and how many were purchased."""
    totals = (
        union_with_label(
            "method",
            {
                name: df.select(*USER_COURSE_KEYS)
                for name, df in candidates_by_method.items()
            },
        )
        .join(eval_users, "base_user_id", "left_semi")
        .distinct()
        .join(
            purchased_courses.selectExpr(*USER_COURSE_KEYS, "true AS hit"),
            USER_COURSE_KEYS,
            "left",
        )
        .groupBy("method")
        .agg(count("*").alias("n_candidates"), count("hit").alias("n_hits"))
    )
    return fill_missing_labels(totals, "method", candidates_by_method).selectExpr(
        "method", f"{eval_users.count()}L AS n_users", "n_candidates", "n_hits"
    )


def compute_anchor_hit_rates(
    anchors: DataFrame, purchased_courses: DataFrame
) -> DataFrame:
    """Compute the share of buyers who bought their anchor course, for each method in `select_anchor_courses`."""
    methods = anchors.drop("base_user_id").columns
    totals = (
        anchors.join(
            purchased_courses.groupBy("base_user_id").agg(
                collect_set("buy").alias("bought")
            ),
            "base_user_id",
        )
        .unpivot("bought", methods, "method", "course")
        .groupBy("method")
        .agg(
            count("*").alias("n_users"),
            expr("count_if(array_contains(bought, course)) AS n_hits"),
        )
    )
    return fill_missing_labels(
        totals.withColumn("hit_rate", expr("n_hits / n_users")), "method", methods
    )


def _join_paid_offers(paid_orders: DataFrame, line_items: DataFrame) -> DataFrame:
    return paid_orders.join(
        line_items.withColumnRenamed("offer_id", "id_offer"), "order_id"
    )


def _with_conversion_flag(
    df: DataFrame, orders: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if an order matching on `join_keys` falls in the conversion window from `run_time`.

    Orders are bucketed into periods as long as the window. A window that contains any order of a period also contains
    that period's first or last order, so two timestamps per period suffice however many orders an account placed.
    """
    order_times = (
        orders.where("created_at IS NOT NULL")
        .groupBy(
            *join_keys, period_index("created_at", CONVERSION_WINDOW).alias("period")
        )
        .agg(
            expr(
                "array(unix_micros(min(created_at)), unix_micros(max(created_at))) AS ends"
            )
        )
        .groupBy(*join_keys)
        .agg(flatten(collect_list("ends")).alias("order_times"))
    )
    in_window_expr = f"exists(order_times, moment -> moment - unix_micros(run_time) BETWEEN 0 AND {CONVERSION_WINDOW - 1})"
    return skew_join(df, order_times, join_keys, "left").selectExpr(
        *df.columns, f"coalesce({in_window_expr}, false) AS {flag_col}"
    )
