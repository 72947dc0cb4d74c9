"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from offerloom.functions import joins
from offerloom.functions.joins import null_safe_join, skew_join
from offerloom.operators import purchases, recommendations, wishes
from offerloom.operators import rates as rate_operators
from offerloom.operators.contacts import find_shared_contacts
from offerloom.plans import activity, demand, evaluation, offers, rates, versions
from offerloom.plans.marketplace import Marketplace
from tests.support import recorded_plans, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("join", [skew_join, null_safe_join])
def test_skewed_partition_is_split_when_other_side_is_aggregated(spark, plan_of, join):
    skew_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    events = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS k", "xxhash64(id) AS v"
    )
    lookup = spark.range(1000).groupBy(expr("id % 100 AS k")).count()
    with session_settings(spark, skew_conf):
        totals = (
            join(events, lookup, ["k"])
            .groupBy("k")
            .agg(F.max("v"), F.sum("count").alias("total"))
        )
        assert sum(row.total for row in totals.collect()) == 300_000
        assert "skew=true" in plan_of(totals)


def test_top_searches_apply_window_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", plan_of(activity.top_searches(spark, sample))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(rates.search_buy_rates(spark, sample), "formatted")
    assert (
        "ReadSchema: struct<base_user_id:bigint,canonical_course_id:bigint,course_level:string>"
        in plan
    )
    assert "ReadSchema: struct<id:bigint,course_id:bigint>" in plan
    assert "EqualTo(checkout_step,paid)" in plan


@pytest.mark.parametrize(
    "query",
    [
        versions.baseline_candidates,
        offers.ranked_offers,
        offers.cheapest_offer_history,
        versions.own_wish_offers,
        evaluation.recommendable_purchases,
        activity.ranked_searches,
        rates.wish_buy_rates,
        demand.cosearched_courses,
        demand.unmet_demand,
        evaluation.baseline_funnel,
        evaluation.version_conversion,
    ],
)
def test_plans_require_no_broadcast_cross_join_global_window_or_python_udf(
    spark, sample, query
):
    with session_settings(spark, NO_BROADCAST_CONF), recorded_plans() as plans:
        query(spark, sample).toArrow()
    assert not plans.matching("Broadcast|Cartesian|Python|InArrow")
    assert not plans.matching(r"Sort .*\n.*Exchange SinglePartition")


def test_search_model_job_scans_search_log_once(spark, config):
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        versions.search_model_job(spark, config)
    assert sum(plan.count("/interests.parquet") for plan in plans) == 1


@pytest.fixture
def hot(spark):
    """Return a factory for 400-row synthetic DataFrames that simulate skew on a single user or identity."""
    return lambda *columns: spark.range(400).selectExpr(*columns)


@pytest.fixture
def largest_share(spark, monkeypatch):
    """Return a function that measures the largest partition's share of the rows from an operator's first tiled join."""

    def measure(module, operator):
        outputs, original_join = [], joins.tiled_join
        monkeypatch.setattr(
            module,
            "tiled_join",
            lambda *args: outputs.append(original_join(*args)) or outputs[-1],
        )
        with session_settings(spark, NO_BROADCAST_CONF):
            operator()
            partition_sizes = [
                size
                for _, size in outputs[0]
                .groupBy(spark_partition_id())
                .count()
                .collect()
            ]
        assert sum(partition_sizes) == 400 * 400
        return max(partition_sizes) / sum(partition_sizes)

    return measure


def test_wish_join_is_balanced_for_identity_with_duplicate_wish_and_user_rows(
    hot, largest_share
):
    wishes_df = hot(
        "1L AS global_user_id",
        "1L AS canonical_course_id",
        "1L AS university_id",
        "1L AS city_id",
    )
    users = hot("1L AS global_user_id", "1L AS base_user_id")
    cities = hot("id", "'' AS name")
    contacts = hot("id AS base_user_id", "id AS contact_id", "'email' AS channel")
    assert (
        largest_share(
            joins, lambda: wishes.user_wishes(wishes_df, users, contacts, cities)
        )
        < 0.6
    )


@pytest.mark.parametrize(
    "table", ["counted_wishes", "wish_interactions", "wished_courses"]
)
def test_wish_join_is_balanced_for_identity_with_many_users(hot, largest_share, table):
    wishes_df = hot(
        "1L AS global_user_id", "id AS canonical_course_id", "1L AS city_id"
    )
    market = Marketplace(
        {
            "wishes": wishes_df,
            "users": hot("1L AS global_user_id", "id AS base_user_id"),
        }
    )
    market.use(
        {
            "user_contacts": hot(
                "id AS base_user_id", "id AS contact_id", "'email' AS channel"
            )
        }
    )
    assert largest_share(joins, lambda: getattr(market, table)) < 0.6


def test_contact_join_is_balanced_for_identity_with_many_users(hot, largest_share):
    users, leads = (
        hot("1L AS global_user_id", *columns).union(
            hot("2L AS global_user_id", *columns)
        )
        for columns in (
            ["id AS base_user_id"],
            ["id AS phone_id", "bigint(NULL) AS email_address_id"],
        )
    )
    assert (
        largest_share(
            joins, lambda: find_shared_contacts(users, leads, hot("id AS base_user_id"))
        )
        < 0.6
    )


def test_purchase_join_is_balanced_for_user_with_many_identities(hot, largest_share):
    purchases_df = hot("1L AS base_user_id", "id AS buy")
    users = hot("id AS global_user_id", "1L AS base_user_id")
    assert largest_share(joins, lambda: purchases.purchases(purchases_df, users)) < 0.6


def test_city_course_join_is_balanced_for_long_wish_list(hot, largest_share):
    market_columns = "string(id) AS city", "id AS canonical_course_id"
    wishes_df = hot(
        "1L AS base_user_id", "1L AS contact_id", "'email' AS channel", *market_columns
    )
    cheapest_offers = hot("id AS id_offer", *market_columns)
    rates_df = hot("id AS searched", "id AS buy", "1D AS prob")
    assert (
        largest_share(
            recommendations,
            lambda: recommendations.offers_for_wishers(
                wishes_df, wishes_df, cheapest_offers, rates_df
            ),
        )
        < 0.6
    )


def test_wish_purchase_join_is_balanced_for_single_user(hot, largest_share):
    wishes_df = hot("1L AS base_user_id", "id AS canonical_course_id")
    purchases_df = hot("1L AS base_user_id", "id AS buy", "1L AS n_identities")
    rates_df = hot("id AS searched", "id AS buy", "1D AS prob")
    assert (
        largest_share(
            rate_operators,
            lambda: rate_operators.compute_wish_buy_rates(
                wishes_df, purchases_df, rates_df
            ),
        )
        < 0.6
    )
