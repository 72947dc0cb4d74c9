"""Tests for classifying purchased offers by exclusion rule: edge cases and shuffle behaviour."""

import re

from offerloom.operators.outcomes import classify_purchase_eligibility
from offerloom.plans import evaluation
from tests.support import make_df, recorded_plans, collect_sorted_rows, session_settings


def test_only_aggregates_are_shuffled_per_city_source(spark, messy):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans() as plans:
        evaluation.recommendable_purchases(spark, messy).collect()
    user_exchanges = re.findall(
        r"Exchange hashpartitioning\(.*base_user_id.*", plans[-1]
    )
    assert user_exchanges
    assert not any("city_source" in exchange for exchange in user_exchanges)


def test_contact_id_is_pruned_from_wish_plan(spark, messy):
    with recorded_plans() as plans:
        evaluation.recommendable_purchases(spark, messy).collect()
    (wish_plan,) = plans.matching("n_wishes")
    assert "contact_id" not in wish_plan


def test_eligibility_handles_null_keys_duplicate_ids_and_blank_cities(spark):
    # Synthetic data: offer 14 has two statuses, offer 99 has none, and user 3 has no contact.
    paid_orders = make_df(
        spark,
        "order_id base_user_id",
        [(1, 1), (1, 1), (2, 1), (3, 2), (4, 3), (5, None), (None, 1)],
    )
    first_order_items = [(1, offer) for offer in (10, 10, 11, 12, 13, 14, 15, 99, None)]
    line_items = make_df(
        spark,
        "order_id offer_id",
        [*first_order_items, *((order, 10) for order in (2, 3, 4, 5, None))],
    )
    contacts = make_df(spark, "base_user_id", [(1,), (2,), (None,)])
    ash_offers = [
        (10, "cheapest"),
        (11, "undercut"),
        (14, "cheapest"),
        (14, "hidden"),
        (15, None),
    ]
    other_offers = [(12, "cheapest", ""), (13, "cheapest", None)]
    statuses = make_df(
        spark,
        "id_offer status city",
        [*((*offer, "Ash") for offer in ash_offers), *other_offers],
    )
    towns = make_df(
        spark,
        "base_user_id city",
        [(1, "Ash"), (1, "Ash"), (1, None), (2, None), (3, "Ash"), (None, "Ash")],
    )
    free_text_cities = make_df(spark, "base_user_id city", [(1, ""), (2, "ash")])
    city_sources = {
        "none": towns.limit(0),
        "towns": towns,
        "user's text": free_text_cities,
    }
    expected = {
        "none": {"no_city": 9, "unreachable": 2},
        "towns": {
            "dearer": 1,
            "inactive": 3,
            "no_city": 1,
            "other_city": 2,
            "recommendable": 2,
            "unreachable": 2,
        },
        "user's text": {
            "inactive": 3,
            "other_city": 5,
            "recommendable": 1,
            "unreachable": 2,
        },
    }
    assert collect_sorted_rows(
        classify_purchase_eligibility(
            paid_orders, line_items, contacts, statuses, city_sources
        )
    ) == [
        (source, outcome, n, n / 11)
        for source, counts in expected.items()
        for outcome, n in counts.items()
    ]
    assert (
        collect_sorted_rows(
            classify_purchase_eligibility(
                paid_orders.limit(0), line_items, contacts, statuses, city_sources
            )
        )
        == []
    )
