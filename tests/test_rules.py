"""Tests for edge cases in the marketplace's business rules, using small hand-written datasets."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from offerloom.operators import (
    attribution,
    contacts,
    monitoring,
    offers,
    outcomes,
    rates,
    recommendations,
    searches,
)
from tests.support import make_df, collect_sorted_rows, make_source_df

NOON = datetime(2024, 11, 1, 12, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_single_user_searches(spark, *course_city_pairs):
    rows = [
        (n, 1, course, city, NOON, "")
        for n, (course, city) in enumerate(course_city_pairs)
    ]
    return make_source_df(spark, "interests", rows)


def test_shared_phone_is_assigned_to_lowest_user_id_and_others_fall_back_to_email(
    spark,
):
    users = make_source_df(spark, "users", [(10, 1), (20, 2), (30, 3), (40, None)])
    leads = make_source_df(
        spark,
        "leads",
        [(10, 7, 1), (20, 7, 7), (30, 7, None), (40, 5, None), (50, 4, None)],
    )
    owners = contacts.channel_contacts(users, leads)
    assert collect_sorted_rows(owners) == [
        ("email", 1, 1),
        ("email", 7, 2),
        ("whatsapp", 5, None),
        ("whatsapp", 7, 1),
    ]
    assert collect_sorted_rows(contacts.select_preferred_contacts(owners)) == [
        (1, 7, "whatsapp"),
        (2, 7, "email"),
    ]


def test_user_with_multiple_identities_counts_once_per_shared_contact(spark):
    users = make_source_df(
        spark, "users", [(10, 2), (10, 3), (10, 4), (20, 4), (20, 1), (30, 1), (30, 5)]
    )
    leads = make_source_df(
        spark, "leads", [(10, 7, None), (20, 7, None), (30, 7, None)]
    )
    preferred_contacts = contacts.select_preferred_contacts(
        contacts.channel_contacts(users, leads)
    )
    assert collect_sorted_rows(
        contacts.find_shared_contacts(users, leads, preferred_contacts)
    ) == [("whatsapp", 7, 1, 5, 4)]


def test_anonymous_visitors_do_not_link_identity_clusters(spark):
    users = make_source_df(spark, "users", [(10, 1), (20, None), (30, 3)])
    leads = make_source_df(spark, "leads", [(10, 7, None), (20, 7, 8), (30, None, 8)])
    assert collect_sorted_rows(contacts.build_identity_clusters(users, leads)) == [
        (1, 1, 1),
        (3, 3, 1),
    ]


def test_price_ranks_count_duplicate_cities_and_sort_null_prices_last(spark):
    cities = make_source_df(
        spark, "cities", [(1, "Twin", "AA"), (2, "Twin", "AA"), (3, "Twin", "BB")]
    )
    campuses = make_source_df(spark, "campuses", [(1, "Twin", "AA"), (2, "Twin", "BB")])
    courses = make_source_df(spark, "courses", [(1, 1, 5), (2, 2, 5), (3, 2, None)])
    offer_rows = [
        (1, 1, Decimal(50)),
        (2, 2, Decimal(50)),
        (3, 2, Decimal(250)),
        (4, 1, None),
        (5, 3, None),
        (6, 3, None),
    ]
    offers_df = make_source_df(
        spark, "offers", [(*offer, True, True, False) for offer in offer_rows]
    )
    active_df = offers.active_offers(
        offers_df, offers.course_places(courses, campuses, cities)
    )
    ranks = dict(
        collect_sorted_rows(
            offers.rank_offers_by_price(active_df), "id_offer", "price_rank"
        )
    )
    assert ranks == {1: 1, 2: 1, 3: 4, 4: 5, 5: 1, 6: 1}
    assert collect_sorted_rows(offers.cheapest_offers(active_df), "id_offer") == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]


def test_duplicate_searches_leave_rank_gaps(spark):
    searches_df = make_single_user_searches(
        spark, (2, None), (2, "b"), *[(1, "a")] * 3, (3, "a"), (2, None)
    )
    expected = [(1, "a", 1), (2, "b", 4), (2, None, 5), (3, "a", 7)]
    assert (
        collect_sorted_rows(
            searches.rank_searches(searches_df),
            "canonical_course_id",
            "city",
            "search_rank",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            searches.leading_searches(searches_df),
            "canonical_course_id",
            "city",
            "search_rank",
        )
        == expected[:3]
    )


def test_search_with_null_timestamp_counts_as_latest(spark):
    rows = [
        (1, 1, 5, "a", None, ""),
        (2, 1, 6, None, None, ""),
        (3, 1, 7, "c", NOON, ""),
    ]
    assert collect_sorted_rows(
        searches.newest_search(make_source_df(spark, "interests", rows))
    ) == [(1, 2, 6, None, None)]


def test_buyer_counts_once_per_identity(spark):
    searches_df = make_df(spark, "base_user_id searched", [(1, 5), (2, 5)])
    purchases_df = make_df(
        spark, "base_user_id buy n_identities", [(1, 8, 3), (2, 9, 1)]
    )
    assert collect_sorted_rows(rates.compute_buy_rates(searches_df, purchases_df)) == [
        (5, 8, 3, 4, 0.75),
        (5, 9, 1, 4, 0.25),
    ]


def test_user_without_candidates_gets_offers_with_null_course(spark):
    first_searches = make_df(
        spark,
        "base_user_id contact_id channel canonical_course_id city",
        [
            (1, 7, "email", 5, "Town"),
            (2, 8, "email", 6, "Town"),
            (3, 9, "email", 6, None),
        ],
    )
    model = make_df(spark, "searched buy mean_rank prob", [(5, 9, 1.0, 0.5)])
    cheapest_offers = make_df(
        spark,
        "id_offer city canonical_course_id",
        [(100, "Town", 9), (200, "Town", None)],
    )
    candidates = recommendations.baseline_candidates(first_searches, model)
    served_df = recommendations.baseline_offers(candidates, cheapest_offers)
    assert collect_sorted_rows(served_df, "base_user_id", "id_offer", "prob") == [
        (1, 100, 0.5),
        (2, 200, rates.DEFAULT_PROB),
    ]
    strict_df = recommendations.baseline_offers(
        candidates, cheapest_offers, match_null_course=False
    )
    assert collect_sorted_rows(strict_df, "base_user_id", "id_offer") == [(1, 100)]


@pytest.mark.parametrize(
    ("delay", "converted"),
    [
        (-ONE_MICROSECOND, 0),
        (timedelta(0), 1),
        (timedelta(hours=720) - ONE_MICROSECOND, 1),
        (timedelta(hours=720), 0),
    ],
)
def test_conversion_window_includes_start_and_excludes_end(spark, delay, converted):
    served_df = make_source_df(
        spark,
        "past_recommendations",
        [(1, 7, None, None, "email", 100, "0.0", None, 0.5, NOON)],
    )
    order_times = [NOON - timedelta(days=2), NOON + delay, NOON + timedelta(days=32)]
    paid_orders = make_df(
        spark,
        "order_id base_user_id created_at",
        [(n, 1, time) for n, time in enumerate(order_times)],
    )
    line_items = make_source_df(spark, "line_items", [(n, 100) for n in range(3)])
    assert collect_sorted_rows(
        outcomes.compute_version_conversion(served_df, paid_orders, line_items),
        "n_buyers",
        "n_converted",
    ) == [(converted,) * 2]


@pytest.mark.parametrize(
    ("ages", "winner"),
    [
        ([-ONE_MICROSECOND, timedelta(hours=168) + ONE_MICROSECOND], None),
        ([timedelta(hours=168), -ONE_MICROSECOND], 0),
        ([timedelta(0), timedelta(0), ONE_MICROSECOND], 1),
        ([timedelta(minutes=31), timedelta(minutes=29), timedelta(hours=5)], 1),
        ([timedelta(seconds=31), timedelta(seconds=29), timedelta(seconds=-29)], 1),
        ([timedelta(seconds=31), timedelta(seconds=-29)], 0),
    ],
)
def test_order_is_attributed_to_latest_search_in_preceding_week(spark, ages, winner):
    ordered_at = NOON + timedelta(minutes=30, seconds=30)
    orders = make_df(spark, "order_id base_user_id created_at", [(1, 1, ordered_at)])
    search_log = make_source_df(
        spark,
        "interests",
        [(n, 1, 5, None, ordered_at - age, "") for n, age in enumerate(ages)],
    )
    assert collect_sorted_rows(
        attribution.attribute_orders(orders, search_log), "search_id"
    ) == [(winner,)]


def test_churn_counts_pair_as_added_again_after_missing_a_run(spark):
    day_offer_pairs = [(0, 100), (1, 200), (2, 100), (2, 200)]
    served_df = make_df(
        spark,
        "model_version last_update_recommendation base_user_id id_offer",
        [
            ("0.0", NOON + timedelta(days=day), 1, offer)
            for day, offer in day_offer_pairs
        ],
    )
    assert [
        row[3:] for row in collect_sorted_rows(monitoring.compute_run_churn(served_df))
    ] == [(0, 1, 0), (0, 1, 1), (1, 1, 0)]
