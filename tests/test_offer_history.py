"""Tests that the cheapest-offer history avoids loading data on the driver and prunes offers that are never cheapest."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from unittest import mock

from offerloom.functions import intervals
from offerloom.operators.offer_changes import compute_cheapest_periods
from tests.support import make_df, recorded_plans, collect_sorted_rows, make_source_df

DAYS = [datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=n) for n in range(50)]


def test_ticks_and_tree_nodes_are_not_broadcast_despite_small_size_estimates(spark):
    intervals_df = make_df(spark, "v start end", [(2, 0, 5000), (1, 70, 200)])
    with recorded_plans() as plans:
        min_values = collect_sorted_rows(
            intervals.lowest_at(spark.range(5001).toDF("tick"), intervals_df, "v")
        )
        overlaps = collect_sorted_rows(
            intervals.intersect_intervals(intervals_df, intervals_df, "v")
        )
    assert min_values == list(enumerate([2] * 70 + [1] * 130 + [2] * 4800 + [None]))
    assert overlaps == collect_sorted_rows(intervals_df)
    assert not plans.matching("Broadcast")


def test_prices_above_always_active_offer_generate_no_ticks(spark):
    def make_offer_fields(price):
        return Decimal(price), True, True, False

    offers = make_source_df(
        spark,
        "offers",
        [
            (1, 7, *make_offer_fields(10)),
            (2, 7, *make_offer_fields(30)),
            (3, 7, *make_offer_fields(40)),
        ],
    )
    high_price_changes = [
        (10 + n, 3, *make_offer_fields(21 + n), day) for n, day in enumerate(DAYS)
    ]
    changes = [
        (1, 1, *make_offer_fields(20), DAYS[1]),
        (2, 2, *make_offer_fields(20), DAYS[2]),
        (3, 2, *make_offer_fields(1), DAYS[3]),
    ]
    changes = make_source_df(
        spark,
        "offer_changes",
        [*changes, (4, 2, *make_offer_fields(25), DAYS[3]), *high_price_changes],
    )
    locations = make_df(
        spark, "course_id city canonical_course_id city_entries", [(7, "Ash", 1, 1)]
    )
    with mock.patch.object(
        intervals, "lowest_at", wraps=intervals.lowest_at
    ) as lowest_at_spy:
        periods = collect_sorted_rows(
            compute_cheapest_periods(offers, changes, locations).drop(
                "city", "canonical_course_id"
            )
        )
    assert periods == [
        (1, 10, None, DAYS[1]),
        (1, 20, DAYS[1], None),
        (2, 20, DAYS[2], DAYS[3]),
    ]
    assert lowest_at_spy.call_args.args[0].count() == 5
