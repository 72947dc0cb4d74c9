"""Tests that deleted and updated searches are retracted from the stored rates."""

import pytest

from offerloom.config import ConfigError
from offerloom.plans import increments, rates
from offerloom.plans.run import Run
from tests.messy import HOT_USER_ID, make_messy_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    stopped_at_commit,
)

# User 1 has two identities and bought course 6; user 2 has one and bought course 7.
TWO_BUYER_TABLES = {
    "users": [(10, 1), (11, 1), (20, 2)],
    "canonical_courses": [(5, ""), (6, ""), (7, "")],
    "courses": [(6, 0, 6), (7, 0, 7)],
    "offers": [(course, course, None, True, True, False) for course in (6, 7)],
    "course_orders": [(user, user, "paid", False, None) for user in (1, 2)],
    "line_items": [(1, 6), (2, 7)],
}


def search(search_id, user_id, level=""):
    return search_id, user_id, 5, "", None, level


def test_course_is_retracted_with_last_valid_search_and_restored_by_new_search(
    spark, on_day
):
    rates.rates_catch_up_job(
        spark,
        on_day(
            0,
            {
                **TWO_BUYER_TABLES,
                "interests": [search(1, 1), search(2, 1), search(3, 2)],
            },
        ),
    )
    tables = {
        **TWO_BUYER_TABLES,
        "course_orders": [],
        "search_corrections": [(1, 5), (1, 5), (None, 5), (2, None), (9, 9)],
    }

    unchanged_rates = rates.search_retraction_job(
        spark, on_day(1, {**tables, "interests": [search(2, 1)]})
    )
    assert collect_sorted_rows(unchanged_rates) == [
        (5, 6, 2, 2, 3, 2 / 3),
        (5, 7, 1, 1, 3, 1 / 3),
    ]

    retracted_rates = rates.search_retraction_job(
        spark, on_day(2, {**tables, "interests": [search(2, 1, level=None)]})
    )
    assert collect_sorted_rows(retracted_rates) == [
        (5, 6, 2, 0, None, None),
        (5, 7, 1, 1, 1, 1),
    ]

    restored_rates = rates.rates_catch_up_job(
        spark, on_day(3, {**TWO_BUYER_TABLES, "interests": [search(4, 1)]})
    )
    assert collect_sorted_rows(restored_rates) == [
        (5, 6, 0, 2, 3, 2 / 3),
        (5, 7, 1, 1, 3, 1 / 3),
    ]


def test_search_corrections_are_applied_exactly_once_across_restarts(
    spark, on_day, tmp_path
):
    overrides = {"log_copies": f"{tmp_path}/copies"}
    tables = make_messy_tables()
    search_log = tables["interests"]
    initial_config = on_day(0, {**tables, "interests": search_log[40:]}, **overrides)
    increments.incremental_extract_job(spark, initial_config)
    rates.rates_catch_up_job(spark, initial_config)
    user_updates = [
        (row[0], other[1], *row[2:])
        for row, other in zip(search_log[100:200], search_log)
    ]
    course_updates = [
        (*row[:2], other[2], *row[3:])
        for row, other in zip(search_log[200:300], search_log)
    ]
    updated_log = [
        row
        for row in search_log[:100] + user_updates + course_updates + search_log[450:]
        if row[1] != HOT_USER_ID
    ]
    config = on_day(1, {**tables, "interests": updated_log}, **overrides)

    increments.extract_repair_job(spark, config)
    for committed in (False, True):
        with stopped_at_commit(rates.RATES_STATE_NAME, committed=committed):
            rates.search_retraction_job(spark, config)
    corrected_rates = rates.search_retraction_job(spark, config)

    counts_before, counts_after = zip(
        *collect_sorted_rows(corrected_rates, "qtd_before", "qtd")
    )
    assert 0 in counts_before and 0 in counts_after
    assert_same_rows(
        corrected_rates.where("qtd > 0").drop("qtd_before"),
        run_reference_sql(config.sources.folder, "search_buy_rates"),
    )


def test_retraction_raises_on_missing_rates_or_schema_mismatch(spark, on_day):
    config = on_day(0, TWO_BUYER_TABLES)
    with pytest.raises(ConfigError, match="no rates are stored"):
        rates.search_retraction_job(spark, config)
    with Run(spark, config).outputs(
        rates.RATES_STATE_NAME, rates.RATE_TABLES
    ).change() as transaction:
        transaction.replace("rates", transaction.read("rates"))
    with pytest.raises(ConfigError, match="other columns"):
        rates.search_retraction_job(spark, config)
