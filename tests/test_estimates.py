"""Test approximate aggregations against exact results."""

import pytest

from offerloom.operators import estimates
from offerloom.plans import demand
from tests.support import ask, run_reference_sql, collect_sorted_rows


@pytest.fixture(params=["messy", "sample", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_matrix_size_estimate_is_within_five_percent(spark, folder):
    pairs = collect_sorted_rows(
        run_reference_sql(folder, "valid_searches"),
        "base_user_id",
        "canonical_course_id",
    )
    (report,) = demand.approx_interaction_report(spark, folder).collect()
    exact_counts = [
        len({user for user, _ in pairs}),
        len({course for _, course in pairs}),
        len(set(pairs)),
    ]
    assert report.n_searches == len(pairs)
    assert list(report[1:4]) == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert report.density_pct == (
        pytest.approx(100 * report[3] / report[1] / report[2]) if pairs else None
    )


def test_audience_estimates_are_within_five_percent(spark, folder):
    exact_sql = """SELECT canonical_course_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
                      count(*) AS n_searches, count(DISTINCT base_user_id) AS n_users
               FROM valid WHERE created_at IS NOT NULL GROUP BY canonical_course_id, ROLLUP (month_start)"""
    expected = collect_sorted_rows(
        ask(folder, exact_sql, valid=run_reference_sql(folder, "valid_searches"))
    )
    actual = collect_sorted_rows(demand.approx_course_audience(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(spark, folder):
    exact_sql = """SELECT name, value, count(*) AS n
               FROM (SELECT base_user_id::text AS base_user_id, canonical_course_id::text AS canonical_course_id, city
                     FROM interests) UNPIVOT (value FOR name IN (base_user_id, canonical_course_id, city))
               GROUP BY name, value"""
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(ask(folder, exact_sql))
    }
    total_rows = ask(folder, "SELECT id FROM interests").num_rows
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(demand.approx_search_hot_spots(spark, folder))
    }
    assert estimated_counts.keys() >= {
        value for value, count in exact_counts.items() if count >= 0.01 * total_rows
    }
    for value, estimate in estimated_counts.items():
        assert (
            exact_counts[value]
            >= 0.005 * total_rows
            >= abs(estimate - exact_counts[value])
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    searches_df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 300 = 2 THEN -3 ELSE id END AS base_user_id",
        "id % 1000 AS canonical_course_id",
        "CAST(NULL AS string) AS city",
    )
    heavy_hitters = dict(
        collect_sorted_rows(
            estimates.find_heavy_hitters(searches_df), "value_text", "n_searches"
        )
    )
    assert heavy_hitters == pytest.approx({"-1": 200_000, "-2": 6061}, abs=600)
    n_users = searches_df.select("base_user_id").distinct().count()
    assert estimates.estimate_matrix_size(searches_df).first().n_users == pytest.approx(
        n_users, rel=0.03
    )
