"""Tests of the search and wish interaction report: edge-case rows and avoiding repeated contact assignment."""

from offerloom.plans import training_data
from tests.support import (
    recorded_plans,
    collect_sorted_rows,
    session_settings,
    write_tables,
)


def test_contacts_are_assigned_once_and_pruned_from_final_plan(spark, messy):
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        training_data.interaction_report(spark, messy).collect()
    assert sum(plan.count("/leads.parquet") for plan in plans) == 1
    assert "contact_id" not in plans[-1]


def test_search_ranking_runs_separately_from_pair_counting(spark, messy):
    with recorded_plans() as plans:
        training_data.interaction_report(spark, messy).collect()
    (ranking_plan,) = plans.matching("WindowGroupLimit")
    assert "origin#" not in ranking_plan


def test_report_counts_duplicates_and_excludes_null_keys_and_unreachable_users(
    spark, tmp_path
):
    # Synthetic data: user 1 has two identities, one of them duplicated, and owns user 3's only phone number.
    searches = [
        (1, 5, "Ash"),
        (1, 5, "Ash"),
        (1, 5, None),
        (2, 6, ""),
        (2, None, ""),
        (3, 5, "Ash"),
        (None, 5, "Ash"),
    ]
    wishes = [
        (10, 5, 1),
        (10, 5, 1),
        (11, 5, None),
        (11, None, 1),
        (20, 99, 1),
        (30, 5, 1),
        (40, 5, 1),
        (None, 5, 1),
    ]
    tables = {
        "users": [(10, 1), (10, 1), (11, 1), (20, 2), (30, 3), (40, None), (None, 2)],
        "interests": [
            (n, *search, None, "technical") for n, search in enumerate(searches)
        ],
        "wishes": [(identity, course, None, city) for identity, course, city in wishes],
        "canonical_courses": [(5, "Law"), (5, "Law"), (6, None)],
    }
    leads = [
        (10, 7, None),
        (10, 7, None),
        (11, None, 8),
        (20, 7, 9),
        (30, 7, None),
        (40, 4, None),
        (None, 3, None),
    ]
    source_with_leads = write_tables(tmp_path / "reached", {**tables, "leads": leads})
    assert collect_sorted_rows(
        training_data.interaction_report(spark, source_with_leads)
    ) == [
        ("searches", 3, 2, 1, 2, 2, 50.0),
        ("wishes", 6, 2, 4, 2, 2, 50.0),
    ]
    assert collect_sorted_rows(
        training_data.interaction_report(
            spark, write_tables(tmp_path / "unreached", tables)
        )
    ) == [
        ("searches", 0, 0, 0, 0, 0, None),
        ("wishes", 0, 0, 0, 0, 0, None),
    ]
