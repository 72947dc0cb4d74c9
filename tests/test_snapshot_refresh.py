"""Tests that a snapshot refreshed incrementally from new searches matches a full rebuild."""

import json
import re
from dataclasses import replace
from pathlib import Path

from offerloom.plans import users
from offerloom.plans.run import Run
from offerloom.sources.buckets import BucketSpec
from tests.messy import make_messy_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    recorded_plans,
    collect_sorted_rows,
    session_settings,
)

TABLES = make_messy_tables()
SEARCH_LOG = TABLES["interests"]


def get_search_read_stats(config):
    """Return the number of searches read and the ID watermark (exclusive lower bound) for each run."""
    report_paths = sorted(
        Path(config.work_folder).glob("reports/*/snapshot_searches.json")
    )
    return [
        (stats["n_searches"], stats["above_id"])
        for stats in map(json.loads, map(Path.read_text, report_paths))
    ]


def test_incremental_refresh_reads_only_new_searches_and_matches_full_snapshot(
    spark, on_day, messy, tmp_path
):
    for day, n_searches in enumerate([150, 400, 400, len(SEARCH_LOG)]):
        tables = {
            **TABLES,
            "interests": SEARCH_LOG[:n_searches],
            "course_orders": TABLES["course_orders"][: 60 * day],
        }
        config = on_day(day, tables, user_snapshot=f"{tmp_path}/users")
        with session_settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ), recorded_plans() as plans:
            profiles = users.user_snapshot_refresh_job(spark, config)

    assert get_search_read_stats(config) == [
        (150, None),
        (250, 149),
        (0, 399),
        (300, 399),
    ]
    (scan_plan,) = plans.matching("/interests.parquet")
    assert "GreaterThan(id,399)" in scan_plan
    assert_same_rows(profiles, run_reference_sql(messy, "user_profiles"))
    market = Run(spark, config).market
    expected = run_reference_sql(messy, "top_searches")
    assert collect_sorted_rows(
        market.top_searches, *expected.column_names
    ) == collect_sorted_rows(expected)
    assert_same_rows(
        market.search_buy_rates, run_reference_sql(messy, "search_buy_rates")
    )


def test_refresh_does_not_shuffle_bucketed_searches(
    spark, on_day, tmp_path, monkeypatch
):
    def make_config(day, search_log):
        return replace(
            on_day(
                day,
                {**TABLES, "interests": search_log},
                user_snapshot=f"{tmp_path}/users",
            ),
            user_buckets=3,
        )

    def write_spy(bucket_spec, df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(bucket_spec, df, folder)

    users.user_snapshot_job(spark, make_config(0, SEARCH_LOG[:300]))
    plans = []
    original_write = BucketSpec.write_in_place
    monkeypatch.setattr(BucketSpec, "write_in_place", write_spy)
    users.user_snapshot_refresh_job(spark, make_config(1, SEARCH_LOG))

    fragments_above_scans = [
        match[0] for plan in plans if (match := re.match("(?s).*Bucketed: true", plan))
    ]
    assert len(fragments_above_scans) == 2
    assert not any("Exchange" in fragment for fragment in fragments_above_scans)
    for name in ("leading_searches", "searched_courses"):
        assert len(list(tmp_path.glob(f"users/{name}/000002-*/*.parquet"))) == 3


def test_catalogue_change_triggers_full_refresh(spark, on_day, messy, tmp_path):
    for day, catalogue in enumerate(
        [TABLES["canonical_courses"][5:], TABLES["canonical_courses"]]
    ):
        config = on_day(
            day,
            {**TABLES, "canonical_courses": catalogue},
            user_snapshot=f"{tmp_path}/users",
        )
        profiles = users.user_snapshot_refresh_job(spark, config)
    assert get_search_read_stats(config) == [(len(SEARCH_LOG), None)] * 2
    assert_same_rows(profiles, run_reference_sql(messy, "user_profiles"))
