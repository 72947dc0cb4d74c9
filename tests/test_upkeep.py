"""Tests for table maintenance jobs: persisted output, crash recovery and idempotent reruns."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from offerloom.config import Sources
from offerloom.functions.lineage import scratch_space, get_shared_folder
from offerloom.plans import rates
from offerloom.sources.schemas import SOURCE_SCHEMAS
from tests.messy import HOT_USER_ID, BOUNDARY_TIMESTAMPS, make_messy_tables
from tests.support import (
    ask,
    assert_same_rows,
    run_reference_sql,
    stopped_at_commit,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "folder", "name"),
    [
        (rates.incremental_rates_job, "incremental_rates", "merged_rates"),
    ],
)
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, config, messy, job, folder, name
):
    with stopped_at_commit(folder, number=2):
        job(spark, config)
    with stopped_at_commit(folder, committed=True):
        job(spark, config)
    assert_same_rows(job(spark, config), run_reference_sql(messy, name))


def test_merge_is_idempotent_across_runs(spark, config, messy):
    rates.incremental_rates_job(spark, config)
    rerun_df = rates.incremental_rates_job(
        spark, replace(config, run_time=config.run_time + timedelta(days=1))
    )
    assert rerun_df.where("qtd != qtd_before").isEmpty()
    assert_same_rows(
        rerun_df.drop("qtd_before"), run_reference_sql(messy, "search_buy_rates")
    )


def test_default_merge_handles_run_gaps_late_data_and_identity_changes(
    spark, config, tmp_path
):
    tables = make_messy_tables()
    folder = tmp_path / "tables"
    config = replace(config, sources=Sources(str(folder)), merge_since=None)

    def filter_activity(has_arrived):
        return {
            name: [row for row in tables[name] if has_arrived(row)]
            for name in ("interests", "course_orders")
        }

    overrides_per_run = [
        filter_activity(
            lambda row: row[0] % 2 and row[4] and row[4] < BOUNDARY_TIMESTAMPS[1]
        ),
        filter_activity(lambda row: row[0] % 2),
        {"users": tables["users"][20:]},
        {"users": [*tables["users"], (900, HOT_USER_ID)]},
        {"users": [(900, 5)]},
    ]
    for run_index, overrides in enumerate(overrides_per_run):
        write_tables(folder, {**tables, **overrides})
        merged_df = rates.incremental_rates_job(
            spark,
            replace(
                config, run_time=BOUNDARY_TIMESTAMPS[1] + timedelta(days=97 * run_index)
            ),
        )
        assert_same_rows(
            merged_df.drop("qtd_before"), run_reference_sql(folder, "search_buy_rates")
        )


def test_scratch_space_cleans_up_all_dry_run_output(spark, messy):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(shared_dir.iterdir())
    with scratch_space(spark):
        assert rates.incremental_rates_job(spark, messy).count() > 0
    assert set(shared_dir.iterdir()) <= paths_before


def compute_expected_profile(folder):
    return sorted(
        (name, column, len(values), values.count(None), len(set(values) - {None}))
        for name in SOURCE_SCHEMAS
        for column, values in pq.read_table(folder / f"{name}.parquet")
        .to_pydict()
        .items()
    )
