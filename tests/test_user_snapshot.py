"""Tests that jobs return the same rows from the bucketed snapshot as from the sources, without shuffling by user."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from offerloom.config import ConfigError, Sources, Training
from offerloom.plans import models, rates, users, versions
from offerloom.plans.recipes import STRATEGIES_BY_VERSION
from offerloom.plans.run import Run, build_dry_run_config
from offerloom.plans.snapshot import SNAPSHOTTED_SOURCES
from tests.support import (
    assert_same_rows,
    recorded_plans,
    session_settings,
    stopped_at_commit,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
USER_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(base_user_id"


@pytest.fixture(scope="module")
def taken(spark, messy, tmp_path_factory):
    """Build a five-bucket snapshot and return a config that points the snapshotted sources at a nonexistent path."""
    sources = Sources(str(messy), user_snapshot=str(tmp_path_factory.mktemp("users")))
    config = replace(
        build_dry_run_config(messy),
        sources=sources,
        user_buckets=5,
        training=Training(checkpoints=[1]),
    )
    users.user_snapshot_job(spark, config)
    return replace(
        config,
        sources=replace(
            sources, tables=dict.fromkeys(SNAPSHOTTED_SOURCES, f"{messy}/nowhere")
        ),
    )


def test_rates_shuffle_by_user_without_snapshot(spark, messy):
    with session_settings(spark, NO_BROADCAST_CONF), recorded_plans() as plans:
        rates.search_buy_rates(spark, messy).toArrow()
    assert len(re.findall(USER_SHUFFLE_PATTERN, plans[-1])) >= 4


def test_profiles_join_five_bucketed_tables_without_exchange(spark, taken):
    with session_settings(spark, NO_BROADCAST_CONF), recorded_plans() as plans:
        users.user_snapshot_job(spark, taken).toArrow()
    assert plans[-1].count("Bucketed: true") == 5
    assert not plans.matching("Exchange")


def test_model_job_runs_from_snapshot(spark, messy, taken, tmp_path):
    config = replace(taken, work_folder=str(tmp_path))
    published_df = versions.search_model_plus_own_job(spark, config).drop(
        "model_version", "last_update_recommendation"
    )
    model = models.load_model(Run(spark, config), models.SEARCH_MODEL)
    assert_same_rows(
        published_df,
        STRATEGIES_BY_VERSION["2.0"].recommend(Run(spark, messy).market, model),
    )


def test_snapshot_writes_one_file_per_bucket_and_leaves_no_catalog_tables(spark, taken):
    assert (
        len(
            list(Path(taken.sources.user_snapshot).glob("searched_courses/*/*.parquet"))
        )
        == 5
    )
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_snapshot_is_atomic_and_replaced_only_for_new_run_time(
    spark, config, empty, tmp_path
):
    config = replace(
        config, sources=replace(config.sources, user_snapshot=f"{tmp_path}/users")
    )
    with stopped_at_commit("users"):
        users.user_snapshot_job(spark, config)
    with pytest.raises(ConfigError, match="user_snapshot_job"):
        versions.baseline_job(spark, config)
    n_users = users.user_snapshot_job(spark, config).count()
    empty_source_config = replace(
        config, sources=replace(config.sources, folder=str(empty))
    )
    assert users.user_snapshot_job(spark, empty_source_config).count() == n_users > 0
    assert users.user_snapshot_job(
        spark,
        replace(empty_source_config, run_time=config.run_time + timedelta(days=1)),
    ).isEmpty()
