"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import random
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerloom.config import ConfigError, Sources, Streaming
from offerloom.factors import algebra
from offerloom.factors.model import FactorModel
from offerloom.operators.monitoring import filter_latest_runs
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans import models, recipes
from offerloom.plans.recipes import STRATEGIES_BY_VERSION
from offerloom.plans.run import Run
from offerloom.sources import tables as table_sets
from offerloom.sources.schemas import READABLE_SCHEMAS
from offerloom.streaming import contacts, orders, searches, wishes
from offerloom.streaming.runner import read_source_stream, run_stateful_stream
from tests import dense
from tests.messy import make_messy_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    stopped_at_commit,
    write_tables,
)

STREAMED_TABLES = ["interests", "course_orders"]


class FileStreamSource:
    """Input directories for streamed tables. Each delivery writes one file, which is read as one micro-batch."""

    def __init__(self, config, folder, tables):
        self.delivered = {name: [] for name in tables}
        self._folders = {name: folder / name for name in tables}
        for path in self._folders.values():
            path.mkdir()
        input_dirs = {name: str(path) for name, path in self._folders.items()}
        self.config = replace(
            config, streaming=Streaming(files_per_batch=1, inboxes=input_dirs)
        )

    def deliver(self, table_name, rows):
        folder = self._folders[table_name]
        self.delivered[table_name] += rows
        pq.write_table(
            make_arrow_table(READABLE_SCHEMAS[table_name], rows), folder / ".incoming"
        )
        (folder / ".incoming").rename(
            folder / f"{len(list(folder.glob('*.parquet')))}.parquet"
        )

    def deliver_share(self, split_index, shares=3):
        """Write one split of the messy rows, shuffled so that arrival order is independent of IDs and timestamps."""
        for table_name in self._folders:
            rows = make_messy_tables()[table_name]
            random.Random(0).shuffle(rows)
            self.deliver(table_name, rows[split_index::shares])


def delete_last_checkpoint_commit(config):
    """Simulate a crash between the sink commit and Spark's checkpoint commit."""
    for commits_dir in Path(config.work_folder).glob("*/_progress/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        last_commit.unlink()


def test_previous_owner_uses_fallback_when_contact_is_reassigned(
    spark, config, tmp_path
):
    folder = write_tables(tmp_path / "tables", {"users": [(10, 1), (20, 2)]})
    source = FileStreamSource(
        replace(config, sources=Sources(str(folder))), tmp_path, ["leads"]
    )
    steps = [
        ((20, 7, 8), [(2, 7, "whatsapp")]),
        ((10, 7, None), [(1, 7, "whatsapp"), (2, 8, "email")]),
        ((10, None, 8), [(1, 7, "whatsapp")]),
    ]
    for lead, expected in steps:
        source.deliver("leads", [lead])
        assert (
            collect_sorted_rows(contacts.stream_user_contacts(spark, source.config))
            == expected
        )


def test_wish_model_warm_starts_and_republishes_only_changed_rows(
    spark, config, messy, tmp_path
):
    no_wishes_dir = write_tables(
        tmp_path / "tables", {**make_messy_tables(), "wishes": []}
    )
    config = replace(
        config,
        sources=Sources(str(no_wishes_dir)),
        training=replace(config.training, retrain_every=1),
    )
    source = FileStreamSource(config, tmp_path, ["wishes"])
    model_tables = models.get_model_tables(Run(spark, config), models.WISH_MODEL)
    all_wishes = make_messy_tables()["wishes"]
    source.deliver(
        "wishes", [wish for wish in all_wishes if wish[0] < 30 and wish[1] != 5]
    )
    initial_rows = set(
        collect_sorted_rows(
            wishes.stream_model_refresh(spark, source.config).drop("revision")
        )
    )
    saved_vectors = dict(
        collect_sorted_rows(FactorModel.read(model_tables.current()).courses)
    )
    source.deliver("wishes", all_wishes)
    source.deliver("wishes", all_wishes)

    published_df = wishes.stream_model_refresh(spark, source.config)

    model = FactorModel.read(model_tables.current())
    training = config.training
    assert model.rounds == training.rounds + training.refresh_rounds
    matrix = dense.DenseMatrix(
        collect_sorted_rows(
            run_reference_sql(messy, "wish_interactions"), *USER_COURSE_KEYS
        )
    )
    random_vectors = algebra.init_vectors(
        np.array(matrix.courses), training.model.num_factors, config.seed
    )
    warm_start = np.array(
        [
            saved_vectors.get(course, vector)
            for course, vector in zip(matrix.courses, random_vectors)
        ]
    )
    _, expected_vectors = dense.train(
        matrix.ratings, warm_start, training.model, training.refresh_rounds
    )
    np.testing.assert_allclose(
        dense.vectors_of(model.courses), expected_vectors, atol=1e-6
    )

    expected_df = STRATEGIES_BY_VERSION["3.0"].recommend(
        Run(spark, messy).market, model
    )
    assert_same_rows(published_df.select(*expected_df.columns), expected_df)
    assert {
        (row[:-1] in initial_rows, row[-1]) for row in collect_sorted_rows(published_df)
    } == {(True, 1), (False, 2)}


def test_new_wishes_update_saved_model_and_publish_exactly_once(
    spark, config, tmp_path, monkeypatch
):
    tables = make_messy_tables()
    tables["users"] += [(500, 500), (501, 501)]
    tables["leads"] += [(500, 500, None), (501, 501, None)]
    source = FileStreamSource(
        replace(
            config, sources=Sources(str(write_tables(tmp_path / "tables", tables)))
        ),
        tmp_path,
        ["wishes"],
    )
    run = Run(spark, source.config)
    initial_count = run.serving.read().count()
    models.als_factors(spark, source.config)
    base_model = models.load_model(run, models.WISH_MODEL)

    def refresh_with_restarts():
        for folder, committed in (
            ("wish_model", True),
            ("serving", True),
            ("model_refresh", False),
        ):
            with stopped_at_commit(folder, committed=committed):
                wishes.stream_model_refresh(spark, source.config)
        current_df = wishes.stream_model_refresh(spark, source.config).drop("revision")
        latest_run_df = filter_latest_runs(run.serving.read()).where(
            "model_version = '3.0'"
        )
        assert_same_rows(latest_run_df.select(*current_df.columns), current_df)
        assert run.serving.read().count() == initial_count + current_df.count()
        return current_df, models.load_model(run, models.WISH_MODEL)

    source.deliver("wishes", [(500, 1, 1, 0), (500, 888, 1, 0)])
    first_df, retrained_model = refresh_with_restarts()
    assert retrained_model.rounds == base_model.rounds + config.training.refresh_rounds
    assert set(collect_sorted_rows(retrained_model.users, "id")) == {
        *collect_sorted_rows(base_model.users, "id"),
        (500,),
    }
    assert set(collect_sorted_rows(retrained_model.courses, "id")) == {
        *collect_sorted_rows(base_model.courses, "id"),
        (888,),
    }

    scored_users = set()
    original_top_courses = recipes.top_courses
    monkeypatch.setattr(
        recipes,
        "top_courses",
        lambda model, n: scored_users.update(collect_sorted_rows(model.users, "id"))
        or original_top_courses(model, n),
    )
    source.deliver("wishes", [(501, 2, 1, 6)])
    second_df, fold_in_model = refresh_with_restarts()
    assert (
        scored_users
        == set(collect_sorted_rows(second_df.exceptAll(first_df), "base_user_id"))
        == {(501,)}
    )
    assert collect_sorted_rows(fold_in_model.courses) == collect_sorted_rows(
        retrained_model.courses
    )
    assert [
        row for row in collect_sorted_rows(fold_in_model.users) if row[0] != 501
    ] == collect_sorted_rows(retrained_model.users)


def test_late_search_reprocesses_only_affected_user_attribution_window(
    spark, config, tmp_path, monkeypatch
):
    def day_to_ts(day):
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day)

    source = FileStreamSource(config, tmp_path, STREAMED_TABLES)
    source.deliver(
        "interests",
        [
            (1000 * user + day, user, 1, "", day_to_ts(day), "")
            for user in (1, 2)
            for day in range(365)
        ],
    )
    source.deliver(
        "course_orders",
        [
            (1000 * user + day, user, "paid", False, day_to_ts(day + 0.5))
            for user in (1, 2)
            for day in (10, 180, 364)
        ],
    )
    expected = {
        order: search
        for order, _, search, _ in collect_sorted_rows(
            orders.stream_search_to_order(spark, source.config)
        )
    }
    input_counts = []
    original_attribute_orders = orders.attribution.attribute_orders

    def spy_attribute_orders(*input_dfs):
        input_counts.append([df.count() for df in input_dfs])
        return original_attribute_orders(*input_dfs)

    monkeypatch.setattr(orders.attribution, "attribute_orders", spy_attribute_orders)
    source.deliver(
        "interests",
        [
            (5000, 1, 2, "", day_to_ts(10.25), ""),
            (5001, 2, 2, "", day_to_ts(364.25), ""),
        ],
    )
    attributed = collect_sorted_rows(
        orders.stream_search_to_order(spark, source.config), "order_id", "search_id"
    )
    assert dict(attributed) == {**expected, 1010: 5000, 2364: 5001}
    assert input_counts == [[2, 2 * (8 + 1)]]


def test_rates_stream_applies_identity_changes_on_restart(spark, config, tmp_path):
    tables = make_messy_tables()
    folder = write_tables(
        tmp_path / "tables", {**tables, "users": tables["users"][10:]}
    )
    source = FileStreamSource(
        replace(config, sources=Sources(str(folder))), tmp_path, STREAMED_TABLES
    )
    source.deliver_share(0, shares=1)
    orders.stream_search_buy_rates(spark, source.config)
    write_tables(folder, {**tables, "users": tables["users"][:40]})
    assert_same_rows(
        orders.stream_search_buy_rates(spark, source.config),
        run_reference_sql(folder, "search_buy_rates"),
    )


def test_cleanup_bounds_folder_count_across_many_batches(
    spark, config, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_sets, "MAX_FOLDERS", 4)
    source = FileStreamSource(config, tmp_path, ["line_items"])
    run = Run(
        spark,
        replace(config, streaming=replace(source.config.streaming, clean_up=True)),
    )
    other_run_dir = Path(run.folder, "newest", "lines", "000000-from-another-run")
    other_run_dir.mkdir(parents=True)
    for i in range(40):
        source.deliver("line_items", [(i, i)])
    table_specs = {
        "lines": table_sets.TableSpec(READABLE_SCHEMAS["line_items"], key=["order_id"])
    }

    state = run_stateful_stream(
        run,
        "newest",
        table_specs,
        read_source_stream(run, "line_items"),
        lambda batch, txn: txn.upsert("lines", batch),
    )

    assert collect_sorted_rows(state.read("lines")) == [(i, i) for i in range(40)]
    assert len(list(other_run_dir.parent.iterdir())) <= 2 * 4
    assert len(list(Path(run.folder).glob("newest/_commits/*.json"))) == 2
    assert other_run_dir.exists()


def test_streaming_requires_file_sources(spark, config):
    with pytest.raises(ConfigError, match="streaming.inboxes"):
        searches.stream_search_ingest(
            spark, replace(config, sources=Sources(namespace="shop"))
        )
