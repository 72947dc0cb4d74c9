"""Tests that streaming jobs keep a serving table run or Spark's state store correct after every micro-batch."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from time import monotonic, sleep

import pytest

from offerloom.config import Sources
from offerloom.plans import models
from offerloom.plans.recipes import STRATEGIES_BY_VERSION
from offerloom.plans.run import Run
from offerloom.sources.serving import ParquetServingTable, Publication
from offerloom.streaming import baseline, offer_books, wishes
from tests.messy import BOUNDARY_TIMESTAMPS, make_messy_tables
from tests.support import (
    ask,
    assert_same_rows,
    run_reference_sql,
    recorded_plans,
    collect_sorted_rows,
    stopped_at_commit,
    write_tables,
)
from tests.test_streams import FileStreamSource


def assert_earlier_rows_unchanged(run, folder, version):
    other_runs_df = run.serving.read().where(
        ~Publication(version, run.config.run_time).condition
    )
    assert_same_rows(other_runs_df, ask(folder, "FROM past_recommendations"))


def test_streamed_baseline_matches_batch_result_for_all_ingested_data(
    spark, config, messy, tmp_path
):
    stream = FileStreamSource(config, tmp_path, baseline.STREAMED_SOURCES)
    assert baseline.stream_baseline_job(spark, stream.config).isEmpty()
    for batch_index, failure_point in enumerate(
        [{"folder": "baseline", "committed": True}, {"folder": "baseline"}]
    ):
        stream.deliver_share(batch_index, shares=2)
        with stopped_at_commit(**failure_point):
            baseline.stream_baseline_job(spark, stream.config)
        snapshot_dir = write_tables(
            tmp_path / f"arrived-{batch_index}",
            {**make_messy_tables(), **stream.delivered},
        )
        served_df = baseline.stream_baseline_job(
            spark, replace(stream.config, run_time=BOUNDARY_TIMESTAMPS[batch_index])
        )
        assert_same_rows(
            served_df, run_reference_sql(snapshot_dir, "baseline_after_changes")
        )
    assert_earlier_rows_unchanged(Run(spark, config), messy, "0.0")


def test_baseline_scans_micro_batch_once(spark, config, messy):
    with recorded_plans() as plans:
        served_df = baseline.stream_baseline_job(spark, config)
    assert len(plans.matching(r"Scan ExistingRDD\[leads#")) == 1
    assert_same_rows(served_df, run_reference_sql(messy, "baseline_after_changes"))


def test_each_event_type_rewrites_only_affected_users(
    spark, config, tmp_path, monkeypatch
):
    def make_search(user, course, city="A"):
        return 100 * user + course, user, course, city, None, ""

    prices = {60: 1, 61: 2, 90: 1, 160: 1}
    tables = {
        "users": [(user, user) for user in range(6)],
        "canonical_courses": [(course, "") for course in (4, 5, 6)],
        "cities": [(0, "A", ""), (1, "B", "")],
        "campuses": [(0, "A", ""), (1, "B", "")],
        "courses": [(6, 0, 6), (9, 0, None), (16, 1, 6)],
        "offers": [
            (offer, offer // 10, Decimal(price), True, True, False)
            for offer, price in prices.items()
        ],
        "line_items": [(1, 60)],
    }
    config = replace(
        config, sources=Sources(str(write_tables(tmp_path / "tables", tables)))
    )
    stream = FileStreamSource(config, tmp_path, baseline.STREAMED_SOURCES)
    original_revise = ParquetServingTable.revise
    revised_users = []

    def revise_spy(table, run, rows, users=None):
        revised_users.append(users and [user for (user,) in collect_sorted_rows(users)])
        original_revise(table, run, rows, users)

    monkeypatch.setattr(ParquetServingTable, "revise", revise_spy)
    stream.deliver("leads", [(user, user, None) for user in (1, 2, 3)])
    price_increase = 1, 60, Decimal(3), True, True, False, BOUNDARY_TIMESTAMPS[0]
    steps = [
        (
            {
                "interests": [
                    make_search(1, 5),
                    make_search(2, 5, "B"),
                    make_search(3, 6),
                    make_search(5, 5),
                ]
            },
            None,
            [(1, 90), (3, 90)],
        ),
        (
            {"course_orders": [(1, 5, "paid", False, None)]},
            [1, 2, 5],
            [(1, 60), (2, 160), (3, 90)],
        ),
        ({"offer_changes": [price_increase]}, [1, 5], [(1, 61), (2, 160), (3, 90)]),
        (
            {"leads": [(0, 2, None)], "interests": [make_search(1, 4)]},
            [0, 1, 2],
            [(1, 90), (3, 90)],
        ),
    ]
    for events, affected_users, expected in steps:
        for name, rows in events.items():
            stream.deliver(name, rows)
        assert (
            collect_sorted_rows(
                baseline.stream_baseline_job(spark, stream.config),
                "base_user_id",
                "id_offer",
            )
            == expected
        )
        assert revised_users.pop() == affected_users


def test_wish_recommendations_match_saved_model_between_retrainings(
    spark, config, messy, tmp_path
):
    tables = make_messy_tables()
    sources = Sources(str(messy), tables={"wishes": str(tmp_path / "wishes")})
    stream = FileStreamSource(config, tmp_path, ["wishes"])
    config = replace(
        config, sources=sources, streaming=replace(stream.config.streaming, inboxes={})
    )
    run = Run(spark, config)
    publication = Publication("3.0", config.run_time)

    def process_and_verify_batch(new_wishes):
        stream.deliver("wishes", new_wishes)
        result = wishes.stream_model_refresh(spark, config)
        snapshot_dir = write_tables(
            tmp_path / f"arrived-{len(stream.delivered['wishes'])}",
            {**tables, **stream.delivered},
        )
        model = models.load_model(run, models.WISH_MODEL)
        interactions = run_reference_sql(snapshot_dir, "wish_interactions")
        assert collect_sorted_rows(model.users, "id") == sorted(
            set(collect_sorted_rows(interactions, "base_user_id"))
        )
        assert collect_sorted_rows(model.courses, "id") == sorted(
            set(collect_sorted_rows(interactions, "canonical_course_id"))
        )
        assert model.rounds == config.training.rounds
        expected = STRATEGIES_BY_VERSION["3.0"].recommend(
            Run(spark, snapshot_dir).market, model
        )
        served_df = run.serving.read()
        assert_same_rows(result.select(*expected.columns), expected)
        assert_same_rows(
            served_df.where(publication.condition), result.drop("revision")
        )
        return set(collect_sorted_rows(result))

    first_result = process_and_verify_batch(
        [wish for wish in tables["wishes"][::6] if wish[1] != 5]
    )
    second_result = process_and_verify_batch(
        [wish for wish in tables["wishes"][1::6] if wish[0] < 20]
        + [(n, 5, 1, 0) for n in range(25)]
    )
    assert {row[:6] for row in first_result} - {row[:6] for row in second_result}
    assert_earlier_rows_unchanged(run, messy, "3.0")

    run.serving.replace(run.serving.read().limit(0), ["emptied"])
    stream.deliver("wishes", [(0, 5, 1, 0)])
    next_day_config = replace(config, run_time=config.run_time + timedelta(days=1))
    assert (
        set(collect_sorted_rows(wishes.stream_model_refresh(spark, next_day_config)))
        == second_result
    )
    assert set(collect_sorted_rows(run.serving.read())) == {
        row[:-1] for row in second_result
    }


def test_initial_stream_recommendations_are_written_without_diffing(spark, config):
    with recorded_plans() as plans:
        served_df = wishes.stream_model_refresh(spark, config)
    assert set(collect_sorted_rows(served_df, "revision")) == {(1,)}
    assert not plans.matching(r"hashpartitioning\(.*id_offer.*prob")


def test_offer_books_stay_correct_across_restarts_and_resharding(
    spark, config, messy, tmp_path, monkeypatch
):
    stream = FileStreamSource(config, tmp_path, ["offers", "offer_changes"])
    stream.deliver_share(0, shares=2)
    with stopped_at_commit("offer_books", committed=True):
        offer_books.stream_offer_books(spark, stream.config)
    monkeypatch.setattr(offer_books, "OFFERS_PER_BOOK", 2)
    stream.deliver_share(1, shares=2)
    with stopped_at_commit("offer_books"):
        offer_books.stream_offer_books(spark, stream.config)
    assert_same_rows(
        offer_books.stream_offer_books(spark, stream.config),
        run_reference_sql(messy, "cheapest_after_changes"),
    )
    leaders = (
        Run(spark, config)
        .outputs("offer_books", offer_books.BOOK_TABLES)
        .read("leaders")
    )
    assert (
        leaders.select("book").distinct().count()
        > leaders.select("city", "canonical_course_id").distinct().count()
    )


@pytest.mark.parametrize(
    "job",
    [
        baseline.stream_baseline_job,
        offer_books.stream_offer_books,
        wishes.stream_model_refresh,
    ],
)
def test_empty_input_produces_empty_output(spark, empty, job):
    assert job(spark, empty).isEmpty()
