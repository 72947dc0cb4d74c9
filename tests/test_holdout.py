from collections import Counter

import pytest

from offerloom.operators import holdout, interactions
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans import training_data
from offerloom.plans.run import Run
from tests.support import (
    run_reference_sql,
    make_df,
    recorded_plans,
    collect_sorted_rows,
)


def make_user_course_grid(spark, n_users, n_courses):
    return spark.range(n_users * n_courses).selectExpr(
        f"id DIV {n_courses} AS base_user_id",
        f"id % {n_courses} AS canonical_course_id",
    )


def test_holdout_size_is_consistent_with_four_draws_per_user(spark, sample):
    rows = collect_sorted_rows(training_data.holdout_split(spark, sample))
    assert [row[:2] for row in rows] == collect_sorted_rows(
        run_reference_sql(sample, "wish_interactions"), *USER_COURSE_KEYS
    )
    pair_counts = Counter(user for user, _, _ in rows)
    holdout_counts = Counter(user for user, _, split in rows if split == "test")
    assert all(
        1 <= holdout_counts[user] <= min(n_pairs, 4)
        for user, n_pairs in pair_counts.items()
    )
    expected = sum(
        n_pairs * (1 - (1 - 1 / n_pairs) ** 4) for n_pairs in pair_counts.values()
    )
    assert abs(holdout_counts.total() - expected) <= 3 * len(pair_counts) ** 0.5


def test_holdout_is_uniform_over_courses_and_independent_of_row_order(spark):
    pairs = make_user_course_grid(spark, 2000, 8)
    test_rows = collect_sorted_rows(holdout.split_all_users(pairs, 4, seed=1).test)
    assert test_rows == collect_sorted_rows(
        holdout.split_all_users(pairs.repartition(5), 4, seed=1).test
    )
    assert test_rows != collect_sorted_rows(
        holdout.split_all_users(pairs, 4, seed=2).test
    )
    course_counts = Counter(course for _, course in test_rows)
    assert list(course_counts.values()) == pytest.approx(
        [2000 * (1 - (7 / 8) ** 4)] * 8, abs=90
    )


def test_eligible_users_are_sampled_with_replacement(spark, sample):
    pairs = set(
        collect_sorted_rows(
            run_reference_sql(sample, "wish_interactions"), *USER_COURSE_KEYS
        )
    )
    pair_counts = Counter(user for user, _ in pairs)
    rows = collect_sorted_rows(training_data.eligible_user_holdout(spark, sample))
    assert [row[:2] for row in rows] == sorted(
        item for item in pair_counts.items() if item[1] >= 8
    )
    for user, _, times_drawn, courses in rows:
        assert courses == sorted(set(courses))
        assert min(times_drawn, 1) <= len(courses) <= 4 * times_drawn
        assert all((user, course) in pairs for course in courses)
    draw_counts = [row[2] for row in rows]
    n_draws = len(pair_counts) // 5
    assert sum(draw_counts) == n_draws
    expected_users = len(rows) * (1 - (1 - 1 / len(rows)) ** n_draws)
    assert abs(sum(map(bool, draw_counts)) - expected_users) <= 2 * len(rows) ** 0.5


def test_sampled_split_is_saved(spark, config, messy):
    user_holdouts = collect_sorted_rows(
        training_data.eligible_user_holdout(spark, config), "base_user_id", "held_out"
    )
    held_out = [(user, course) for user, courses in user_holdouts for course in courses]
    split_tables = Run(spark, config).outputs("holdout", training_data.SPLIT_TABLES)
    assert collect_sorted_rows(split_tables.read("test")) == held_out != []
    assert sorted(
        collect_sorted_rows(split_tables.read("train")) + held_out
    ) == collect_sorted_rows(
        run_reference_sql(messy, "wish_interactions"), *USER_COURSE_KEYS
    )


def test_sampling_without_eligible_users_fails_only_for_nonzero_sample_size(spark):
    assert holdout.sample_eligible_users(
        make_user_course_grid(spark, 4, 7), 0.2, 4, seed=0
    ).isEmpty()
    with pytest.raises(holdout.HoldoutError, match="nobody has the 8 courses"):
        holdout.sample_eligible_users(
            make_user_course_grid(spark, 5, 7), 0.2, 4, seed=0
        )


@pytest.mark.parametrize(
    ("train", "test"), [([1, 2], [2, 3]), ([1], [2]), ([1, 2], [3, 4])]
)
def test_validate_split_rejects_overlapping_missing_or_unexpected_pairs(
    spark, train, test
):
    dfs = [
        make_df(spark, " ".join(USER_COURSE_KEYS), [(1, course) for course in courses])
        for courses in ([1, 2, 3], train, test)
    ]
    with pytest.raises(holdout.HoldoutError, match="1 pairs"):
        holdout.validate_split(*dfs)


def test_index_maps_round_trip_64_bit_ids(spark):
    rows = [(-1, 2**40), (2**62, 3), (2**62, 2**40)]
    pairs = make_df(spark, " ".join(USER_COURSE_KEYS), rows)
    maps = interactions.index_maps(pairs)
    indexed_df = maps.to_indexes(pairs).select("user_idx", "course_idx")
    assert collect_sorted_rows(indexed_df) == [(0, 0), (1, 0), (1, 1)]
    assert collect_sorted_rows(maps.to_ids(indexed_df), *USER_COURSE_KEYS) == rows


def test_sampling_avoids_single_task_sort_for_skewed_user(spark):
    pairs = make_user_course_grid(spark, 1, 30_000).union(
        make_user_course_grid(spark, 200, 1).where("base_user_id > 0")
    )
    with recorded_plans() as plans:
        ((user, n_courses, times_drawn, held_out),) = collect_sorted_rows(
            holdout.sample_eligible_users(pairs, 1, 4, seed=0)
        )
    assert (user, n_courses, times_drawn) == (0, 30_000, 200)
    assert len(held_out) > 760
    assert min(Counter(course // 7500 for course in held_out).values()) > 150
    assert plans.matching(r"Window .*\[base_user_id#\d+L, _range#")
    assert not plans.matching(r"Window .*\[base_user_id#\d+L\], \[canonical_course_id")
