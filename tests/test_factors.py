"""Tests of the factor model against a dense reference implementation, using broadcast and shuffle strategies."""

import random
from dataclasses import replace

import numpy as np
import pytest

from offerloom.config import ModelSettings
from offerloom.factors import algebra, broadcast, metrics, scoring, training
from offerloom.factors.model import (
    MODEL_TABLES,
    CurvePoint,
    FactorModel,
    select_best_point,
)
from offerloom.operators.holdout import HoldoutSplit
from offerloom.sources.tables import TableSet
from tests import dense
from tests.support import make_df, collect_sorted_rows

SETTINGS = ModelSettings(num_factors=3, regularization=0.001, alpha=7)
SEED = 5


def make_synthetic_pairs():
    """Build pairs covering 64-bit ids, a very popular course, a very active user, and users with identical courses."""
    rng = random.Random(0)
    courses = [-4, *range(11), 2**40]
    pairs = {
        (user, course)
        for user in range(-3, 37)
        for course in [5, *rng.sample(courses, rng.randrange(5))]
    }
    return sorted(pairs | {(2**50, course) for course in courses} | {(99, 77)})


PAIRS = make_synthetic_pairs()
MATRIX = dense.DenseMatrix(PAIRS)
INITIAL_COURSE_FACTORS = algebra.init_vectors(
    np.array(MATRIX.courses), SETTINGS.num_factors, SEED
)
# Small integer factors produce many exact score ties.
GIVEN_USERS, GIVEN_COURSES = (
    np.random.default_rng(len(ids)).integers(-2, 3, (len(ids), 3)).astype(float)
    for ids in (MATRIX.users, MATRIX.courses)
)


@pytest.fixture(params=["broadcast", "shuffle"])
def strategy(request, monkeypatch):
    monkeypatch.setattr(broadcast, "MAX_PAIRS_PER_TASK", 15)
    monkeypatch.setattr(algebra, "PIECE_SIZE", 40)
    monkeypatch.setattr(algebra, "MIN_PIECE_ROWS", 2)
    if request.param == "shuffle":
        monkeypatch.setattr(broadcast, "MAX_CATALOGUE_BYTES", 0)
        monkeypatch.setattr(scoring, "TILE_ROWS", 6)


@pytest.fixture
def pairs(spark):
    return make_df(spark, "base_user_id canonical_course_id", PAIRS)


@pytest.fixture
def given(spark):
    users = make_df(spark, "id factors", zip(MATRIX.users, GIVEN_USERS.tolist()))
    return FactorModel(
        users,
        make_df(spark, "id factors", zip(MATRIX.courses, GIVEN_COURSES.tolist())),
        SETTINGS,
        0,
    )


def assert_model_factors(model, user_factors, course_factors):
    np.testing.assert_allclose(dense.vectors_of(model.users), user_factors, atol=1e-8)
    np.testing.assert_allclose(
        dense.vectors_of(model.courses), course_factors, atol=1e-8
    )


def test_fit_matches_dense_reference(pairs, strategy):
    assert_model_factors(
        training.fit(pairs, SETTINGS, 3, SEED),
        *dense.train(MATRIX.ratings, INITIAL_COURSE_FACTORS, SETTINGS, 3)
    )


def test_warm_start_reuses_known_course_factors_and_initializes_new_ones(
    pairs, given, strategy
):
    previous_model = replace(given, courses=given.courses.where("id < 5"), rounds=6)
    initial_factors = np.where(
        np.array(MATRIX.courses)[:, None] < 5, GIVEN_COURSES, INITIAL_COURSE_FACTORS
    )
    model = training.continue_training(pairs, previous_model, 1, SEED)
    assert model.rounds == 7
    assert_model_factors(
        model, *dense.train(MATRIX.ratings, initial_factors, SETTINGS, 1)
    )


def test_fit_and_save_resumes_without_repeating_rounds(spark, pairs, tmp_path):
    tables = TableSet(spark, str(tmp_path), MODEL_TABLES)
    training.fit_and_save(tables, pairs, SETTINGS, 2, SEED)
    for _ in range(2):
        model = training.fit_and_save(tables, pairs, SETTINGS, 4, seed=SEED + 1)
        assert (model.rounds, model.settings, tables.current().number) == (
            4,
            SETTINGS,
            2,
        )
        assert_model_factors(
            model, *dense.train(MATRIX.ratings, INITIAL_COURSE_FACTORS, SETTINGS, 4)
        )


def test_fold_in_ignores_unknown_courses(spark, pairs, given, strategy):
    pairs_with_unknown = pairs.union(
        make_df(spark, "base_user_id canonical_course_id", [(1, 123456), (500, 123456)])
    )
    model = training.fold_in(pairs_with_unknown, given)
    assert_model_factors(
        model,
        dense.solve_factors(MATRIX.ratings, GIVEN_COURSES, SETTINGS),
        GIVEN_COURSES,
    )


@pytest.mark.parametrize("count", [4, 30])
def test_top_courses_breaks_ties_by_id(given, strategy, count):
    dense.assert_same_recommendations(
        scoring.top_courses(given, count),
        MATRIX.lists(GIVEN_USERS @ GIVEN_COURSES.T, count),
    )


def test_top_courses_replaces_excluded_courses_with_next_best(pairs, given, strategy):
    scores = np.where(MATRIX.ratings > 0, -np.inf, GIVEN_USERS @ GIVEN_COURSES.T)
    dense.assert_same_recommendations(
        scoring.top_courses(given, barred=pairs), MATRIX.lists(scores)
    )


def test_similar_courses_ranks_by_cosine_similarity(spark, given, strategy):
    vectors = np.vstack([np.zeros(3), INITIAL_COURSE_FACTORS[1:]])
    model = replace(
        given,
        courses=make_df(spark, "id factors", zip(MATRIX.courses, vectors.tolist())),
    )
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    similarities = np.where(
        np.eye(len(unit_vectors)), -np.inf, unit_vectors @ unit_vectors.T
    )
    expected = dense.DenseMatrix([(course, course) for course in MATRIX.courses]).lists(
        similarities
    )
    dense.assert_same_recommendations(scoring.similar_courses(model), expected)


def test_metrics_weight_repeated_users_and_allow_empty_cohorts(spark, pairs, given):
    user_indexes = [0, 0, 7, 41]
    cohort = make_df(
        spark, "base_user_id", [(MATRIX.users[index],) for index in user_indexes]
    )
    cohorts = {"none": cohort.where("false"), "some": cohort}
    scores = (GIVEN_USERS @ GIVEN_COURSES.T)[user_indexes]
    ratings = MATRIX.ratings[user_indexes]
    hits = np.take_along_axis(
        ratings, np.argsort(-scores, kind="stable")[:, :4], axis=1
    ).sum()
    assert collect_sorted_rows(metrics.precision(given, pairs, cohorts)) == [
        ("none", 0, 0, None),
        ("some", 4, hits, hits / 16),
    ]
    mse = pytest.approx(((ratings - scores) ** 2).mean())
    assert collect_sorted_rows(metrics.full_matrix_mse(given, pairs, cohorts)) == [
        ("none", 0, 14, None),
        ("some", 4, 14, mse),
    ]


def expected_curve_point(settings, rounds, train, test, weights, k):
    initial_factors = algebra.init_vectors(
        np.array(MATRIX.courses), settings.num_factors, SEED
    )
    user_factors, course_factors = dense.train(train, initial_factors, settings, rounds)
    scores = user_factors @ course_factors.T
    trained_mask = np.outer(train.any(axis=1), train.any(axis=0))
    top_k = np.argsort(-scores, kind="stable")[:, :k]
    user_metrics = [
        *(
            np.take_along_axis(ratings * trained_mask, top_k, axis=1).mean(axis=1)
            for ratings in (train, test)
        ),
        *(((ratings - scores) ** 2).mean(axis=1) for ratings in (train, test)),
    ]
    return CurvePoint(
        settings,
        rounds,
        *(pytest.approx(np.average(metric, weights=weights)) for metric in user_metrics)
    )


@pytest.mark.parametrize(
    ("grid", "k"),
    [
        ([SETTINGS], 4),
        ([SETTINGS], 2),
        ([SETTINGS, ModelSettings(num_factors=2, alpha=40)], 4),
    ],
)
def test_tune_evaluates_each_checkpoint_and_refits_on_all_pairs(
    spark, strategy, grid, k
):
    held_out = {*random.Random(1).sample(PAIRS, 50), (99, 77)}
    weights = {user: 1 if user == 99 else user % 3 for user in MATRIX.users}
    rows = [(*pair, pair in held_out, weights[pair[0]]) for pair in PAIRS]
    split = HoldoutSplit(
        make_df(spark, "base_user_id canonical_course_id held_out weight", rows)
    )
    checkpoints = [1, 2]

    result = training.tune(split, grid, checkpoints, SEED, k)

    eval_inputs = (
        MATRIX.cells(set(PAIRS) - held_out),
        MATRIX.cells(held_out),
        list(weights.values()),
    )
    expected = {
        (params, rounds): expected_curve_point(params, rounds, *eval_inputs, k)
        for params in grid
        for rounds in checkpoints
    }
    assert {point[:2]: point for point in result.points} == expected
    settings, rounds = result.chosen[:2]
    initial_factors = algebra.init_vectors(
        np.array(MATRIX.courses), settings.num_factors, SEED
    )
    assert_model_factors(
        result.model, *dense.train(MATRIX.ratings, initial_factors, settings, rounds)
    )


def test_precision_ties_prefer_smaller_model_and_earlier_round():
    def make_point(precision, num_factors, alpha, rounds):
        return CurvePoint(
            ModelSettings(num_factors=num_factors, alpha=alpha),
            rounds,
            0,
            precision,
            0,
            0,
        )

    best = make_point(0.3, 5, 10, 6)
    other_points = [
        make_point(0.2, 1, 1, 1),
        make_point(0.3, 10, 1, 2),
        make_point(0.3, 5, 40, 2),
        make_point(0.3, 5, 10, 8),
    ]
    assert select_best_point([*other_points, best]) is best


def test_fit_handles_fewer_users_and_courses_than_factors(spark):
    rows = [(1, 5), (1, 6), (2, 6)]
    model = training.fit(
        make_df(spark, "base_user_id canonical_course_id", rows),
        ModelSettings(),
        4,
        SEED,
    )
    scores = dense.vectors_of(model.users) @ dense.vectors_of(model.courses).T
    np.testing.assert_allclose(scores, [[1, 1], [0, 1]], atol=0.001)
