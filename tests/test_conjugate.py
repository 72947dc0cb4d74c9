"""Test conjugate gradient training against the exact dense solver."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from offerloom.config import ModelSettings, Sources, Training
from offerloom.factors import (
    algebra,
    broadcast,
    conjugate,
    metrics,
    tasks,
    training,
    wide,
)
from offerloom.operators.holdout import HoldoutSplit
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans import models
from offerloom.plans.run import Run
from tests import dense
from tests.support import run_reference_sql, make_df, collect_sorted_rows
from tests.test_factors import (
    MATRIX,
    PAIRS,
    SEED,
    SETTINGS,
    INITIAL_COURSE_FACTORS,
    expected_curve_point,
)

# Conjugate gradient solves each system exactly when the number of steps equals the number of factors.
CONVERGING_SETTINGS = replace(SETTINGS, gradient_steps=SETTINGS.num_factors)


def compute_regularized_loss(ratings, user_factors, course_factors, settings):
    l2_penalty = settings.regularization * (
        np.square(user_factors).sum() + np.square(course_factors).sum()
    )
    return dense.loss(ratings, user_factors, course_factors, settings) + l2_penalty


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(broadcast, "MAX_PAIRS_PER_TASK", 50)
    monkeypatch.setattr(conjugate, "PIECE_SIZE", 20)
    monkeypatch.setattr(wide, "MAX_PARTNERS", 9)
    monkeypatch.setattr(wide, "STRIPE_PARTNERS", 7)


@pytest.mark.parametrize("catalogue_bytes", [1 << 20, 0])
def test_converges_to_exact_solution_with_broadcast_or_joins(
    spark, monkeypatch, small_pieces, catalogue_bytes
):
    monkeypatch.setattr(broadcast, "MAX_CATALOGUE_BYTES", catalogue_bytes)
    pairs_df = make_df(spark, "base_user_id canonical_course_id", PAIRS)
    model = training.fit(pairs_df, CONVERGING_SETTINGS, 2, SEED)
    user_factors, course_factors = dense.train(
        MATRIX.ratings, INITIAL_COURSE_FACTORS, SETTINGS, 2
    )
    np.testing.assert_allclose(dense.vectors_of(model.users), user_factors, atol=1e-5)
    np.testing.assert_allclose(
        dense.vectors_of(model.courses), course_factors, atol=1e-4
    )
    assert metrics.training_loss(model, pairs_df) == pytest.approx(
        compute_regularized_loss(MATRIX.ratings, user_factors, course_factors, SETTINGS)
    )


def test_grid_search_supports_mixed_solvers(spark, small_pieces):
    held_out = set(PAIRS[::3])
    rows = [(*pair, pair in held_out, 1) for pair in PAIRS]
    split = HoldoutSplit(
        make_df(spark, "base_user_id canonical_course_id held_out weight", rows)
    )
    dense_split = (
        MATRIX.cells(set(PAIRS) - held_out),
        MATRIX.cells(held_out),
        [1] * len(MATRIX.users),
    )
    curve_points = training.learning_curves(
        split, [CONVERGING_SETTINGS, SETTINGS], [2], SEED
    )
    assert curve_points == [
        expected_curve_point(settings, 2, *dense_split, 4)
        for settings in (CONVERGING_SETTINGS, SETTINGS)
    ]


def test_memory_scales_linearly_with_num_factors():
    def measure_peak_memory(num_factors):
        rng = np.random.default_rng(0)
        settings = ModelSettings(num_factors, gradient_steps=3)
        course_factors = rng.normal(size=(5000, num_factors))
        interactions = (np.arange(6000) // 3, rng.integers(0, 5000, 6000))
        tracemalloc.start()
        tasks.make_user_solver(course_factors, settings)(interactions, 2000)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(200) < 4 * measure_peak_memory(50)
    exact_limit, cg_limit = (
        broadcast.max_broadcast_courses([ModelSettings(100, gradient_steps=steps)])
        for steps in (0, 3)
    )
    assert cg_limit > 25 * exact_limit


def test_100_factor_model_is_within_one_percent_of_exact_loss(spark, config, sample):
    config = replace(config, sources=Sources(str(sample)), training=Training(rounds=6))
    recommendations = collect_sorted_rows(
        models.als_wide_unseen_courses(spark, config), *USER_COURSE_KEYS
    )

    model = models.load_model(Run(spark, config), models.WIDE_MODEL)
    pairs = run_reference_sql(sample, "wish_interactions")
    matrix = dense.DenseMatrix(collect_sorted_rows(pairs, *USER_COURSE_KEYS))
    settings = config.training.wide_model
    initial_factors = algebra.init_vectors(np.array(matrix.courses), 100, config.seed)
    exact_loss = dense.loss(
        matrix.ratings,
        *dense.train(matrix.ratings, initial_factors, settings, 6),
        settings
    )
    assert model.settings == settings
    assert (
        dense.loss(
            matrix.ratings,
            *map(dense.vectors_of, (model.users, model.courses)),
            settings
        )
        < 1.01 * exact_loss
    )
    assert len(
        set(recommendations) - set(collect_sorted_rows(pairs, *USER_COURSE_KEYS))
    ) == 4 * len(matrix.users)


def test_solver_comparison_reports_loss_relative_to_exact_solver(
    spark, config, messy, empty
):
    matrix = dense.DenseMatrix(
        collect_sorted_rows(
            run_reference_sql(messy, "wish_interactions"), *USER_COURSE_KEYS
        )
    )
    settings = ModelSettings()
    initial_factors = algebra.init_vectors(
        np.array(matrix.courses), settings.num_factors, config.seed
    )
    exact_loss = compute_regularized_loss(
        matrix.ratings,
        *dense.train(matrix.ratings, initial_factors, settings, config.training.rounds),
        settings
    )
    steps, sizes, losses, ratios = zip(
        *collect_sorted_rows(models.als_solver_comparison(spark, config))
    )
    assert (steps, sizes) == ((0, 1, 3), (520, 160, 160))
    assert losses[0] == pytest.approx(exact_loss)
    assert ratios == pytest.approx(np.array(losses) / losses[0])
    assert ratios[2] < 1.01
    assert set(
        collect_sorted_rows(
            models.als_solver_comparison(spark, empty), "loss", "loss_ratio"
        )
    ) == {(0, None)}
