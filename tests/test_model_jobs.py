"""Tests for the wish model jobs: model quality, saved models and reports."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from offerloom.config import ConfigError, ModelSettings
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans import evaluation, models
from offerloom.plans.run import Run
from tests import dense
from tests.support import run_reference_sql, make_df, collect_sorted_rows


def build_wish_matrix(folder):
    return dense.DenseMatrix(
        collect_sorted_rows(
            run_reference_sql(folder, "wish_interactions"), *USER_COURSE_KEYS
        )
    )


def load_saved_vectors(spark, config):
    model = models.load_model(Run(spark, config), models.WISH_MODEL)
    return dense.vectors_of(model.users), dense.vectors_of(model.courses)


def test_als_converges_in_ten_iterations_and_beats_popularity_baseline(spark, sample):
    matrix = build_wish_matrix(sample)
    settings = ModelSettings()
    factors_df = models.als_factors(spark, sample)
    ratings = matrix.ratings
    users, courses = (
        dense.vectors_of(factors_df.where(f"side = '{side}'"))
        for side in ("user", "course")
    )
    loss = dense.loss(ratings, users, courses, settings)
    assert (
        dense.loss(ratings, *dense.train(ratings, courses, settings, 1), settings)
        > 0.98 * loss
    )
    wish_counts = ratings.sum(axis=0)
    n_users = len(ratings)
    assert (
        loss
        < (
            11 * wish_counts * (n_users - wish_counts) / (n_users + 10 * wish_counts)
        ).sum()
    )
    hits = np.take_along_axis(
        ratings, np.argsort(-users @ courses.T)[:, :4], axis=1
    ).sum()
    assert hits > np.sort(wish_counts)[-4:].sum()


def test_als_loss_matches_mllib(spark, sample):
    matrix = build_wish_matrix(sample)
    settings = ModelSettings()
    factors_df = models.als_factors(spark, sample)
    ratings_df = make_df(
        spark,
        "user item rating",
        [(*cell, 1.0) for cell in np.argwhere(matrix.ratings).tolist()],
    )
    mllib = ALS(
        rank=10,
        maxIter=10,
        regParam=settings.regularization,
        alpha=10,
        implicitPrefs=True,
        seed=0,
    ).fit(ratings_df)
    mllib_factors = (
        dense.vectors_of(df.toDF("id", "factors"))
        for df in (mllib.userFactors, mllib.itemFactors)
    )
    actual_factors = (
        dense.vectors_of(factors_df.where(f"side = '{side}'"))
        for side in ("user", "course")
    )
    losses = [
        dense.loss(matrix.ratings, *factors, settings)
        for factors in (actual_factors, mllib_factors)
    ]
    assert losses[0] == pytest.approx(losses[1], rel=0.01)


def test_similar_courses_have_above_average_user_overlap(spark, sample):
    matrix = build_wish_matrix(sample)
    unit_vectors = matrix.ratings / np.linalg.norm(matrix.ratings, axis=0)
    similarity = unit_vectors.T @ unit_vectors
    neighbours = collect_sorted_rows(
        models.als_similar_courses(spark, sample),
        "canonical_course_id",
        "similar_course_id",
    )
    assert len(set(neighbours)) == 4 * len(matrix.courses)
    course_idx, neighbour_idx = np.searchsorted(matrix.courses, neighbours).T
    assert (course_idx != neighbour_idx).all()
    assert (
        similarity[course_idx, neighbour_idx].mean()
        > 5 * similarity[~np.eye(len(similarity), dtype=bool)].mean()
    )


@pytest.mark.parametrize(
    ("job", "pairs", "one_user_in"),
    [
        (models.als_learning_curve, "wish_interactions", 1),
        (models.sampled_learning_curve, "wish_interactions", 5),
        (models.search_learning_curve, "search_interactions", 1),
    ],
)
def test_holdout_precision_beats_random_baseline(
    spark, sample, job, pairs, one_user_in
):
    ratings = dense.DenseMatrix(
        collect_sorted_rows(run_reference_sql(sample, pairs), *USER_COURSE_KEYS)
    ).ratings
    curve = np.array(collect_sorted_rows(job(spark, sample)))
    assert curve[:, 0].tolist() == list(range(2, 40, 2))
    assert np.isfinite(curve).all()
    hits = curve[:, 1:3] * 4 * (len(ratings) // one_user_in)
    np.testing.assert_allclose(hits, hits.round(), atol=1e-6)
    assert (curve[:, 1:3].max(axis=0) > 5 * ratings.mean()).all()


@pytest.mark.parametrize(
    ("job", "unseen"),
    [(models.als_top_courses, False), (models.als_unseen_courses, True)],
)
def test_recommendations_match_top_scores_from_saved_vectors(
    spark, config, messy, job, unseen
):
    matrix = build_wish_matrix(messy)
    recommendations = job(spark, config)
    users, courses = load_saved_vectors(spark, config)
    scores = np.where((matrix.ratings > 0) & unseen, -np.inf, users @ courses.T)
    dense.assert_same_recommendations(recommendations, matrix.lists(scores))


def test_grid_search_reports_and_saves_best_model(spark, config):
    rows = models.als_grid_search(spark, config).collect()
    assert sorted(row[:3] for row in rows) == [
        (f, alpha, r) for f in (5, 10) for alpha in (10, 40) for r in (1, 2)
    ]
    (chosen,) = [row for row in rows if row.chosen]
    assert chosen == min(rows, key=lambda row: (-row.test_precision, *row[:3]))
    saved_model = models.load_model(Run(spark, config), models.WISH_MODEL)
    assert (
        saved_model.settings.num_factors,
        saved_model.settings.alpha,
        saved_model.rounds,
    ) == chosen[:3]
    (report_path,) = Path(config.work_folder).glob("reports/*/wish_model_choice.json")
    assert (
        json.loads(report_path.read_text())["test_precision"] == chosen.test_precision
    )


def test_grid_search_best_precision_exceeds_matrix_density(spark, sample):
    chosen = models.als_grid_search(spark, sample).where("chosen").first()
    assert chosen.test_precision > build_wish_matrix(sample).ratings.mean()


def test_saved_model_supports_warm_start_fold_in_and_evaluation(spark, config, messy):
    matrix = build_wish_matrix(messy)
    settings = config.training.model
    with pytest.raises(ConfigError, match="no wish_model is saved"):
        models.fold_in_job(spark, config)
    models.als_factors(spark, config)
    users, courses = dense.train(
        matrix.ratings, load_saved_vectors(spark, config)[1], settings, 1
    )

    weights = models.continue_training_job(
        spark, replace(config, training=replace(config.training, rounds=3))
    )
    np.testing.assert_allclose(
        [weight for _, _, weight in collect_sorted_rows(weights)],
        courses.ravel(),
        atol=1e-7,
    )
    fold_in_factors = dense.solve_factors(matrix.ratings, courses, settings)
    dense.assert_same_recommendations(
        models.fold_in_job(spark, config), matrix.lists(fold_in_factors @ courses.T)
    )
    mse_by_cohort = dict(
        collect_sorted_rows(models.saved_model_report(spark, config), "cohort", "mse")
    )
    assert mse_by_cohort["all"] == pytest.approx(
        ((matrix.ratings - users @ courses.T) ** 2).mean()
    )


def test_model_versions_are_evaluated_on_same_buyers(spark, config, messy):
    search_pairs, wish_pairs, first_search_pairs = (
        set(collect_sorted_rows(run_reference_sql(messy, name), *USER_COURSE_KEYS))
        for name in ("search_interactions", "wish_interactions", "first_search")
    )
    purchase_pairs = set(
        collect_sorted_rows(
            run_reference_sql(messy, "purchases"), "base_user_id", "buy"
        )
    )
    eval_users = set.intersection(
        *(
            {user for user, _ in pairs}
            for pairs in (search_pairs, wish_pairs, purchase_pairs)
        )
    )
    purchase_pairs = {pair for pair in purchase_pairs if pair[0] in eval_users}
    courses = [course for _, course in search_pairs]
    popular_courses = sorted(
        set(courses), key=lambda course: (-courses.count(course), course)
    )[:4]

    report = {
        row.method: row
        for row in evaluation.model_purchase_comparison(spark, config).collect()
    }

    assert {row.n_users for row in report.values()} == {len(eval_users)}
    assert report["popular"].n_hits == sum(
        course in popular_courses for _, course in purchase_pairs
    )
    assert (
        report["popular"].n_candidates
        == report["1.0"].n_candidates
        == 4 * len(eval_users)
    )
    assert 3 * len(eval_users) <= report["2.0"].n_candidates <= 4 * len(eval_users)
    assert report["2.0"].n_hits >= len(first_search_pairs & purchase_pairs)
    assert report["3.0"].n_hits >= len(wish_pairs & purchase_pairs) > 0


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (models.als_unseen_courses, 0),
        (models.als_similar_courses, 0),
        (models.als_grid_search, 76),
        (evaluation.model_purchase_comparison, 4),
    ],
)
def test_jobs_handle_empty_input(spark, empty, job, n_rows):
    assert job(spark, empty).count() == n_rows
