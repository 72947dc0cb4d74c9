"""Tests that top-k search with norm-based pruning matches dense scoring while computing only a fraction of the scores."""

from dataclasses import replace

import numpy as np
import pytest

from offerloom.config import ModelSettings, Sources
from offerloom.factors import broadcast, scoring, search
from offerloom.factors.model import FactorModel
from offerloom.plans import models
from offerloom.plans.run import Run
from tests import dense
from tests.support import make_df, collect_sorted_rows


def make_synthetic_vectors(kind, n_users, n_courses, seed=0):
    rng = np.random.default_rng(seed)
    if kind == "ties":
        return (
            rng.integers(-2, 3, (size, 3)).astype(float)
            for size in (n_users, n_courses)
        )
    users = rng.normal(size=(n_users, 4))
    courses = rng.normal(size=(n_courses, 4)) * rng.lognormal(0, 2, (n_courses, 1))
    return {
        "long tail": (users * [1e4, 1, 1, 1e-2], courses * [1e-4, 1, 1, 1e2]),
        "plain": (users, courses),
        "all negative": (-np.abs(users), np.abs(courses)),
        "one direction": (users, courses[:, :1] * [1, 2, 0, -4]),
        "zeros": (users, 0 * courses),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["ties", "long tail", "plain", "all negative", "one direction", "zeros"]
)
@pytest.mark.parametrize(("n_courses", "count"), [(300, 4), (300, 1), (9, 12), (0, 4)])
def test_index_top_k_matches_full_sort(monkeypatch, kind, n_courses, count):
    monkeypatch.setattr(search, "FIRST_BLOCK", 2)
    users, courses = make_synthetic_vectors(kind, 200, n_courses)
    exclusion_mask = (
        np.random.default_rng(1).random((200, n_courses))
        < np.linspace(0, 1, 200)[:, None]
    )
    scores = np.where(exclusion_mask, -np.inf, users @ courses.T)
    expected = np.argsort(-scores, kind="stable")[:, :count]

    top_k = search.CourseIndex(courses).best(users, count, np.nonzero(exclusion_mask))

    np.testing.assert_allclose(
        top_k.scores, np.take_along_axis(scores, expected, axis=1)
    )
    np.testing.assert_array_equal(
        top_k.positions[top_k.scores > -np.inf], expected[top_k.scores > -np.inf]
    )


def test_factor_scaling_does_not_loosen_pruning_bound():
    users, courses = make_synthetic_vectors("plain", 500, 20_000)
    scales = np.array([20, 1, 1, 0.05])
    unscaled_count, scaled_count = (
        search.CourseIndex(courses / scale).best(users * scale, 4).n_scored.mean()
        for scale in (1, scales)
    )
    assert scaled_count == pytest.approx(unscaled_count, rel=0.01)
    assert unscaled_count < 0.02 * len(courses)


@pytest.mark.parametrize(("kind", "most_visits"), [("plain", 0.4), ("ties", 1)])
def test_large_catalogue_search_prunes_blocks_per_user(
    spark, monkeypatch, kind, most_visits
):
    monkeypatch.setattr(broadcast, "MAX_CATALOGUE_BYTES", 0)
    monkeypatch.setattr(scoring, "TILE_ROWS", 40)
    users, courses = make_synthetic_vectors(kind, 90, 400)
    users[0] = 0
    factor_dfs = (
        make_df(spark, "id factors", enumerate(factors.tolist()))
        for factors in (users, courses)
    )

    result = scoring.search_courses(
        FactorModel(*factor_dfs, ModelSettings(users.shape[1]), 0)
    ).toArrow()

    matrix = dense.DenseMatrix(
        [(course_id % 90, course_id) for course_id in range(400)]
    )
    dense.assert_same_recommendations(
        result.drop_columns(["n_scored", "skipped_share"]),
        matrix.lists(users @ courses.T),
    )
    n_scored_by_user = dict(collect_sorted_rows(result, "base_user_id", "n_scored"))
    assert n_scored_by_user[0] == 400
    assert np.mean(list(n_scored_by_user.values())) <= most_visits * 400


def test_wish_model_search_finds_top_k_while_skipping_over_half_of_scores(
    spark, config, sample
):
    config = replace(config, sources=Sources(str(sample)))
    result = models.als_pruned_top_courses(spark, config).toArrow()
    model = models.load_model(Run(spark, config), models.WISH_MODEL)
    scores = dense.vectors_of(model.users) @ dense.vectors_of(model.courses).T
    top_scores = [
        score
        for *_, score in collect_sorted_rows(result, "base_user_id", "slot", "score")
    ]
    np.testing.assert_allclose(top_scores, -np.sort(-scores)[:, :4].ravel(), atol=1e-9)
    assert result["skipped_share"].to_numpy().mean() > 0.5
