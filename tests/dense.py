"""Brute-force reference for the factor model, using a dense matrix and one least-squares solve per vector."""

import numpy as np

from tests.support import collect_sorted_rows


class DenseMatrix:
    def __init__(self, pairs):
        self.users = sorted({user for user, _ in pairs})
        self.courses = sorted({course for _, course in pairs})
        self.ratings = self.cells(pairs)

    def cells(self, pairs):
        pairs = set(pairs)
        return np.array(
            [
                [(user, course) in pairs for course in self.courses]
                for user in self.users
            ],
            dtype=float,
        )

    def lists(self, scores, top_k=4):
        """Return each user's top courses as (user, slot, course, score) rows, excluding scores of negative infinity."""
        return [
            (user, slot, self.courses[course_index], float(row[course_index]))
            for user, row in zip(self.users, scores)
            for slot, course_index in enumerate(
                np.argsort(-row, kind="stable")[:top_k], start=1
            )
            if row[course_index] > -np.inf
        ]


def solve_factors(ratings, fixed_factors, settings):
    ridge = settings.regularization * np.eye(settings.num_factors)
    weighted_factors = (fixed_factors.T * (1 + settings.alpha * row) for row in ratings)
    return np.array(
        [
            np.linalg.solve(weighted @ fixed_factors + ridge, weighted @ row)
            for weighted, row in zip(weighted_factors, ratings)
        ]
    )


def train(ratings, course_factors, settings, rounds):
    for _ in range(rounds):
        user_factors = solve_factors(ratings, course_factors, settings)
        course_factors = solve_factors(ratings.T, user_factors, settings)
    return user_factors, course_factors


def loss(ratings, user_factors, course_factors, settings):
    return (
        (1 + settings.alpha * ratings)
        * (ratings - user_factors @ course_factors.T) ** 2
    ).sum()


def vectors_of(side):
    """Collect a DataFrame of factor vectors into a matrix, ordered by ID."""
    return np.array(
        [factors for _, factors in collect_sorted_rows(side, "id", "factors")]
    )


def assert_same_recommendations(actual, expected):
    actual = collect_sorted_rows(actual)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-8
    )
