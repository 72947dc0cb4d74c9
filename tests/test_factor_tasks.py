"""Test that training tasks produce correct results and avoid redundant computation."""

from unittest import mock

import numpy as np
import pyarrow as pa

from offerloom.config import ModelSettings
from offerloom.factors import algebra, tasks

SETTINGS = ModelSettings(num_factors=4, regularization=0.001, alpha=7)
IDS = np.arange(9)
COURSE_FACTORS = algebra.init_vectors(IDS, SETTINGS.num_factors, seed=1)


def solve_dense_user_factors(basket):
    basket_factors = COURSE_FACTORS[basket]
    normal_matrix = (
        COURSE_FACTORS.T @ COURSE_FACTORS
        + SETTINGS.alpha * basket_factors.T @ basket_factors
        + SETTINGS.regularization * np.eye(SETTINGS.num_factors)
    )
    return np.linalg.solve(
        normal_matrix, (1 + SETTINGS.alpha) * basket_factors.sum(axis=0)
    )


def test_sums_exact_moments_without_materializing_them_per_basket(monkeypatch):
    monkeypatch.setattr(algebra, "PIECE_SIZE", 40)
    rng = np.random.default_rng(0)
    baskets = [
        sorted(rng.choice(IDS, n % 10, replace=False).tolist()) for n in range(500)
    ]
    counts = rng.integers(1, 9, len(baskets))
    table = pa.table(
        {"whole": [True] * len(baskets), "basket": baskets, "count": counts}
    )
    weighted_moments = (
        algebra.moments(
            np.array([solve_dense_user_factors(basket) for basket in baskets])
        )
        * counts
    )
    expected = weighted_moments @ np.array(
        [[1, *np.isin(IDS, basket)] for basket in baskets]
    )
    with mock.patch.object(algebra, "moments", wraps=algebra.moments) as moments_spy:
        (sums,) = tasks.sum_per_course(
            table.to_batches(70),
            IDS,
            [COURSE_FACTORS],
            [tasks.TrainingRun(SETTINGS, whole=True)],
            1,
        )
    np.testing.assert_allclose(
        np.frombuffer(sums["numbers"][0].as_py()), expected.ravel(), atol=1e-9
    )
    assert [len(call.args[0]) for call in moments_spy.call_args_list] == [len(IDS)]


def test_users_with_identical_train_baskets_are_scored_once():
    train_baskets = [
        basket for basket in ([], [1], [2], [1, 2], [1, 3]) for _ in range(4)
    ]
    batch = pa.record_batch(
        {
            "train": train_baskets,
            "test": [[4], [5, 6], [], [0, 4, 8]] * 5,
            "weight": range(1, 21),
        }
    )

    def compute_metric_totals(record_batch):
        (partial_metrics,) = tasks.compute_partial_metrics(
            [record_batch], IDS, [(COURSE_FACTORS, COURSE_FACTORS)], [SETTINGS], 3
        )
        return np.array(
            [partial_metrics[name][0].as_py() for name in tasks.METRIC_COLUMNS]
        )

    expected = sum(
        compute_metric_totals(batch.slice(i, 1)) for i in range(batch.num_rows)
    )
    with mock.patch.object(
        tasks.CourseIndex, "best", autospec=True, side_effect=tasks.CourseIndex.best
    ) as best_spy:
        np.testing.assert_allclose(compute_metric_totals(batch), expected)
    assert sum(len(call.args[1]) for call in best_spy.call_args_list) == 4
