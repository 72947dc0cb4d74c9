"""Fit, resume and tune an implicit-feedback ALS model on distinct user-course pairs.

The loss sums over the full user-course matrix: `(1 + alpha) * (1 - score)^2` for an observed pair and `score^2` for any
other entry, plus `regularization` times every squared vector norm. Each round solves exactly for all user vectors, then
for all course vectors. If `gradient_steps` is set, `conjugate` gradients reach or approximate that solution instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from offerloom.config import ModelSettings
from offerloom.factors import broadcast, shuffle
from offerloom.factors.model import (
    DEFAULT_TOP_K,
    CurvePoint,
    FactorModel,
    Grid,
    TuningResult,
)
from offerloom.functions.measures import write_with_metrics
from offerloom.operators.holdout import HoldoutSplit
from offerloom.sources.tables import PendingCommit, TableSet


def fit(
    pairs: DataFrame,
    settings: ModelSettings,
    rounds: int,
    seed: int,
    warm_start: DataFrame | None = None,
) -> FactorModel:
    """Train a model, initializing each course vector from `warm_start` or at random. Reads `pairs` several times."""
    return _create_trainer(pairs, [settings]).fit(settings, rounds, seed, warm_start)


def continue_training(
    pairs: DataFrame, model: FactorModel, rounds: int, seed: int
) -> FactorModel:
    """Train a model for `rounds` more rounds. `pairs` may include new users and courses."""
    return replace(
        fit(pairs, model.settings, rounds, seed, model.courses),
        rounds=model.rounds + rounds,
    )


def fit_and_save(
    tables: TableSet,
    pairs: DataFrame,
    settings: ModelSettings,
    rounds: int,
    seed: int,
    warm_start: DataFrame | None = None,
) -> FactorModel:
    """Train up to `rounds` rounds and save the model, resuming from the one in `tables` if its settings match."""
    saved = FactorModel.read(tables.current())
    if saved is None or saved.settings != settings:
        return fit(pairs, settings, rounds, seed, warm_start).save(tables)
    if saved.rounds >= rounds:
        return saved
    return continue_training(pairs, saved, rounds - saved.rounds, seed).save(tables)


def fold_in(pairs: DataFrame, model: FactorModel) -> FactorModel:
    """Replace the model's users with those in `pairs`. Course vectors stay fixed, and unknown courses are ignored."""
    if not broadcast.can_broadcast_training(model.courses.count(), [model.settings]):
        return replace(
            model,
            users=shuffle.solve_side(
                pairs, "base_user_id", model.courses, model.settings
            ),
        )
    known_pairs = pairs.join(
        model.courses.selectExpr("id AS canonical_course_id"),
        "canonical_course_id",
        "left_semi",
    )
    catalogue = broadcast.collect_courses(model.courses, model.settings.num_factors)
    return replace(
        model, users=broadcast.solve_users(known_pairs, *catalogue, model.settings)
    )


def extend_saved_model(pending_commit: PendingCommit, pairs: DataFrame) -> None:
    """Upsert vectors for the users in `pairs` and append vectors for new courses to a saved model, without retraining.

    `pairs` must contain every pair for these users. Users are folded in against the known courses, new courses are
    solved from those user vectors, and the users are then folded in again against all courses. Users with only new
    courses start from a zero vector.
    """
    model = FactorModel.read(pending_commit)
    pending_commit.upsert("user_vectors", fold_in(pairs, model).users)
    known_ids = model.courses.selectExpr("id AS canonical_course_id")
    new_course_pairs, metrics = write_with_metrics(
        pairs.join(known_ids, "canonical_course_id", "left_anti")
    )
    if not metrics["n_rows"]:
        return
    users = pending_commit.read("user_vectors")
    zeros = f"array_repeat(0D, {model.settings.num_factors}) AS factors"
    cold_start_users = (
        new_course_pairs.selectExpr("base_user_id AS id")
        .distinct()
        .join(users, "id", "left_anti")
    )
    users = users.union(cold_start_users.selectExpr("id", zeros))
    pending_commit.append(
        "course_vectors",
        shuffle.solve_side(new_course_pairs, shuffle.COURSE, users, model.settings),
    )
    pending_commit.upsert(
        "user_vectors", fold_in(pairs, FactorModel.read(pending_commit)).users
    )


def learning_curves(
    split: HoldoutSplit,
    grid: Grid,
    checkpoints: Sequence[int],
    seed: int,
    k: int = DEFAULT_TOP_K,
) -> list[CurvePoint]:
    """Train a new model per grid point on the train pairs, and evaluate it at `k` after each checkpoint round."""
    return _create_trainer(split.pairs, grid, k).curves(grid, checkpoints, seed)


def tune(
    split: HoldoutSplit,
    grid: Grid,
    checkpoints: Sequence[int],
    seed: int,
    k: int = DEFAULT_TOP_K,
) -> TuningResult:
    """Select settings and a round count by test precision at `k`, then refit on the train and test pairs together."""
    grid_with_refit = [*grid, grid[0]]
    return _create_trainer(split.pairs, grid_with_refit, k).tune(
        grid, checkpoints, seed
    )


def _create_trainer(
    pairs: DataFrame, grid: Grid, k: int = DEFAULT_TOP_K
) -> broadcast.BroadcastTrainer | shuffle.ShuffleTrainer:
    """Choose a trainer in one pass: fetching one course over the broadcast limit either exceeds it or gets them all."""
    per_course = (
        pairs.groupBy("canonical_course_id").count().orderBy("canonical_course_id")
    )
    course_ids, counts = (
        per_course.limit(broadcast.max_broadcast_courses(grid) + 1).toArrow().columns
    )
    if broadcast.can_broadcast_training(len(course_ids), grid):
        return broadcast.BroadcastTrainer(
            pairs, course_ids.to_numpy(), int(counts.to_numpy().sum()), k
        )
    return shuffle.ShuffleTrainer(pairs, k)
