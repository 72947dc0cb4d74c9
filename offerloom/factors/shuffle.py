"""Training for a catalogue too large to broadcast: both sides stay distributed, and each ALS half round is a join.

This produces the same model as `broadcast`, at the cost of shuffling the pairs in every round.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.config import ModelSettings
from offerloom.factors import algebra, metrics, wide
from offerloom.factors.model import (
    VECTOR_SCHEMA,
    CurvePoint,
    FactorModel,
    Grid,
    TuningResult,
    select_best_point,
)
from offerloom.factors.moments import sum_moments, total_moments
from offerloom.functions.lineage import materialize
from offerloom.operators.holdout import HoldoutSplit

USER = "base_user_id"
COURSE = "canonical_course_id"


def solve_side(
    pairs: DataFrame, side: str, fixed_vectors: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Solve for the vector of each id in the `side` column, given the other side's `fixed_vectors`."""
    other_side = COURSE if side == USER else USER
    if settings.gradient_steps:
        return wide.solve_side(pairs, side, other_side, fixed_vectors, settings)
    total = total_moments(fixed_vectors, settings.num_factors)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in algebra.pieces(batches, len(total)):
            sums = algebra.to_matrix(chunk["sums"], len(total)).T.copy()
            yield algebra.to_record_batch(
                chunk[side], algebra.solve_normal_equations(sums, total, settings)
            )

    joined = pairs.join(fixed_vectors.withColumnRenamed("id", other_side), other_side)
    return (
        joined.groupBy(side)
        .agg(sum_moments(settings.num_factors).alias("sums"))
        .mapInArrow(solve_partition, VECTOR_SCHEMA)
    )


class ShuffleTrainer:
    """Trains on distinct user-course pairs using shuffle joins, and evaluates precision at `k`."""

    def __init__(self, pairs: DataFrame, k: int) -> None:
        self._pairs = pairs
        self._k = k
        self._course_ids = materialize(pairs.selectExpr(f"{COURSE} AS id").distinct())

    def fit(
        self,
        settings: ModelSettings,
        rounds: int,
        seed: int,
        warm_start: DataFrame | None = None,
    ) -> FactorModel:
        """Train on all pairs, initializing course vectors from `warm_start` where available."""
        courses = self._random_courses(settings, seed)
        if warm_start is not None:
            joined = courses.join(
                warm_start.withColumnRenamed("factors", "given"), "id", "left"
            )
            courses = joined.selectExpr("id", "coalesce(given, factors) AS factors")
        return next(
            model
            for model in _train(self._pairs, courses, settings)
            if model.rounds == rounds
        )

    def curves(
        self, grid: Grid, checkpoints: Sequence[int], seed: int
    ) -> list[CurvePoint]:
        """Train each model in the grid and evaluate it at each checkpoint. Requires the pairs of a `HoldoutSplit`."""
        points = []
        for settings in grid:
            models = _train(
                HoldoutSplit(self._pairs).train,
                self._random_courses(settings, seed),
                settings,
            )
            snapshots = itertools.islice(models, max(checkpoints))
            points += [
                self._measure(model)
                for model in snapshots
                if model.rounds in checkpoints
            ]
        return points

    def tune(self, grid: Grid, checkpoints: Sequence[int], seed: int) -> TuningResult:
        """Select the best point on the learning curves, and refit on all pairs."""
        points = self.curves(grid, checkpoints, seed)
        best_point = select_best_point(points)
        return TuningResult(
            points, best_point, self.fit(best_point.settings, best_point.rounds, seed)
        )

    def _random_courses(self, settings: ModelSettings, seed: int) -> DataFrame:
        def init_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids in (batch["id"].to_numpy() for batch in batches):
                yield algebra.to_record_batch(
                    ids, algebra.init_vectors(ids, settings.num_factors, seed)
                )

        return materialize(self._course_ids.mapInArrow(init_partition, VECTOR_SCHEMA))

    def _measure(self, model: FactorModel) -> CurvePoint:
        """Evaluate the model. Courses without train pairs are included with score 0, but never count as hits."""
        zeros = f"array_repeat(0D, {model.settings.num_factors})"
        courses = self._course_ids.join(model.courses, "id", "left")
        padded_model = replace(
            model,
            courses=courses.selectExpr("id", f"coalesce(factors, {zeros}) AS factors"),
        )
        trained_ids = model.courses.selectExpr(f"id AS {COURSE}")
        cohort = {
            "judged": self._pairs.groupBy(USER).agg(F.max("weight").alias("weight"))
        }
        split = HoldoutSplit(self._pairs)
        subsets = (split.train, split.test)
        metric_dfs = [
            *(
                metrics.precision(
                    padded_model,
                    subset.join(trained_ids, COURSE, "left_semi"),
                    cohort,
                    self._k,
                )
                for subset in subsets
            ),
            *(
                metrics.full_matrix_mse(padded_model, subset, cohort)
                for subset in subsets
            ),
        ]
        return CurvePoint(
            model.settings, model.rounds, *(df.first()[-1] or 0.0 for df in metric_dfs)
        )


def _train(
    pairs: DataFrame, courses: DataFrame, settings: ModelSettings
) -> Iterator[FactorModel]:
    for rounds in itertools.count(1):
        users = materialize(solve_side(pairs, USER, courses, settings))
        courses = materialize(solve_side(pairs, COURSE, users, settings))
        yield FactorModel(users, courses, settings, rounds)
