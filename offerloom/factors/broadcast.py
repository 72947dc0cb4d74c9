"""ALS training for any number of users, when the course vectors are small enough to broadcast.

The pairs are shuffled only once, to group them into baskets (the set of courses of each user). Users with the same
basket have the same vector, so baskets are deduplicated and stored with a user count. In each iteration, every task
solves the vectors of its baskets and pre-aggregates their moments per course. Only these partial sums are shuffled to
the tasks that solve the course vectors, so popular courses cause no skew.

Iterations are then so short that scheduling overhead is much of their cost, so models that are needed together are
trained in the same passes over the data.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, xxhash64

from offerloom.config import ModelSettings
from offerloom.factors import algebra, tasks, wide
from offerloom.factors.model import (
    VECTOR_SCHEMA,
    CurvePoint,
    FactorModel,
    Grid,
    TuningResult,
    select_best_point,
)
from offerloom.factors.tasks import (
    BLOCK_SCHEMA,
    TrainingRun,
    solve_courses,
    sum_per_course,
)
from offerloom.functions.lineage import checkpoint

# Per-task memory limit for catalogue data: broadcast vectors or moment sums.
MAX_CATALOGUE_BYTES = 32 << 20
MIN_PAIRS_PER_TASK = 15_000
MAX_PAIRS_PER_TASK = 10_000_000
# Conjugate gradient relies on starting near the solution. Random vectors do not, so the first iteration takes more steps.
FIRST_ROUND_STEP_FACTOR = 3


class _Snapshot(NamedTuple):
    """Model state after an iteration. User vectors are recomputed from `before`, the previous course vectors."""

    track: TrainingRun
    rounds: int
    before: np.ndarray
    courses: np.ndarray


def max_broadcast_courses(grid: Grid) -> int:
    """Return the maximum number of courses that fit in task memory when training all models in `grid` at once."""
    return MAX_CATALOGUE_BYTES // (8 * sum(map(algebra.numbers_per_vector, grid)))


def can_broadcast_training(n_courses: int, grid: Grid) -> bool:
    """Return whether the catalogue size is within `max_broadcast_courses`."""
    return n_courses <= max_broadcast_courses(grid)


def can_broadcast_vectors(n_courses: int, num_factors: int) -> bool:
    """Return whether the course ids and vectors fit in task memory, which is all that scoring requires."""
    return 8 * n_courses * (num_factors + 1) <= MAX_CATALOGUE_BYTES


def collect_courses(
    courses: DataFrame, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the course ids and vectors to the driver, sorted by id.

    The catalogue must satisfy `can_broadcast_training` or `can_broadcast_vectors`.
    """
    table = courses.toArrow().sort_by("id")
    return table["id"].to_numpy(), algebra.to_matrix(table["factors"], num_factors)


def solve_users(
    pairs: DataFrame,
    course_ids: np.ndarray,
    courses: np.ndarray,
    settings: ModelSettings,
) -> DataFrame:
    """Solve each user's vector, given all course vectors. Every course in `pairs` must be in `course_ids`."""
    courses_bc = pairs.sparkSession.sparkContext.broadcast((course_ids, courses))
    baskets = pairs.groupBy("base_user_id").agg(_collect_basket("true").alias("basket"))
    return baskets.mapInArrow(
        lambda batches: tasks.solve_users(batches, *courses_bc.value, settings),
        VECTOR_SCHEMA,
    )


class BroadcastTrainer:
    """Trains models on `n_pairs` distinct pairs using broadcast course vectors, and evaluates precision at `k`.

    `course_ids` must be sorted, and its size must satisfy `can_broadcast_training`.
    """

    def __init__(
        self, pairs: DataFrame, course_ids: np.ndarray, n_pairs: int, k: int
    ) -> None:
        self._spark = pairs.sparkSession
        self._pairs = pairs
        self._course_ids = course_ids
        self._k = k
        self._cores = self._spark.sparkContext.defaultParallelism
        parallelism = min(self._cores, math.ceil(n_pairs / MIN_PAIRS_PER_TASK))
        self._tasks = max(1, parallelism, math.ceil(n_pairs / MAX_PAIRS_PER_TASK))

    def fit(
        self,
        settings: ModelSettings,
        rounds: int,
        seed: int,
        start: DataFrame | None = None,
    ) -> FactorModel:
        """Train on all pairs, optionally warm-starting from the course vectors in `start`."""
        (final_snapshot,) = self._train(
            [TrainingRun(settings, whole=True)], [rounds], seed, start
        )
        return self._model(final_snapshot)

    def curves(
        self, grid: Grid, checkpoints: Sequence[int], seed: int
    ) -> list[CurvePoint]:
        """Train each model and evaluate it at each checkpoint. The pairs must come from a `HoldoutSplit`."""
        return self._measure(
            self._train(
                [TrainingRun(settings, whole=False) for settings in grid],
                checkpoints,
                seed,
            )
        )

    def tune(self, grid: Grid, checkpoints: Sequence[int], seed: int) -> TuningResult:
        """Select the best point on the learning curves and refit it on all pairs.

        If only the iteration count is tuned, the refit runs in the same passes as the learning curve, and its snapshot
        at the selected iteration is used.
        """
        if len(grid) > 1:
            points = self.curves(grid, checkpoints, seed)
            best = select_best_point(points)
            return TuningResult(
                points, best, self.fit(best.settings, best.rounds, seed)
            )
        snapshots = self._train(
            [TrainingRun(grid[0], whole=False), TrainingRun(grid[0], whole=True)],
            checkpoints,
            seed,
        )
        points = self._measure(
            [snapshot for snapshot in snapshots if not snapshot.track.whole]
        )
        best = select_best_point(points)
        refits = {
            snapshot.rounds: snapshot for snapshot in snapshots if snapshot.track.whole
        }
        return TuningResult(points, best, self._model(refits[best.rounds]))

    def _train(
        self,
        runs: Sequence[TrainingRun],
        checkpoints: Sequence[int],
        seed: int,
        start: DataFrame | None = None,
    ) -> list[_Snapshot]:
        courses = [self._start(run.settings.num_factors, seed, start) for run in runs]
        baskets = checkpoint(self._baskets(runs)).persist()
        snapshots = []
        try:
            for iteration in range(1, max(checkpoints) + 1):
                prev_courses, current_runs = courses, (
                    runs if iteration > 1 else list(map(_with_first_round_steps, runs))
                )
                courses = (
                    self._round(baskets, current_runs, prev_courses)
                    if len(self._course_ids)
                    else prev_courses
                )
                if iteration in checkpoints:
                    snapshots += map(
                        _Snapshot,
                        runs,
                        itertools.repeat(iteration),
                        prev_courses,
                        courses,
                    )
        finally:
            baskets.unpersist()
        return snapshots

    def _start(
        self, num_factors: int, seed: int, warm_start_df: DataFrame | None
    ) -> np.ndarray:
        courses = algebra.init_vectors(self._course_ids, num_factors, seed)
        if warm_start_df is not None:
            course_ids_df = self._spark.createDataFrame(
                pa.table({"id": self._course_ids})
            )
            ids, vectors = collect_courses(
                warm_start_df.join(course_ids_df, "id", "left_semi"), num_factors
            )
            courses[np.searchsorted(self._course_ids, ids)] = vectors
        return courses

    def _baskets(self, runs: Sequence[TrainingRun]) -> DataFrame:
        """Return the distinct baskets for `runs` with their user `count`. `whole` baskets include held-out pairs."""
        basket_structs = [
            struct(
                lit(whole).alias("whole"),
                _collect_basket("true" if whole else "NOT held_out").alias("basket"),
            )
            for whole in {run.whole for run in runs}
        ]
        user_baskets = (
            self._pairs.groupBy("base_user_id")
            .agg(array(*basket_structs).alias("kinds"))
            .select(inline("kinds"))
        )
        return user_baskets.groupBy("whole", "basket").count().repartition(self._tasks)

    def _round(
        self, baskets: DataFrame, runs: Sequence[TrainingRun], courses: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Perform one ALS iteration and return each run's new course vectors. Exact-solver runs share one pass."""
        exact_runs = [
            (run, vectors)
            for run, vectors in zip(runs, courses)
            if not run.settings.gradient_steps
        ]
        exact_results = iter(
            self._exact_round(baskets, *zip(*exact_runs)) if exact_runs else []
        )
        return [
            (
                wide.update_course_vectors(
                    baskets.where(col("whole") == whole),
                    self._tasks,
                    self._course_ids,
                    vectors,
                    settings,
                )
                if settings.gradient_steps
                else next(exact_results)
            )
            for (settings, whole), vectors in zip(runs, courses)
        ]

    def _exact_round(
        self,
        baskets: DataFrame,
        runs: Sequence[TrainingRun],
        courses: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        """Perform one exact-solver iteration, shuffling the partial sums of n tasks to sqrt(n) solver tasks."""
        n_blocks = min(len(self._course_ids), math.isqrt(self._tasks))
        courses_bc = self._spark.sparkContext.broadcast((self._course_ids, courses))
        solved_blocks = (
            baskets.mapInArrow(
                lambda batches: sum_per_course(
                    batches, *courses_bc.value, runs, n_blocks
                ),
                BLOCK_SCHEMA,
            )
            .repartitionById(n_blocks, "block")
            .mapInArrow(lambda batches: solve_courses(batches, runs), BLOCK_SCHEMA)
            .toArrow()
        )
        courses_bc.destroy()
        updated = [np.zeros_like(vectors) for vectors in courses]
        for row in solved_blocks.to_pylist():
            vectors = updated[row["track"]]
            vectors[row["block"] :: n_blocks] = np.frombuffer(row["numbers"]).reshape(
                -1, vectors.shape[1]
            )
        return updated

    def _model(self, snapshot: _Snapshot) -> FactorModel:
        settings = snapshot.track.settings
        users = solve_users(self._pairs, self._course_ids, snapshot.before, settings)
        courses = pa.Table.from_batches(
            [algebra.to_record_batch(self._course_ids, snapshot.courses)]
        )
        return FactorModel(
            users, self._spark.createDataFrame(courses), settings, snapshot.rounds
        )

    def _measure(self, snapshots: Sequence[_Snapshot]) -> list[CurvePoint]:
        group_size = max(
            1,
            MAX_CATALOGUE_BYTES
            // max(1, *(2 * snapshot.courses.nbytes for snapshot in snapshots)),
        )
        return [
            point
            for group in itertools.batched(snapshots, group_size)
            for point in self._measure_together(group)
        ]

    def _measure_together(self, snapshots: Sequence[_Snapshot]) -> Iterator[CurvePoint]:
        grid = [snapshot.track.settings for snapshot in snapshots]
        k = self._k
        vectors = [(snapshot.before, snapshot.courses) for snapshot in snapshots]
        vectors_bc = self._spark.sparkContext.broadcast((self._course_ids, vectors))
        partial_metrics = (
            self._pairs.where("weight > 0")
            .groupBy("base_user_id", "weight")
            .agg(
                _collect_basket("NOT held_out").alias("train"),
                _collect_basket("held_out").alias("test"),
            )
            .groupBy("train", "test")
            .agg(F.sum("weight").alias("weight"))
            .repartition(max(self._tasks, self._cores))
            .sortWithinPartitions(xxhash64("train"))
            .mapInArrow(
                lambda batches: tasks.compute_partial_metrics(
                    batches, *vectors_bc.value, grid, k
                ),
                tasks.METRIC_SCHEMA,
            )
        )
        totals = {
            i: sums
            for i, *sums in partial_metrics.groupBy("snapshot")
            .sum(*tasks.METRIC_COLUMNS)
            .collect()
        }
        vectors_bc.destroy()
        for i, snapshot in enumerate(snapshots):
            train_hits, test_hits, train_error, test_error, n_users = totals.get(
                i, [0.0] * len(tasks.METRIC_COLUMNS)
            )
            n_slots = max(1, n_users * k)
            n_cells = max(1, n_users * len(self._course_ids))
            precisions = (train_hits / n_slots, test_hits / n_slots)
            errors = (train_error / n_cells, test_error / n_cells)
            yield CurvePoint(grid[i], snapshot.rounds, *precisions, *errors)


def _with_first_round_steps(track: TrainingRun) -> TrainingRun:
    steps = FIRST_ROUND_STEP_FACTOR * track.settings.gradient_steps
    return track._replace(settings=replace(track.settings, gradient_steps=steps))


def _collect_basket(condition: str) -> Column:
    return expr(f"sort_array(collect_list(if({condition}, canonical_course_id, NULL)))")
