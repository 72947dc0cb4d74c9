"""Exact top-k course scoring. Most candidates are pruned without being scored, and only top-k results become rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    try_divide,
)
from pyspark.sql.types import IntegerType

from offerloom.factors import algebra, broadcast
from offerloom.factors.model import DEFAULT_TOP_K, FactorModel
from offerloom.factors.moments import gram_matrix, map_vectors
from offerloom.factors.search import BiorthogonalBasis, CourseIndex
from offerloom.functions.joins import lookup_table, spread
from offerloom.functions.lineage import materialize
from offerloom.functions.ranking import top_n_per_group, with_row_index
from offerloom.sources.schemas import COUNT, ID, REAL, columns

# A catalogue too large to broadcast is scored in tiles of about TILE_ROWS users by TILE_ROWS courses.
TILE_ROWS = 10_000

_TOP_K_SCHEMA = columns(
    base_user_id=ID,
    slot=IntegerType(),
    canonical_course_id=ID,
    score=REAL,
    n_scored=COUNT,
)


def top_courses(
    model: FactorModel, count: int = DEFAULT_TOP_K, barred: DataFrame | None = None
) -> DataFrame:
    """Return each user's top `count` courses ranked by `slot`, excluding `barred` pairs. Ties go to the lower id."""
    return search_courses(model, count, barred).drop("n_scored", "skipped_share")


def search_courses(
    model: FactorModel, count: int = DEFAULT_TOP_K, barred: DataFrame | None = None
) -> DataFrame:
    """Return `top_courses` with each user's number of courses scored (`n_scored`) and share pruned (`skipped_share`)."""
    n_courses = model.courses.count()
    num_factors = model.settings.num_factors
    if broadcast.can_broadcast_vectors(n_courses, num_factors):
        courses_bc = model.users.sparkSession.sparkContext.broadcast(
            broadcast.collect_courses(model.courses, num_factors)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_make_search_fn(*courses_bc.value, count), batches)

        users = model.users.selectExpr("id AS base_user_id", "factors", "0 AS block")
        top_k = _with_excluded_courses(
            users, model.courses.selectExpr("id", "0 AS block"), barred
        ).mapInArrow(score_partition, _TOP_K_SCHEMA)
    else:
        top_k = _search_in_tiles(model, count, barred)
    return top_k.withColumn("skipped_share", 1 - col("n_scored") / max(n_courses, 1))


def similar_courses(model: FactorModel, count: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each course's `count` nearest neighbours by cosine similarity, which is 0 for a zero vector."""
    with_norms = model.courses.withColumn(
        "length", expr("sqrt(aggregate(factors, 0D, (sum, x) -> sum + x * x))")
    )
    normalized = with_norms.selectExpr(
        "id", "transform(factors, x -> if(length = 0, 0D, x / length)) AS factors"
    )
    self_pairs = normalized.selectExpr(
        "id AS base_user_id", "id AS canonical_course_id"
    )
    nearest = top_courses(
        replace(model, users=normalized, courses=normalized), count, barred=self_pairs
    )
    return nearest.selectExpr(
        "base_user_id AS canonical_course_id",
        "slot",
        "canonical_course_id AS similar_course_id",
        "greatest(-1D, least(score, 1D)) AS similarity",
    )


def _search_in_tiles(
    model: FactorModel, count: int, barred: DataFrame | None
) -> DataFrame:
    """Run a tiled top-k search that also applies the norm-based pruning of `search` across tasks.

    All users are first scored against the block of highest-norm courses. Each user's k-th best score in that block
    determines how many of the remaining blocks they are shuffled to.
    """
    num_factors = model.settings.num_factors
    basis = BiorthogonalBasis.balancing(gram_matrix(model.courses, num_factors))
    with_norms = materialize(
        model.courses.withColumn("shortness", -map_vectors(basis.lengths, num_factors))
    )
    ranked, _ = with_row_index(with_norms, ["shortness", "id"], "place")
    courses = materialize(
        ranked.selectExpr(
            "id", "factors", "shortness", f"int(place DIV {TILE_ROWS}) AS block"
        )
    )
    bounds = np.sort(
        courses.groupBy("block")
        .agg(F.min("shortness").alias("bound"))
        .toArrow()["bound"]
        .to_numpy()
    )

    @arrow_udf("int")
    def find_last_block(min_norms: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, -min_norms.to_numpy(), side="right") - 1, pa.int32()
        )

    users = model.users.selectExpr("id AS base_user_id", "factors")
    first_top_k = materialize(
        _score_tiles(
            users.withColumn("block", lit(0)), courses, num_factors, count, barred
        )
    )
    thresholds = first_top_k.where(f"slot = {count}").select("base_user_id", "score")
    min_norm = coalesce(
        try_divide("score", map_vectors(basis.reaches, num_factors)), lit(0.0)
    )
    with_last_block = users.join(thresholds, "base_user_id", "left").withColumn(
        "last", find_last_block(min_norm)
    )
    user_blocks = materialize(with_last_block.where("last > 0")).selectExpr(
        *users.columns, "explode(sequence(1, last)) AS block"
    )
    candidates = first_top_k.union(
        materialize(_score_tiles(user_blocks, courses, num_factors, count, barred))
    )
    scored_counts = (
        candidates.where("slot = 1")
        .groupBy("base_user_id")
        .agg(F.sum("n_scored").alias("n_scored"))
    )
    order = [desc("score"), "canonical_course_id"]
    top_k = top_n_per_group(
        candidates.drop("n_scored"), ["base_user_id"], order, count, "slot"
    )
    return top_k.join(scored_counts, "base_user_id", "left")


def _score_tiles(
    user_blocks: DataFrame,
    courses: DataFrame,
    size: int,
    count: int,
    barred: DataFrame | None,
) -> DataFrame:
    """Compute the top courses per user and `block`. Users are salted by `stripe`, and blocks are replicated per salt."""
    salt_counts = lookup_table(
        user_blocks.groupBy("block").agg(
            expr(f"int(ceil(count(*) / {TILE_ROWS})) AS n_stripes")
        )
    )
    users = _with_excluded_courses(user_blocks, courses, barred).join(
        salt_counts, "block"
    )
    users = users.selectExpr(
        "*", "int(pmod(xxhash64(base_user_id), n_stripes)) AS stripe"
    )
    replicated_courses = courses.join(salt_counts, "block").selectExpr(
        "id AS course_id",
        "factors AS course_factors",
        "block AS course_block",
        "explode(sequence(0, n_stripes - 1)) AS course_stripe",
    )

    def score_tile(tile_users: pa.Table, tile_courses: pa.Table) -> pa.Table:
        ordered = tile_courses.sort_by("course_id")
        search = _make_search_fn(
            ordered["course_id"].to_numpy(),
            algebra.to_matrix(ordered["course_factors"], size),
            count,
        )
        return pa.table(search(tile_users))

    user_tiles = spread(users, "block", "stripe").groupBy("block", "stripe")
    course_tiles = spread(replicated_courses, "course_block", "course_stripe").groupBy(
        "course_block", "course_stripe"
    )
    return user_tiles.cogroup(course_tiles).applyInArrow(score_tile, _TOP_K_SCHEMA)


def _with_excluded_courses(
    user_blocks: DataFrame, courses: DataFrame, barred: DataFrame | None
) -> DataFrame:
    """Add a `barred` column with the excluded course ids for each user and block, if exclusions are given."""
    if barred is None:
        return user_blocks
    exclusions = (
        barred.join(
            courses.selectExpr("id AS canonical_course_id", "block"),
            "canonical_course_id",
        )
        .groupBy("base_user_id", "block")
        .agg(collect_set("canonical_course_id").alias("barred"))
    )
    return user_blocks.join(exclusions, ["base_user_id", "block"], "left")


def _make_search_fn(
    ids: np.ndarray, courses: np.ndarray, count: int
) -> Callable[[pa.RecordBatch | pa.Table], pa.RecordBatch]:
    index = CourseIndex(courses)

    def search(users: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
        excluded = (
            algebra.to_sparse_indices(users["barred"], ids)
            if "barred" in users.column_names
            else None
        )
        top_k = index.best(
            algebra.to_matrix(users["factors"], courses.shape[1]), count, excluded
        )
        rows, slots = np.nonzero(top_k.scores > -np.inf)
        return pa.record_batch(
            {
                "base_user_id": users["base_user_id"].to_numpy()[rows],
                "slot": (slots + 1).astype(np.int32),
                "canonical_course_id": ids[top_k.positions[rows, slots]],
                "score": top_k.scores[rows, slots],
                "n_scored": top_k.n_scored[rows],
            }
        )

    return search
