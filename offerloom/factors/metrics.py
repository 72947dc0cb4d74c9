"""Metrics for evaluating a factor model against a set of user-course pairs.

The precision and MSE functions take named user cohorts and return one row per cohort. A user counts once per row in a
cohort, or `weight` times if the cohort has that column. A user without a vector scores 0 and gets no recommendations.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from offerloom.factors.model import DEFAULT_TOP_K, FactorModel
from offerloom.factors.moments import gram_matrix, map_vectors
from offerloom.factors.scoring import top_courses
from offerloom.functions.summaries import union_with_label, fill_missing_labels
from offerloom.operators.searches import USER_COURSE_KEYS


def precision(
    model: FactorModel,
    pairs: DataFrame,
    cohorts: Mapping[str, DataFrame],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute precision@k, the fraction of the users' top `k` courses that are in `pairs`. No courses are masked."""
    hits = (
        top_courses(model, k)
        .join(pairs, USER_COURSE_KEYS, "left_semi")
        .selectExpr("base_user_id", "1L AS n_hits")
    )
    totals = _sum_by_cohort(hits, "n_hits", cohorts)
    return totals.withColumn(
        f"precision_at_{k}", expr(f"try_divide(n_hits, {k} * n_users)")
    )


def full_matrix_mse(
    model: FactorModel, pairs: DataFrame, cohorts: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the mean of `(r - score)^2` over all user-course cells, where r is 1 for `pairs` and 0 elsewhere.

    Unobserved cells are never materialised. A user's squared scores sum to a quadratic form in their vector, whose
    coefficients are the course Gram matrix, and each observed pair then adds `1 - 2 * score`.
    """
    gram = gram_matrix(model.courses, model.settings.num_factors)
    sum_squared_scores = map_vectors(
        lambda users: np.vecdot(users @ gram, users), model.settings.num_factors
    )
    errors = model.users.select(
        col("id").alias("base_user_id"), sum_squared_scores.alias("error")
    ).unionByName(
        _score_pairs(model, pairs).selectExpr("base_user_id", "1 - 2 * score AS error")
    )
    n_courses = model.courses.count()
    mse_expr = f"try_divide(coalesce(error, 0), n_users * {n_courses}D) AS mse"
    return _sum_by_cohort(errors, "error", cohorts).selectExpr(
        "cohort", "n_users", f"{n_courses}L AS n_courses", mse_expr
    )


def training_loss(model: FactorModel, pairs: DataFrame) -> float:
    """Compute the loss that `training` minimises, using the two Gram matrices to sum the squared scores of all cells."""
    settings = model.settings
    user_gram, course_gram = (
        gram_matrix(df, settings.num_factors) for df in (model.users, model.courses)
    )
    correction_expr = (
        f"coalesce(sum({1 + settings.alpha} * pow(1 - score, 2) - pow(score, 2)), 0)"
    )
    (pair_correction,) = _score_pairs(model, pairs).selectExpr(correction_expr).first()
    return float(
        pair_correction
        + (user_gram * course_gram).sum()
        + settings.regularization * np.trace(user_gram + course_gram)
    )


def _score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return the user id and `score` of each pair whose course has a vector."""
    users = model.users.toDF("base_user_id", "u")
    courses = model.courses.toDF("canonical_course_id", "v")
    score_expr = "coalesce(aggregate(zip_with(u, v, (a, b) -> a * b), 0D, (sum, term) -> sum + term), 0) AS score"
    joined_df = pairs.join(users, "base_user_id", "left").join(
        courses, "canonical_course_id"
    )
    return joined_df.selectExpr("base_user_id", score_expr)


def _sum_by_cohort(
    df: DataFrame, value_col: str, cohorts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each cohort's `n_users` and the weighted sum of `value_col` over those users' rows."""
    weighted_cohorts = {
        name: users.selectExpr(
            "base_user_id", "weight" if "weight" in users.columns else "1L AS weight"
        )
        for name, users in cohorts.items()
    }
    totals = (
        union_with_label("cohort", weighted_cohorts)
        .join(
            df.groupBy("base_user_id").agg(F.sum(value_col).alias(value_col)),
            "base_user_id",
            "left",
        )
        .groupBy("cohort")
        .agg(
            F.sum("weight").alias("n_users"),
            expr(f"sum(weight * {value_col}) AS {value_col}"),
        )
    )
    return fill_missing_labels(totals, "cohort", cohorts)
