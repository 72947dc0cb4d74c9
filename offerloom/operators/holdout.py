"""Train/test splits of user-course pairs, for evaluating a model on unseen pairs.

Courses are sampled with replacement, so a user may have fewer held-out pairs than draws, or all pairs held out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    min_by,
    sort_array,
)

from offerloom.functions.draws import random_index, seeded_hash
from offerloom.functions.lineage import materialize
from offerloom.functions.ranking import with_row_index, weighted_rank
from offerloom.functions.summaries import union_with_label
from offerloom.operators.searches import USER_COURSE_KEYS


class HoldoutError(ValueError):
    """Raised when the pairs cannot be split as requested or a split fails validation."""


@dataclass(frozen=True)
class HoldoutSplit:
    """All user-course pairs, each with a `held_out` flag and its user's `weight` in the evaluation metrics."""

    pairs: DataFrame

    @property
    def train(self) -> DataFrame:
        """The pairs used for training."""
        return self.pairs.where("NOT held_out").select(*USER_COURSE_KEYS)

    @property
    def test(self) -> DataFrame:
        """The pairs held out for evaluation."""
        return self.pairs.where("held_out").select(*USER_COURSE_KEYS)


def split_all_users(
    pairs_df: DataFrame, n_course_draws: int, seed: int
) -> HoldoutSplit:
    """Hold out `n_course_draws` randomly sampled courses from every user, and validate the split.

    Each draw selects the user's course with the lowest seeded hash, which avoids a sort.
    """
    sampled_courses = [
        min_by(
            "canonical_course_id",
            seeded_hash(seed, f"hold-out {draw}", *USER_COURSE_KEYS),
        )
        for draw in range(n_course_draws)
    ]
    sampled_users_df = pairs_df.groupBy("base_user_id").agg(
        array(*sampled_courses).alias("held_out"), expr("1L AS times_drawn")
    )
    return split_sampled_users(pairs_df, sampled_users_df)


def split_sampled_users(
    pairs_df: DataFrame, sampled_users_df: DataFrame
) -> HoldoutSplit:
    """Hold out the courses from `sample_eligible_users`, and validate the split. Only sampled users are evaluated."""
    flagged_df = pairs_df.join(sampled_users_df, "base_user_id", "left").selectExpr(
        *USER_COURSE_KEYS,
        "coalesce(array_contains(held_out, canonical_course_id), false) AS held_out",
        "coalesce(times_drawn, 0) AS weight",
    )
    split = HoldoutSplit(materialize(flagged_df))
    validate_split(pairs_df, split.train, split.test)
    return split


def get_eligible_users(pairs_df: DataFrame, n_course_draws: int) -> DataFrame:
    """Return users who would keep at least half of their pairs after `n_course_draws` draws, with their `n_courses`."""
    return (
        pairs_df.groupBy("base_user_id")
        .agg(count("*").alias("n_courses"))
        .where(f"n_courses >= {2 * n_course_draws}")
    )


def sample_eligible_users(
    pairs_df: DataFrame, fraction: float, n_course_draws: int, seed: int
) -> DataFrame:
    """Return every eligible user with their `times_drawn` and a sorted array of their `held_out` courses.

    Users are sampled with replacement, and the sample size is `fraction` of all users, eligible or not. Each time a
    user is drawn, `n_course_draws` of their courses are sampled.
    """
    n_user_draws = math.floor(
        Fraction(str(fraction)) * pairs_df.select("base_user_id").distinct().count()
    )
    eligible_df, n_eligible = with_row_index(
        get_eligible_users(pairs_df, n_course_draws), ["base_user_id"], "user_no"
    )
    if n_user_draws and not n_eligible:
        raise HoldoutError(
            f"cannot draw {n_user_draws} users: nobody has the {2 * n_course_draws} courses that a hold-out needs"
        )

    sampled_indices_df = (
        pairs_df.sparkSession.range(n_user_draws)
        .withColumn(
            "user_no", random_index(max(n_eligible, 1), seed, "hold-out user", "id")
        )
        .join(eligible_df, "user_no")
        .withColumn("pick", expr(f"explode(sequence(1, {n_course_draws}))"))
        .groupBy(
            "base_user_id",
            random_index(col("n_courses"), seed, "hold-out course", "id", "pick").alias(
                "place"
            ),
        )
        .agg(count("*").alias("n_picks"))
    )
    candidates_df = pairs_df.join(eligible_df, "base_user_id", "left_semi").selectExpr(
        *USER_COURSE_KEYS, "1L AS one"
    )
    sampled_courses_df = (
        weighted_rank(
            candidates_df, ["base_user_id"], ["canonical_course_id"], "one", "rank"
        )
        .withColumn("place", col("rank") - 1)
        .join(sampled_indices_df, ["base_user_id", "place"])
        .groupBy("base_user_id")
        .agg(
            F.sum("n_picks").alias("n_picks"),
            sort_array(collect_list("canonical_course_id")).alias("courses"),
        )
    )
    sampled_users_df = eligible_df.join(
        sampled_courses_df, "base_user_id", "left"
    ).selectExpr(
        "base_user_id",
        "n_courses",
        f"coalesce(n_picks DIV {n_course_draws}, 0) AS times_drawn",
        "coalesce(courses, array()) AS held_out",
    )
    return materialize(sampled_users_df)


def validate_split(
    pairs_df: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> None:
    """Raise `HoldoutError` unless each pair is in exactly one of `train_df` and `test_df`, with no extra rows."""
    n_violations = (
        union_with_label(
            "origin",
            {
                "whole": pairs_df.select(*USER_COURSE_KEYS),
                "part": train_df.unionByName(test_df),
            },
        )
        .groupBy(*USER_COURSE_KEYS)
        .agg(
            expr("count_if(origin = 'whole') AS in_whole"),
            expr("count_if(origin = 'part') AS in_parts"),
        )
        .where("in_whole != 1 OR in_parts != 1")
        .count()
    )
    if n_violations:
        raise HoldoutError(
            f"{n_violations} pairs are not in exactly one of train and test"
        )
