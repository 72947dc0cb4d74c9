"""User-course interactions used to train matrix factorization models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from offerloom.functions.ranking import with_row_index
from offerloom.functions.summaries import union_with_label, fill_missing_labels
from offerloom.operators.searches import USER_COURSE_KEYS


def to_implicit_ratings(pairs: DataFrame) -> DataFrame:
    """Convert distinct user-course pairs to implicit feedback with a rating of 1, regardless of frequency."""
    return pairs.select(*USER_COURSE_KEYS, lit(1.0).alias("rating"))


def build_interaction_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Report the size, duplicate count and density of each dataset. An optional `n_rows` column weights each row."""
    weighted_datasets = {
        name: df.selectExpr(
            *USER_COURSE_KEYS, "n_rows" if "n_rows" in df.columns else "1L AS n_rows"
        )
        for name, df in datasets.items()
    }
    report = (
        union_with_label("origin", weighted_datasets)
        .groupBy("origin", *USER_COURSE_KEYS)
        .agg(F.sum("n_rows").alias("repeats"))
        .groupBy("origin")
        .agg(
            F.sum("repeats").alias("n_rows"),
            count("*").alias("n_pairs"),
            expr("sum(repeats) - count(*) AS n_duplicates"),
            count_distinct("base_user_id").alias("n_users"),
            count_distinct("canonical_course_id").alias("n_courses"),
        )
        .withColumn(
            "density_pct", expr("100 * n_pairs / (double(n_users) * n_courses)")
        )
    )
    return fill_missing_labels(report, "origin", datasets)


@dataclass(frozen=True)
class IndexMaps:
    """Contiguous zero-based indexes of users and courses, for libraries that do not support 64-bit ids."""

    users: DataFrame
    courses: DataFrame

    def to_indexes(self, df: DataFrame) -> DataFrame:
        """Add `user_idx` and `course_idx` by joining on the ids."""
        return df.join(self.courses, "canonical_course_id").join(
            self.users, "base_user_id"
        )

    def to_ids(self, df: DataFrame) -> DataFrame:
        """Add `base_user_id` and `canonical_course_id` to rows that hold the indexes."""
        return df.join(self.courses, "course_idx").join(self.users, "user_idx")


def index_maps(pairs: DataFrame) -> IndexMaps:
    """Index users and courses in order of first appearance, with the pairs sorted by user and then course."""
    users, _ = with_row_index(
        pairs.select("base_user_id").distinct(), ["base_user_id"], "user_idx"
    )
    first_seen = pairs.groupBy("canonical_course_id").agg(
        F.min("base_user_id").alias("first_user")
    )
    courses, _ = with_row_index(
        first_seen, ["first_user", "canonical_course_id"], "course_idx"
    )
    return IndexMaps(users, courses.drop("first_user"))
