"""Connect large clusters of near-duplicates in linear rather than quadratic time.

When many sets share a home token, the most representative one is chosen as a *pivot*, and every set that probes one of
the pivot's indexed tokens is verified against it. The sets connected by these matches form a dense cluster (the `crowd`
column). They are known to be in the same connected component, so a similarity join that only needs components can skip
comparisons between them. A poor pivot leaves more work for that join but never changes its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from offerloom.functions.graph import connected_components
from offerloom.functions.joins import broadcast_if_small, skew_join
from offerloom.functions.lineage import materialize


def find_dense_clusters(
    classes_df: DataFrame,
    postings_df: DataFrame,
    homes_df: DataFrame,
    threshold: tuple[int, int],
    min_weight: float,
) -> DataFrame | None:
    """Return the `key` and `id` of each class in a dense cluster, with the cluster's minimum id as `crowd`.

    The input tables come from `offerloom.llm.jaccard`, and `threshold` is its Jaccard threshold as (numerator,
    denominator). A home token gets a pivot only if the total weight of its sets exceeds `min_weight`. Returns None if
    there are no pivots.
    """
    pivots_df = materialize(
        homes_df.groupBy("home")
        .agg(
            F.sum("weight").alias("weight"),
            expr("max(struct(typicality, key)).key AS key"),
        )
        .where(col("weight") > min_weight)
        .select("key")
    )
    if pivots_df.isEmpty():
        return None
    matches_df = materialize(
        _find_pivot_matches(
            classes_df, postings_df, broadcast_if_small(pivots_df), threshold
        )
    )
    edges_df = matches_df.selectExpr(
        "greatest(id, pivot_id) AS high", "least(id, pivot_id) AS low"
    ).where("high > low")
    members_df = (
        matches_df.select("key", "id")
        .distinct()
        .join(connected_components(edges_df).toDF("id", "lowest"), "id", "left")
    )
    return materialize(
        members_df.selectExpr("key", "id", "coalesce(lowest, id) AS crowd")
    )


def _find_pivot_matches(
    classes_df: DataFrame,
    postings_df: DataFrame,
    pivots_df: DataFrame,
    threshold: tuple[int, int],
) -> DataFrame:
    """Return `key`, `id` and `pivot_id` for each candidate (class, pivot) pair that meets the Jaccard threshold."""
    pivot_index_df = materialize(
        postings_df.where("indexed")
        .join(pivots_df, "key")
        .selectExpr("token", "key AS pivot")
    )
    hits_df = skew_join(postings_df, broadcast_if_small(pivot_index_df), "token")
    candidates_df = materialize(hits_df.select("key", "pivot").distinct())
    pivot_sets_df = materialize(
        classes_df.join(pivots_df, "key").selectExpr(
            "key AS pivot",
            "id AS pivot_id",
            "n_shingles AS pivot_size",
            "tokens AS pivot_tokens",
        )
    )
    numer, denom = threshold
    return (
        skew_join(
            classes_df.join(broadcast_if_small(candidates_df), "key"),
            pivot_sets_df,
            "pivot",
        )
        .where(
            f"{numer + denom}L * size(array_intersect(tokens, pivot_tokens)) >= {numer} * (n_shingles + pivot_size)"
        )
        .select("key", "id", "pivot_id")
    )
