"""Co-occurrence rates between interest in one course and the purchase of another.

Interest and purchase inputs have one row per user and course, weighted by identity count. Even the most active account
therefore adds at most one row per course pair, and those rows are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from offerloom.functions.joins import JoinFn, skew_join, tiled_join
from offerloom.functions.ranking import top_by_mean_rank

# Fallback probability for a (searched, bought) course pair that has not been observed yet.
DEFAULT_PROB = 0.01
NUM_TOP_COURSES = 4


def count_pairs(
    interest: DataFrame,
    counted_purchases: DataFrame,
    signal_col: str = "searched",
    join: JoinFn = skew_join,
) -> DataFrame:
    """Count as `qtd` the identities of users who showed interest in the `signal_col` course and bought course `buy`."""
    pairs = join(interest, counted_purchases, "base_user_id")
    return pairs.groupBy(signal_col, "buy").agg(F.sum("n_identities").alias("qtd"))


def count_signed_pairs(searched: DataFrame, weights: DataFrame) -> DataFrame:
    """Count pairs like `count_pairs`, for searches that have a `sign` and purchase weights that may be negative."""
    pairs = skew_join(searched, weights, "base_user_id")
    return pairs.groupBy("searched", "buy").agg(expr("sum(sign * n_identities) AS qtd"))


def normalize_pair_counts(counts: DataFrame, signal_col: str = "searched") -> DataFrame:
    """Add `qtd_full`, the total count per `signal_col` course, and `prob`, each pair's share of that total."""
    total = F.sum("qtd").over(Window.partitionBy(signal_col))
    return counts.withColumn("qtd_full", total).withColumn(
        "prob", expr("qtd / qtd_full")
    )


def compute_buy_rates(searched: DataFrame, counted_purchases: DataFrame) -> DataFrame:
    """Compute the conditional probability of buying each course given a searched course."""
    return normalize_pair_counts(count_pairs(searched, counted_purchases))


def apply_rate_deltas(rates: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply signed pair counts and recompute all rates of the searched courses in `deltas`. Drop pairs that reach 0."""
    affected_counts = rates.join(
        deltas.select("searched").distinct(), "searched", "left_semi"
    ).select(*deltas.columns)
    counts = (
        affected_counts.union(deltas)
        .groupBy("searched", "buy")
        .agg(F.sum("qtd").alias("qtd"))
    )
    return normalize_pair_counts(counts.where("qtd > 0"))


def top_copurchased(rates: DataFrame, limit: int = NUM_TOP_COURSES) -> DataFrame:
    """Return the rates of the most-bought courses per searched course. Ties are kept or dropped together by mean rank."""
    return top_by_mean_rank(rates, ["searched"], [desc("qtd")], limit)


def with_probability(
    df: DataFrame, rates: DataFrame, searched: str, buy: str, name: str = "prob"
) -> DataFrame:
    """Add column `name` with the rate for the courses in columns `searched` and `buy`, defaulting to `DEFAULT_PROB`."""
    lookup = rates.select("searched", "buy", "prob").toDF(searched, buy, name)
    joined = skew_join(df, lookup, [searched, buy], "left")
    return joined.selectExpr(
        *df.columns, f"coalesce({name}, {DEFAULT_PROB}D) AS {name}"
    )


def compute_wish_buy_rates(
    wished: DataFrame, counted_purchases: DataFrame, search_rates: DataFrame
) -> DataFrame:
    """Compute purchase rates given a wished course, alongside the `search_prob` that is published instead.

    Wishes may reference courses outside the catalog, so the number of pairs per user is unbounded and the join is tiled.
    """
    counts = count_pairs(
        wished.withColumnRenamed("canonical_course_id", "wished"),
        counted_purchases,
        "wished",
        tiled_join,
    )
    return with_probability(
        normalize_pair_counts(counts, "wished"),
        search_rates,
        "wished",
        "buy",
        "search_prob",
    )
