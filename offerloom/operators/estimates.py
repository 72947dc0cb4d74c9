"""Cheap single-pass approximate aggregations. Tasks shuffle fixed-size sketches, never raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    xxhash64,
)

from offerloom.functions.times import utc_date
from offerloom.operators.searches import USER_COURSE_KEYS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_QUANTILES = {"price_p10": 0.1, "price_p50": 0.5, "price_p90": 0.9}
# Tracking this many items keeps the count error below 0.1% of the total row count.
MAX_TRACKED_ITEMS = 4000
# Midway between the 1% frequency that must be reported and the 0.5% that must not.
HEAVY_HITTER_THRESHOLD = 0.0075


def estimate_matrix_size(valid_searches_df: DataFrame) -> DataFrame:
    """Return the exact search count, approximate distinct user, course and pair counts, and the matrix density."""
    return valid_searches_df.agg(
        count("*").alias("n_searches"),
        _approx_count_distinct("base_user_id").alias("n_users"),
        _approx_count_distinct("canonical_course_id").alias("n_courses"),
        _approx_count_distinct(xxhash64(*USER_COURSE_KEYS)).alias("n_pairs"),
    ).withColumn(
        "density_pct", expr("try_divide(100 * n_pairs, double(n_users) * n_courses)")
    )


def estimate_course_audience(valid_searches_df: DataFrame) -> DataFrame:
    """Count searches and approximate distinct users per course and UTC month.

    Rows with a null `month_start` hold each course's rollup across all months.
    """
    return (
        valid_searches_df.where("created_at IS NOT NULL")
        .groupBy(
            "canonical_course_id", trunc(utc_date("created_at"), "month").alias("month")
        )
        .agg(
            count("*").alias("n_searches"),
            hll_sketch_agg("base_user_id", HLL_LG_CONFIG_K).alias("users"),
        )
        .withColumn("month_start", expr("explode(array(month, NULL))"))
        .groupBy("canonical_course_id", "month_start")
        .agg(
            F.sum("n_searches").alias("n_searches"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
        )
    )


def estimate_price_quantiles(active_offers_df: DataFrame) -> DataFrame:
    """Return the exact count, minimum price and approximate price quantiles of each course's priced offers."""
    quantiles = percentile_approx(
        "offered_price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        active_offers_df.where("offered_price IS NOT NULL")
        .groupBy("canonical_course_id")
        .agg(
            count("*").alias("n_offers"),
            F.min("offered_price").alias("lowest_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    interests_df: DataFrame, columns: Sequence[str] = (*USER_COURSE_KEYS, "city")
) -> DataFrame:
    """Return the values in each of `columns` that account for roughly 1% or more of the search log."""
    top_k = round(1 / HEAVY_HITTER_THRESHOLD) + 1
    sketches = [
        expr(
            f"approx_top_k({column}, {top_k}, {MAX_TRACKED_ITEMS}) FILTER (WHERE {column} IS NOT NULL) AS {column}"
        )
        for column in columns
    ]
    cast_exprs = [
        f"CAST({column} AS array<struct<value_text: string, n_searches: bigint>>) AS {column}"
        for column in columns
    ]
    return (
        interests_df.agg(count("*").alias("n_rows"), *sketches)
        .selectExpr("n_rows", *cast_exprs)
        .unpivot("n_rows", list(columns), "column_name", "frequent")
        .select("n_rows", "column_name", inline("frequent"))
        .where(f"n_searches >= {HEAVY_HITTER_THRESHOLD} * n_rows")
        .drop("n_rows")
    )


def _approx_count_distinct(column: str | Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, HLL_LG_CONFIG_K))
