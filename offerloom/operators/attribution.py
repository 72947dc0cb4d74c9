"""Last-touch attribution of each order to the user's latest search in the preceding week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, bool_or, lit, struct

from offerloom.functions.joins import skew_join
from offerloom.functions.summaries import union_all
from offerloom.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, period_index

LOOKBACK_DAYS = 7
LOOKBACK_WINDOW = LOOKBACK_DAYS * MICROS_PER_DAY
USER_MINUTE_KEYS = ["base_user_id", "minute"]


def attribute_orders(orders: DataFrame, searches: DataFrame) -> DataFrame:
    """Add the attributed `search_id` and course (`searched`) to timestamped orders, or nulls if no search matches.

    Ties go to the higher search id. This as-of join never pairs an order with all of its user's searches. The match is
    either in the order's own minute or the last search of an earlier minute, so high-volume users are processed in
    one-minute buckets, plus one summary row per bucket.
    """
    minute = period_index("created_at", MICROS_PER_MINUTE).alias("minute")
    order_events_df = orders.select(
        "base_user_id", minute, "created_at", lit(True).alias("ordered")
    )
    search_events_df = searches.where("created_at IS NOT NULL").select(
        "base_user_id",
        minute,
        "created_at",
        struct("created_at", "id", "canonical_course_id").alias("search"),
    )

    def filter_searches_with_orders(join_keys: list[str]) -> DataFrame:
        return skew_join(
            search_events_df,
            order_events_df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )

    carried_forward_df = filter_searches_with_orders(["base_user_id"]).selectExpr(
        "base_user_id", "minute + 1 AS minute", "search"
    )
    prior_search_df = _find_latest_search(
        [carried_forward_df, order_events_df.drop("created_at")],
        ["base_user_id"],
        "minute",
    )
    latest_search_df = _find_latest_search(
        [
            prior_search_df,
            filter_searches_with_orders(USER_MINUTE_KEYS),
            order_events_df,
        ],
        USER_MINUTE_KEYS,
        "created_at",
    )

    within_lookback_df = latest_search_df.where(
        f"unix_micros(created_at) - unix_micros(search.created_at) <= {LOOKBACK_WINDOW}"
    ).selectExpr(
        "base_user_id",
        "created_at",
        "search.id AS search_id",
        "search.canonical_course_id AS searched",
    )
    attributed_df = skew_join(
        orders, within_lookback_df, ["base_user_id", "created_at"], "left"
    )
    return attributed_df.select(*orders.columns, "search_id", "searched")


def _find_latest_search(
    event_dfs: list[DataFrame], partition_keys: list[str], time_column: str
) -> DataFrame:
    """Return the partition's latest search as of each `time_column` value with an order. Null times sort first."""
    running_window = Window.partitionBy(*partition_keys).orderBy(
        asc_nulls_first(time_column)
    )
    return (
        union_all(event_dfs)
        .groupBy(*partition_keys, time_column)
        .agg(F.max("search").alias("search"), bool_or("ordered").alias("ordered"))
        .withColumn("search", F.max("search").over(running_window))
        .where("ordered")
        .drop("ordered")
    )
