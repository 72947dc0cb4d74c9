"""Step function and interval operations over integer ticks that avoid sorting a whole group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    lead,
    least,
    min_by,
    sequence,
    shiftright,
    struct,
)

from offerloom.functions.joins import disable_broadcast, tiled_join
from offerloom.functions.lineage import materialize

TICKS_PER_BLOCK = 1 << 16
# Segment tree nodes at or above this level are looked up per bucket of 2 ^ BUCKET_LEVEL ticks instead of per tick.
BUCKET_LEVEL = 6


def spans(steps: DataFrame, group_col: str, value: str) -> DataFrame:
    """Return the maximal intervals [`start`, `end`) over which each group has a constant, non-null value.

    Each step sets the value from its `tick` onwards. A group's last step must set it to null. `steps` is read twice.
    """
    changes = materialize(
        _with_next_value(steps, group_col, value, "-tick")
        .where(f"NOT {value} <=> next")
        .drop("next")
    )
    intervals = _with_next_value(changes, group_col, "tick", "tick").where(
        f"{value} IS NOT NULL"
    )
    return materialize(intervals.withColumnsRenamed({"tick": "start", "next": "end"}))


def lowest_at(ticks: DataFrame, intervals: DataFrame, value: str) -> DataFrame:
    """Add to each distinct row of `ticks` the minimum `value` of the intervals containing its `tick`, or null."""
    node_mins = materialize(
        _explode_to_tree_nodes(intervals)
        .groupBy("node.level", "node.number")
        .agg(F.min(value).alias(value))
    )
    by_bucket = _explode_to_buckets(
        node_mins.where(f"level >= {BUCKET_LEVEL}")
    ).groupBy("_stretch")
    covered_ticks = expr(
        "explode(sequence(shiftleft(number, level), shiftleft(number + 1, level) - 1))"
    )
    by_tick = (
        node_mins.where(f"level < {BUCKET_LEVEL}")
        .withColumn("tick", covered_ticks)
        .groupBy("tick")
    )
    return (
        ticks.withColumn("_stretch", shiftright("tick", BUCKET_LEVEL))
        .join(
            disable_broadcast(by_bucket.agg(F.min(value).alias("_of_long"))),
            "_stretch",
            "left",
        )
        .join(
            disable_broadcast(by_tick.agg(F.min(value).alias("_of_short"))),
            "tick",
            "left",
        )
        .select(*ticks.columns, least("_of_long", "_of_short").alias(value))
    )


def intersect_intervals(left: DataFrame, right: DataFrame, value: str) -> DataFrame:
    """Clip each row of `left` to every overlapping interval in `right` that has the same `value`.

    Two intervals overlap when one starts inside the other, so the join only ever produces overlapping pairs.
    """

    def join_on_start_within(inner: DataFrame, outer: DataFrame) -> DataFrame:
        points = _with_ancestor_nodes(inner, "start", outer)
        nodes = _explode_to_tree_nodes(outer).withColumnsRenamed(
            {"start": "outer_start", "end": "outer_end"}
        )
        points, nodes = (
            df.withColumn("node", struct("node", value)) for df in (points, nodes)
        )
        pairs = tiled_join(
            disable_broadcast(points), disable_broadcast(nodes.drop(value)), "node"
        )
        return pairs.withColumn("end", least("end", "outer_end"))

    right = right.select(value, "start", "end")
    right_starts_later = join_on_start_within(right, left).where("start > outer_start")
    return (
        join_on_start_within(left, right)
        .select(*left.columns)
        .union(right_starts_later.select(*left.columns))
    )


def _with_next_value(
    steps: DataFrame, group_col: str, column: str, order_expr: str
) -> DataFrame:
    """Add `next`, the lead of `column` in each group, computed per block of ticks and linked across blocks."""
    blocks = steps.withColumns(
        {
            "_order": expr(order_expr),
            "_block": expr(f"({order_expr}) DIV {TICKS_PER_BLOCK}"),
        }
    )
    first_values = blocks.groupBy(group_col, "_block").agg(
        min_by(column, "_order").alias("_head")
    )
    next_block_values = first_values.select(
        group_col,
        "_block",
        lead("_head")
        .over(Window.partitionBy(group_col).orderBy("_block"))
        .alias("_beyond"),
    )
    next_in_block = lead(struct(column)).over(
        Window.partitionBy(group_col, "_block").orderBy("_order")
    )
    joined = blocks.withColumn("_within", next_in_block).join(
        next_block_values.where("_beyond IS NOT NULL"), [group_col, "_block"], "left"
    )
    return joined.selectExpr(
        *steps.columns, f"if(_within IS NULL, _beyond, _within.{column}) AS next"
    )


def _explode_to_tree_nodes(intervals: DataFrame) -> DataFrame:
    """Decompose each interval into one row per segment tree `node`, with at most two of each length 2 ^ level."""
    node_bounds = {
        "_first": expr("shiftright(start - 1, level) + 1"),
        "_after": expr("shiftright(end, level)"),
    }
    boundary_nodes = "array_compact(array(if(_first % 2 = 1, _first, NULL), if(_after % 2 = 1, _after - 1, NULL)))"
    return (
        intervals.withColumn(
            "level", expr("explode(sequence(0, length(bin(end - start)) - 1))")
        )
        .withColumns(node_bounds)
        .where("_first < _after")
        .withColumn("number", explode(expr(boundary_nodes)))
        .select(*intervals.columns, struct("level", "number").alias("node"))
    )


def _with_ancestor_nodes(
    points: DataFrame, tick: str, intervals: DataFrame
) -> DataFrame:
    """Explode each point to one row per ancestor `node`, only on levels where `intervals` has a node in its bucket."""
    nodes = _explode_to_tree_nodes(intervals).select("node.*").distinct()
    levels = (
        _explode_to_buckets(nodes)
        .groupBy("_stretch")
        .agg(collect_set("level").alias("_levels"))
    )
    with_levels = points.withColumn("_stretch", shiftright(tick, BUCKET_LEVEL)).join(
        disable_broadcast(levels), "_stretch"
    )
    ancestors = f"explode(transform(_levels, n -> struct(n AS level, shiftright({tick}, n) AS number))) AS node"
    return materialize(with_levels).selectExpr(*points.columns, ancestors)


def _explode_to_buckets(nodes: DataFrame) -> DataFrame:
    """Explode each node, identified by `level` and `number`, to one row per tick bucket (`_stretch`) it overlaps."""
    bounds = "shiftleft(number, level)", "shiftleft(number + 1, level) - 1"
    first_bucket, last_bucket = (
        shiftright(expr(bound), BUCKET_LEVEL) for bound in bounds
    )
    return nodes.withColumn("_stretch", explode(sequence(first_bucket, last_bucket)))
