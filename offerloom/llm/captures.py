"""Group WARC records into captures: one nested row per response, with its request and metadata records.

Crawlers differ in which record references which in `WARC-Concurrent-To`, and may split a capture across files.
References are therefore resolved in both directions using joins, never from a record's position in its archive.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from offerloom.functions.joins import skew_join
from offerloom.functions.lineage import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_COLUMNS = {"request": "requests", "metadata": "metadata"}


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record: `capture_id`, `response`, `requests` and `metadata`.

    `records` must have `record_id`, `record_type` and `concurrent_to`. All input columns are kept in the `response`
    struct and the two sorted arrays. Each companion (request or metadata record) is assigned to the response reachable
    in the fewest hops, with ties broken by lowest id. An unmatched companion becomes its own capture with a null
    response. Records of any other type, or a null type, are dropped. Duplicate responses produce duplicate rows, while
    companions are deduplicated. A record without an id is identified by a hash of its columns.

    Each capture must fit in a single row, so select only the columns you need. `records` is read several times and
    should be materialized, as the output of `read_records` is. Empty input produces empty output.
    """
    id_expr = expr(
        "coalesce(record.record_id, 'unnamed:' || hex(xxhash64(record))) AS id"
    )
    nested = records.select(struct("*").alias("record")).select(id_expr, "record")
    responses = nested.where(col("record.record_type").isin(*RESPONSE_TYPES))
    companions = nested.where(col("record.record_type").isin(*COMPANION_COLUMNS))
    capture_ids = _resolve_capture_ids(responses, companions)
    companion_aggs = (
        sort_array(
            collect_list(when(col("record.record_type") == record_type, col("record")))
        ).alias(name)
        for record_type, name in COMPANION_COLUMNS.items()
    )
    grouped_companions = (
        skew_join(companions, capture_ids, "id", "left")
        .selectExpr("coalesce(capture_id, id) AS capture_id", "record")
        .distinct()
        .groupBy("capture_id")
        .agg(*companion_aggs)
    )
    captures = responses.selectExpr("id AS capture_id", "record AS response").join(
        grouped_companions, "capture_id", "full"
    )
    return captures.withColumns(
        {name: coalesce(name, array()) for name in COMPANION_COLUMNS.values()}
    )


def get_header_field(headers: Column, name: str) -> Column:
    """Return the value of the first field called `name` in a record's `headers`, or null if missing or empty."""
    return nullif(
        regexp_extract(headers, rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def _resolve_capture_ids(responses: DataFrame, companions: DataFrame) -> DataFrame:
    """Map each companion `id` linked to a response to its `capture_id`, by breadth-first search (one hop per pass)."""
    edge_cols = "id", explode("record.concurrent_to").alias("other")
    forward_edges = companions.select(*edge_cols)
    # Another record may reference a companion without the companion referencing it back.
    reverse_edges = forward_edges.union(responses.select(*edge_cols)).selectExpr(
        "other AS id", "id AS other"
    )
    edges = forward_edges.union(reverse_edges.join(companions, "id", "left_semi"))
    frontier = responses.selectExpr("id", "id AS capture_id").distinct()
    resolved = []
    while True:
        joined = materialize(
            skew_join(edges, frontier.withColumnRenamed("id", "other"), "other", "left")
        )
        frontier = (
            joined.where("capture_id IS NOT NULL")
            .groupBy("id")
            .agg(F.min("capture_id").alias("capture_id"))
        )
        resolved.append(frontier)
        edges = joined.where("capture_id IS NULL").select("id", "other")
        if edges.isEmpty() or frontier.isEmpty():
            return materialize(reduce(DataFrame.union, resolved))
        edges = edges.join(frontier, "id", "left_anti")
