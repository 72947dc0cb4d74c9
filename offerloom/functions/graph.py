"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of the component size rather than with its diameter, and the edge count never increases. Edges
are stored as (`high`, `low`), with the larger id first.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from offerloom.functions.joins import skew_join
from offerloom.functions.lineage import materialize

BATCHES_PER_CONTRACTION = 100


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Connect each node to the minimum node of its group, which avoids generating all pairs."""
    min_nodes = members.groupBy(*group_cols).agg(F.min(node_col).alias("low"))
    return (
        skew_join(members, min_nodes, group_cols)
        .selectExpr(f"{node_col} AS high", "low")
        .where("high > low")
    )


def connected_components(edges: DataFrame, contract_in_tasks: bool = True) -> DataFrame:
    """Return an edge from each node (`high`) to the minimum node of its component (`low`), excluding self-loops.

    With `contract_in_tasks`, each task contracts its local edges into stars using NumPy, which saves iterations.
    Without it, only built-in Spark functions are used, and node ids may be any orderable type instead of `bigint`.
    """

    def materialize_edges(df: DataFrame) -> DataFrame:
        df = df.distinct()
        return materialize(
            df.mapInArrow(_contract_batches, "high bigint, low bigint")
            if contract_in_tasks
            else df
        )

    edges = materialize_edges(edges)
    while not _has_converged(edges):
        edges = materialize_edges(_small_star(_large_star(edges)))
    return edges


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a copy of `roots`, the minimum node of each node's component, after adding the 2 x N array `edges`."""
    roots, edges = roots.copy(), roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the `low` endpoint of each edge with that node's parent (minimum lower neighbour), if it has one."""
    parents = _find_parents(edges).withColumnRenamed("high", "low")
    return skew_join(edges, parents, "low", "left").selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    with_parent = skew_join(edges, _find_parents(edges), "high")
    return with_parent.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where("is_high AND degree > 1").isEmpty()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, BATCHES_PER_CONTRACTION):
        ids = np.concatenate(
            [batch[column].to_numpy() for column in ("high", "low") for batch in chunk]
        )
        nodes, indices = np.unique(ids, return_inverse=True)
        roots = nodes[union_components(np.arange(len(nodes)), indices.reshape(2, -1))]
        yield pa.record_batch(
            {"high": nodes[roots != nodes], "low": roots[roots != nodes]}
        )
