"""Link counts and connected components of a similarity graph, without materializing its links.

The number of links in a group of near-duplicates is quadratic in its size. Each task therefore emits only one row per
linked node, holding its link count and a single edge to the lowest node connected to it.
A node represents an equivalence class of duplicates, with a `key`, its lowest member `id`, and its size `n_members`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from offerloom.functions.graph import connected_components, union_components
from offerloom.functions.joins import skew_join
from offerloom.functions.lineage import materialize

LINK_STATS_SCHEMA = "key binary, id bigint, root_id bigint, n_links bigint"


class LinkAccumulator:
    """Accumulates link counts and components for one task's `nodes`, using memory linear in the number of nodes."""

    def __init__(self, nodes: pa.Table) -> None:
        self._nodes = nodes
        self._members = nodes["n_members"].to_numpy()
        self._links = np.zeros(len(nodes), np.int64)
        self._root = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link for each pair of row indices. A link must be recorded only once across all tasks."""
        np.add.at(self._links, left, self._members[right])
        np.add.at(self._links, right, self._members[left])
        self._root = union_components(self._root, np.stack([left, right]))

    def to_arrow(self) -> pa.Table:
        """Return the nodes that have at least one link, as a table matching `LINK_STATS_SCHEMA`."""
        keys, ids = self._nodes["key"], self._nodes["id"]
        table = pa.table(
            {
                "key": keys,
                "id": ids,
                "root_id": ids.take(self._root),
                "n_links": self._links,
            }
        )
        return table.filter(self._links > 0)


def with_components(
    members: DataFrame, classes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to `members`, which have an `id` and the `key` of their class, if any.

    All members of a class are linked to each other. A row without a class has no links.
    """
    link_stats = materialize(link_stats)
    edges = link_stats.selectExpr(
        "greatest(id, root_id) AS high", "least(id, root_id) AS low"
    ).where("high > low")
    class_stats = (
        classes.select("key", "id", "n_members")
        .join(
            link_stats.groupBy("key").agg(F.sum("n_links").alias("outside")),
            "key",
            "left",
        )
        .join(connected_components(edges).toDF("id", "lowest"), "id", "left")
        .selectExpr(
            "key",
            "n_members - 1 + coalesce(outside, 0) AS n_links",
            "coalesce(lowest, id) AS component_id",
        )
    )
    singleton_defaults = {
        "n_links": expr("coalesce(n_links, 0)"),
        "component_id": coalesce("component_id", "id"),
    }
    return skew_join(members, class_stats, "key", "left").withColumns(
        singleton_defaults
    )
