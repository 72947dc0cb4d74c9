"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

1. Sort each set by ascending token frequency. Two sets can only reach the threshold if the smaller set's short *index
   prefix* shares a token with the larger set's *probe prefix*. A document whose probe prefix contains only tokens
   unique to it is pruned immediately.
2. Deduplicate documents that match all other documents identically, such as exact copies, into equivalence classes.
3. Index each class in a single block, chosen by its most frequently probed index token, so that a large group of near
   duplicates occupies few blocks. A join on prefix tokens determines which blocks each class must probe.
4. Salt each block's index side (`resident` rows) and probe side (`visitor` rows) into stripes of bounded size. Each
   tile pairs one stripe from each side, applies the length, positional and suffix filters, and verifies the remaining
   candidates. Each pair is compared in only one tile.

Links are aggregated within each tile and never materialized as rows. When only connected components are needed, each
large group of near duplicates is first connected as a dense cluster (see `offerloom.llm.crowds`) and assigned dedicated
blocks that only classes outside the cluster probe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from offerloom.functions.joins import broadcast_if_small, skew_join, spread
from offerloom.functions.lineage import materialize
from offerloom.functions.ranking import top_n_per_group
from offerloom.llm.crowds import find_dense_clusters
from offerloom.llm.links import LINK_STATS_SCHEMA, LinkAccumulator, with_components
from offerloom.llm.rare_first import map_frequency_ordered_shingles
from offerloom.llm.selection import semi_join, anti_join, unique_column_name
from offerloom.llm.text.ragged import RaggedArray, concat_ranges

SET_SCHEMA = "id bigint, n_shingles bigint, key binary, tokens array<bigint>, n_probed bigint, n_indexed bigint"

# Minimum weight of a set in a stripe, since even a small set costs one iteration of the probe loop.
MIN_SET_WEIGHT = 256
# More stripes mean more replication, so stripes only shrink to keep cores busy, down to this fraction of full size.
MIN_SALT_BUCKET_SHARE = 1 / 8
TILES_PER_CORE = 4
SUFFIX_PARTS = 8


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity criteria and task sizes for the join. Task sizes do not affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = 8 << 20
    stripe_tokens: int = 1 << 21

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def smallest_stripe(self) -> float:
        return MIN_SALT_BUCKET_SHARE * self.stripe_tokens


def jaccard_groups(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Group the rows of `docs` (`doc_id`, `text`) into connected components of near duplicates.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` and `n_links`. `component_id` is the
    lowest id in the component, and `n_links` is the number of other rows linked directly.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by hash. A text shorter than
    the shingle size forms a single shingle. Null and blank texts have no links. Rows with a null id have no links and a
    null component. Repeated rows are treated as ordinary duplicates. Other columns are ignored, and empty input gives
    empty output.
    """
    return _self_join(docs, join, count_links=True)


def jaccard_components(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Like `jaccard_groups` but without `n_links`, which avoids comparing all pairs in large near-duplicate groups."""
    return _self_join(docs, join, count_links=False)


def remove_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each connected component, preserving all columns.

    All rows with a null id are kept. Among rows that share an id, the one whose text sorts first is kept.
    """
    by_id = jaccard_components(docs, join).where("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats = by_id.agg(
        count("*").alias("n_rows"), expr("min(component_id) = doc_id AS leads")
    )
    id_stats = materialize(id_stats.where("n_rows > 1 OR NOT leads"))
    unique_docs = anti_join(docs, col("doc_id"), id_stats.select("doc_id"))
    repeated_ids = id_stats.where("leads").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    first_per_id = top_n_per_group(
        semi_join(docs, col("doc_id"), repeated_ids),
        ["doc_id"],
        [asc_nulls_last("text")],
        1,
        rank_col,
    )
    return unique_docs.union(first_per_id.drop(rank_col))


def _self_join(
    docs: DataFrame, join: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    sets = materialize(
        map_frequency_ordered_shingles(
            docs,
            join.shingle_words,
            join.block_bytes,
            partial(_build_prefix_rows, join),
            SET_SCHEMA,
        )
    )
    classes = materialize(
        sets.where("key IS NOT NULL")
        .groupBy(*sets.drop("id").columns)
        .agg(F.min("id").alias("id"), count("*").alias("n_members"))
    )
    postings = _postings(classes)
    home_tokens = _assign_home_tokens(postings)
    clusters = (
        None
        if count_links
        else find_dense_clusters(
            classes, postings, home_tokens, join.ratio, join.smallest_stripe
        )
    )
    placements = _assign_blocks(postings, home_tokens, clusters, join)
    tile_keys = ["block", "resident_stripe", "visitor_stripe"]
    tiles = spread(
        _into_tiles(classes, placements, join.stripe_tokens), *tile_keys
    ).groupBy(*tile_keys)
    link_stats = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, join), LINK_STATS_SCHEMA
    )
    if clusters is not None:
        link_stats = link_stats.unionByName(
            clusters.selectExpr("key", "id", "crowd AS root_id", "0L AS n_links")
        )
    components = with_components(
        sets.select("id", "n_shingles", "key"), classes, link_stats
    )
    return components.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    )


def _min_overlap(ratio: tuple[int, int], total_size: np.ndarray) -> np.ndarray:
    """Return the minimum number of shingles two sets must share to be linked, given the sum of their sizes."""
    return -(-ratio[0] * total_size // sum(ratio))


def _build_prefix_rows(
    join: JaccardJoinConfig, docs: pa.Table, shingles: RaggedArray, tokens: RaggedArray
) -> pa.Table:
    """Build `SET_SCHEMA` rows with the probe and index prefix lengths. Only sets that may link get a class key."""
    sizes, (numerator, denominator) = shingles.lengths, join.ratio
    n_probed = tokens.lengths + (-numerator * sizes // denominator) + 1
    n_indexed = (tokens.lengths - _min_overlap(join.ratio, 2 * sizes) + 1).clip(min=0)
    may_link = (sizes > 0) & (n_probed > 0) & docs["doc_id"].is_valid().to_numpy()
    keys = [None] * len(docs)
    for row in np.flatnonzero(may_link):
        # Sets with the same size and tokens have the same links, and link to each other if they are indexed.
        keys[row] = xxh3_128_digest(
            (tokens if n_indexed[row] else shingles).row(row), seed=int(sizes[row])
        )
    return pa.table(
        {
            "id": docs["doc_id"],
            "n_shingles": sizes,
            "key": pa.array(keys, pa.binary()),
            "tokens": tokens.where(np.repeat(may_link, tokens.lengths)).to_arrow(),
            "n_probed": n_probed,
            "n_indexed": n_indexed,
        }
    )


def _postings(classes: DataFrame) -> DataFrame:
    """Explode the probe prefixes into one row per `token` that can produce a link.

    `n_left` is the number of tokens remaining in the set, including this one. `demand` is the number of probe prefixes
    that contain the token.
    """
    token_exprs = (
        "size(tokens) AS n_tokens",
        "posexplode(slice(tokens, 1, n_probed)) AS (place, token)",
    )
    postings = classes.selectExpr(
        "key", "n_shingles", "n_indexed", *token_exprs
    ).selectExpr(
        "key",
        "n_shingles",
        "token",
        "n_tokens - place AS n_left",
        "place < n_indexed AS indexed",
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("demand"), bool_or("indexed").alias("findable")
    )
    return materialize(
        skew_join(
            postings,
            token_stats.where("demand > 1 AND findable").drop("findable"),
            "token",
        )
    )


def _assign_home_tokens(postings: DataFrame) -> DataFrame:
    """Assign each class its most frequently probed index token as its `home`.

    `typicality` is the total `demand` of the class's index tokens divided by its set size.
    """
    by_class = postings.where("indexed").groupBy("key", "n_shingles")
    home_token = expr("max(struct(demand, token)).token")
    typicality = expr("sum(demand) / n_shingles")
    return materialize(
        by_class.agg(home_token.alias("home"), typicality.alias("typicality")).select(
            "*", _set_weight()
        )
    )


def _set_weight() -> Column:
    return greatest("n_shingles", lit(MIN_SET_WEIGHT)).alias("weight")


def _assign_blocks(
    postings: DataFrame,
    home_tokens: DataFrame,
    clusters: DataFrame | None,
    join: JaccardJoinConfig,
) -> DataFrame:
    """Return the `block` each class is indexed in (`resident` is true) and the blocks it probes, with its `weight`."""
    # Blocks average half the minimum stripe size, so only blocks that hold large groups need to be split.
    n_blocks = math.ceil(
        2 * (home_tokens.agg(F.sum("weight")).first()[0] or 1) / join.smallest_stripe
    )
    index_side = home_tokens.select(
        "key", "n_shingles", pmod(xxhash64("home"), n_blocks).alias("block")
    )
    if clusters is None:
        hits = skew_join(postings, _build_block_index(postings, index_side), "token")
    else:
        index_side = materialize(
            _with_cluster_blocks(index_side, clusters, join.stripe_tokens)
        )
        hits = _probe_outside_own_cluster(
            postings,
            materialize(_build_block_index(postings, index_side, "crowd")),
            clusters,
        )
    numerator, denominator = join.ratio
    probe_side = (
        hits.where(
            f"smallest <= n_shingles AND {denominator} * largest >= {numerator} * n_shingles"
        )
        .where(
            f"{numerator + denominator}L * n_left >= {numerator} * (n_shingles + smallest)"
        )
        .select("key", "block", lit(False).alias("resident"), _set_weight())
        .distinct()
    )
    return materialize(
        index_side.select(
            "key", "block", lit(True).alias("resident"), _set_weight()
        ).union(probe_side)
    )


def _build_block_index(
    postings: DataFrame, index_side: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Return the `smallest` and `largest` size, per `token` and `block`, of the sets indexed under that token."""
    return (
        postings.where("indexed")
        .join(index_side.drop("n_shingles"), "key")
        .groupBy("token", "block", *extra_group_cols)
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
    )


def _with_cluster_blocks(
    index_side: DataFrame, clusters: DataFrame, stripe_tokens: int
) -> DataFrame:
    """Add the cluster id (`crowd`) and hash-partition each cluster into dedicated blocks with negative ids.

    Members from different home blocks stay separate, so a probe that only hits the edge of a cluster does not have to
    be compared with its core.
    """
    labeled = index_side.join(broadcast_if_small(clusters.drop("id")), "key", "left")
    n_parts = ceil(2 * F.sum(_set_weight()) / stripe_tokens).alias("n_parts")
    part_counts = (
        labeled.where("crowd IS NOT NULL").groupBy("crowd", "block").agg(n_parts)
    )
    cluster_block = (
        "~shiftrightunsigned(xxhash64(crowd, block, pmod(hash(key), n_parts)), 1)"
    )
    return skew_join(labeled, part_counts, ["crowd", "block"], "left").selectExpr(
        "key",
        "n_shingles",
        "crowd",
        f"if(crowd IS NULL, block, {cluster_block}) AS block",
    )


def _probe_outside_own_cluster(
    postings: DataFrame, index: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Join postings to the block index, excluding the blocks of each class's own cluster.

    The join runs at cluster level first, so that members never fan out to all the blocks of their own cluster.
    """
    cluster_tokens = materialize(
        index.where("crowd IS NOT NULL").select("token", "crowd").distinct()
    )
    cluster_probes = skew_join(postings, broadcast_if_small(cluster_tokens), "token")
    external_probes = cluster_probes.join(
        broadcast_if_small(clusters.drop("id")), ["key", "crowd"], "left_anti"
    )
    cluster_hits = skew_join(
        external_probes, index.where("crowd IS NOT NULL"), ["token", "crowd"]
    )
    return skew_join(postings, index.where("crowd IS NULL"), "token").unionByName(
        cluster_hits
    )


def _into_tiles(
    classes: DataFrame, placements: DataFrame, stripe_tokens: int
) -> DataFrame:
    """Salt each placed class into one stripe on its own side and replicate it to every stripe on the other side."""
    side_filters = {"resident": "resident", "visitor": "NOT resident"}
    stripes_for_parallelism = math.isqrt(
        TILES_PER_CORE * classes.sparkSession.sparkContext.defaultParallelism
    )

    def count_stripes(condition: str) -> Column:
        full_stripes = expr(f"sum(if({condition}, weight, 0))") / stripe_tokens
        # Dense clusters (negative block ids) already span enough blocks to keep the cores busy.
        target_stripes = when(col("block") >= 0, stripes_for_parallelism).otherwise(1)
        return ceil(
            greatest(
                full_stripes,
                least(full_stripes / MIN_SALT_BUCKET_SHARE, target_stripes),
            )
        )

    stripe_counts = (
        count_stripes(condition).alias(f"{side}_stripes")
        for side, condition in side_filters.items()
    )
    skewed_blocks = (
        placements.groupBy("block")
        .agg(*stripe_counts)
        .where("resident_stripes * visitor_stripes > 1")
    )
    placed_classes = classes.join(broadcast_if_small(placements), "key")
    tiles = skew_join(
        placed_classes, broadcast_if_small(materialize(skewed_blocks)), "block", "left"
    )
    for side, condition in side_filters.items():
        n_stripes = f"coalesce({side}_stripes, 1)"
        stripe_ids = f"if({condition}, array(pmod(xxhash64(key), {n_stripes})), sequence(0L, {n_stripes} - 1))"
        tiles = tiles.withColumn(f"{side}_stripe", explode(expr(stripe_ids))).drop(
            f"{side}_stripes"
        )
    return tiles.drop("weight")


def _find_tile_links(tile: pa.Table, join: JaccardJoinConfig) -> pa.Table:
    accumulator = LinkAccumulator(tile)
    index = PrefixIndex(tile, join.ratio)
    for probe_row in np.flatnonzero(~tile["resident"].to_numpy()):
        if len(matches := index.partners(probe_row)):
            accumulator.add(np.full(len(matches), probe_row), matches)
    return accumulator.to_arrow()


class PrefixIndex:
    """The token sets of one tile, with an inverted index over the index prefixes of its index-side rows."""

    def __init__(self, tile: pa.Table, ratio: tuple[int, int]) -> None:
        self._ratio = ratio
        self._sizes = tile["n_shingles"].to_numpy()
        self._n_probed = tile["n_probed"].to_numpy()
        # Order sets by (size, key). A set only matches earlier sets, so each pair is verified once.
        key_ranks = pc.rank(tile["key"], tiebreaker="dense").to_numpy().astype(np.int64)
        self._order = self._sizes * (len(tile) + 1) + key_ranks
        tokens = RaggedArray.from_arrow(tile["tokens"])
        vocabulary, token_ids = np.unique(tokens.values, return_inverse=True)
        self._sets = tokens.holding(token_ids)
        self._owners = tokens.owners
        self._ascending = self._owners * len(vocabulary) + token_ids
        self._in_visitor = np.zeros(len(vocabulary), bool)
        indexed = concat_ranges(
            tokens.offsets[:-1],
            tile["n_indexed"].to_numpy() * tile["resident"].to_numpy(),
        )
        posting_counts = np.bincount(token_ids[indexed], minlength=len(vocabulary))
        self._postings = RaggedArray.of_lengths(
            indexed[np.argsort(token_ids[indexed])], posting_counts
        )

    def partners(self, visitor: int) -> np.ndarray:
        """Return the indices of the index-side rows that match probe row `visitor` and precede it by (size, key)."""
        probe, size, (numerator, denominator) = (
            self._sets.row(visitor),
            self._sizes[visitor],
            self._ratio,
        )
        hits = self._postings.take(probe[: self._n_probed[visitor]])
        others, first_hit = np.unique(self._owners[hits.values], return_index=True)
        probe_start = hits.owners[first_hit]
        other_start = hits.values[first_hit]
        min_overlap = _min_overlap(self._ratio, size + self._sizes[others])
        passes_length = (self._order[others] < self._order[visitor]) & (
            denominator * self._sizes[others] >= numerator * size
        )
        passes_position = (
            np.minimum(
                len(probe) - probe_start, self._sets.offsets[others + 1] - other_start
            )
            >= min_overlap
        )
        idx = np.flatnonzero(passes_length & passes_position)
        if len(idx):
            idx = idx[
                self._suffix_bounds(
                    probe, others[idx], probe_start[idx], other_start[idx]
                )
                >= min_overlap[idx]
            ]
            idx = idx[self._overlaps(probe, others[idx]) >= min_overlap[idx]]
        return others[idx]

    def _suffix_bounds(
        self,
        probe: np.ndarray,
        others: np.ndarray,
        probe_start: np.ndarray,
        other_start: np.ndarray,
    ) -> np.ndarray:
        """Return the suffix filter's upper bound on the overlap between `probe` and each of `others`.

        Starting from their first common token, both sets are split at the same pivot tokens. The overlap within each
        part is at most the size of its smaller side.
        """
        probe_splits = np.arange(SUFFIX_PARTS + 1) * len(probe) // SUFFIX_PARTS
        pivots = np.append(probe[probe_splits[:-1]], probe[-1] + 1)
        other_splits = np.searchsorted(
            self._ascending, others[:, None] * len(self._in_visitor) + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, probe_start[:, None]))
        return np.minimum(
            probe_part_sizes, np.diff(np.maximum(other_splits, other_start[:, None]))
        ).sum(axis=1)

    def _overlaps(self, probe: np.ndarray, others: np.ndarray) -> np.ndarray:
        other_sets = self._sets.take(others)
        self._in_visitor[probe] = True
        overlaps = other_sets.holding(self._in_visitor[other_sets.values]).sums()
        self._in_visitor[probe] = False
        return overlaps
