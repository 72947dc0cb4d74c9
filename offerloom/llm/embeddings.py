"""Embedding near-duplicate detection: find all pairs at or above a cosine threshold, with a lossless int8 prefilter.

A unit vector u is quantized to integer codes q in [-127, 127], a scale s, and the norm e of its quantization error
u - s q. By the Cauchy-Schwarz inequality, the cosine similarity of two vectors is at most
s s' (q . q') + e + e' + e e'.

Identical vectors are deduplicated into equivalence classes. The classes are hash-partitioned into blocks, and each pair
of blocks is compared in one tile. The first pass shuffles only the codes, packed as one row per block, and finds the
vectors in each tile that belong to a pair whose upper bound reaches the threshold. The second pass shuffles the full
embeddings of those candidates only, and verifies the candidate pairs in double precision. Pairs are never materialized
as rows, and task memory is bounded by the block size. The number of tiles is quadratic in the number of distinct
vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from offerloom.functions.joins import spread
from offerloom.functions.lineage import materialize
from offerloom.llm.links import LINK_STATS_SCHEMA, LinkAccumulator, with_components
from offerloom.llm.text.ragged import RaggedArray

TILE_KEY_COLUMNS = ("width", "low_block", "high_block")
CANDIDATE_SCHEMA = "key binary, width int, low_block int, high_block int"
# Columns needed by the first pass. Each is packed into a single binary value per block.
PACKED_COLUMNS = ("key", "codes", "scale", "error")
MAX_QUANTIZED_VALUE = 127
MIN_BLOCK_ROWS = 1024
TILES_PER_CORE = 4

# Number of values a task processes per batch: dot products of codes, or vector components of the pairs to verify.
STEP_VALUES = 1 << 20

# Safety margin that exceeds the worst-case floating-point error in computing an upper bound.
BOUND_SLACK = 1e-6


def cluster_embeddings(
    embeddings_df: DataFrame, threshold: float = 0.95, block_values: int = 1 << 23
) -> DataFrame:
    """Cluster the rows of `embeddings_df` (`vec_id`, `embedding`) by cosine similarity.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` and `kept`. `n_links` counts the other rows
    with a similarity of at least `threshold`, `component_id` is the lowest id in the connected component, and `kept`
    is true for the row with that id.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. A row with a null id has no links and a null component, and is kept. Repeated rows are
    treated as ordinary duplicates. Other columns are ignored, and empty input gives empty output. Each block holds
    about `block_values` vector components.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"the threshold must be from -1 to 1, not {threshold}")
    is_valid = "id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest = "unhex(lpad(hex(xxhash64(1, embedding)), 16, '0') || lpad(hex(xxhash64(2, embedding)), 16, '0'))"
    members = embeddings_df.selectExpr("bigint(vec_id) AS id", "embedding").withColumn(
        "key", expr(f"if({is_valid}, {digest}, NULL)")
    )
    classes = materialize(
        members.where("key IS NOT NULL")
        .groupBy("key", "embedding")
        .agg(F.min("id").alias("id"), count("*").alias("n_members"))
        .withColumn(
            "coded",
            arrow_udf(quantize, "struct<codes: binary, scale: double, error: double>")(
                "embedding"
            ),
        )
        .selectExpr(
            "key", "id", "n_members", "embedding", "size(embedding) AS width", "coded.*"
        )
    )
    n_blocks = _choose_num_blocks(classes, block_values)
    blocks = classes.withColumn("block", pmod(xxhash64("key"), n_blocks).cast("int"))
    by_block = spread(
        blocks.select("width", "block", *PACKED_COLUMNS), "width", "block"
    ).groupBy("width", "block")
    packed = by_block.applyInArrow(
        _pack_block,
        f"width int, block int, {', '.join(f'{name} binary' for name in PACKED_COLUMNS)}",
    )
    quantized_tiles = packed.withColumn(
        "other", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).selectExpr(
        *packed.columns,
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )
    candidates = (
        spread(quantized_tiles, *TILE_KEY_COLUMNS)
        .groupBy(*TILE_KEY_COLUMNS)
        .applyInArrow(
            lambda tile: _filter_candidates(_unpack_tile(tile), threshold),
            CANDIDATE_SCHEMA,
        )
    )
    link_stats = (
        spread(candidates.join(blocks.drop("width"), "key"), *TILE_KEY_COLUMNS)
        .groupBy(*TILE_KEY_COLUMNS)
        .applyInArrow(lambda tile: _find_tile_links(tile, threshold), LINK_STATS_SCHEMA)
    )
    components = with_components(members.drop("embedding"), classes, link_stats)
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def quantize(embeddings: pa.Array) -> pa.Array:
    """Normalize and quantize each vector, returning its int8 `codes`, `scale` and quantization `error`."""
    normalized = _unit_vectors(embeddings)
    scales = (
        np.maximum.reduceat(np.abs(normalized.values), normalized.offsets[:-1])
        / MAX_QUANTIZED_VALUE
    )
    element_scales = np.repeat(scales, normalized.lengths)
    codes = np.rint(normalized.values / element_scales)
    errors = np.sqrt(
        normalized.holding((normalized.values - element_scales * codes) ** 2).sums()
    )
    return pa.StructArray.from_arrays(
        [normalized.holding(codes.astype(np.int8)).to_binary(), scales, errors],
        ["codes", "scale", "error"],
    )


def find_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for the pairs whose upper bound reaches the threshold. Each pair appears once."""
    width, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEY_COLUMNS)
    # Matrix multiplication is only fast in floating point, so pick a float type that represents these integers exactly.
    exact_dtype = (
        np.float32 if width * MAX_QUANTIZED_VALUE**2 <= 1 << 24 else np.float64
    )
    codes = RaggedArray.from_binary(tile["codes"], np.int8).values.reshape(-1, width)
    blocks, scales, errors = (
        tile[name].to_numpy() for name in ("block", "scale", "error")
    )
    left_rows = np.flatnonzero(blocks == low_block)
    right_rows = np.flatnonzero(blocks == high_block)
    if not len(right_rows):
        return
    right_codes = codes[right_rows].astype(exact_dtype)
    right_scales = scales[right_rows].astype(exact_dtype)
    # Minimum dot product per row, assuming the largest right-side error. One comparison then prunes nearly all pairs.
    cutoffs = (
        (threshold - 2 * BOUND_SLACK - errors - (1 + errors) * errors[right_rows].max())
        / scales
    ).astype(exact_dtype)
    batch_size = math.isqrt(STEP_VALUES)
    for left_start, right_start in itertools.product(
        range(0, len(left_rows), batch_size), range(0, len(right_rows), batch_size)
    ):
        if low_block == high_block and right_start < left_start:
            continue
        batch_rows = left_rows[left_start : left_start + batch_size]
        products = (
            codes[batch_rows].astype(exact_dtype)
            @ right_codes[right_start : right_start + batch_size].T
        )
        products *= right_scales[right_start : right_start + batch_size]
        row, column = np.divmod(
            np.flatnonzero(products >= cutoffs[batch_rows, None]), products.shape[1]
        )
        left = batch_rows[row]
        right = right_rows[right_start + column]
        upper_bounds = (
            scales[left] * products[row, column]
            + errors[left]
            + (1 + errors[left]) * errors[right]
        )
        is_candidate = (upper_bounds >= threshold - BOUND_SLACK) & (
            (left < right) | (low_block != high_block)
        )
        yield left[is_candidate], right[is_candidate]


def _choose_num_blocks(classes: DataFrame, block_values: int) -> int:
    """Return the smallest block count that fits in memory and keeps all cores busy.

    Fewer blocks are cheaper because each vector is replicated to one tile per block.
    """
    n_rows, n_values = classes.selectExpr("count(*)", "coalesce(sum(width), 1)").first()
    blocks_for_parallelism = math.isqrt(
        2 * TILES_PER_CORE * classes.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        math.ceil(n_values / block_values),
        min(math.ceil(n_rows / MIN_BLOCK_ROWS), blocks_for_parallelism),
    )


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> RaggedArray:
    vectors = _rescale_vectors(embeddings)
    return vectors.holding(
        vectors.values
        / np.repeat(np.sqrt(vectors.holding(vectors.values**2).sums()), vectors.lengths)
    )


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Cast to float64 and scale each vector by a power of two to avoid overflow and underflow when squaring."""
    vectors = RaggedArray.from_arrow(embeddings)
    values = vectors.values.astype(np.float64)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), vectors.offsets[:-1]))[1]
    return vectors.holding(np.ldexp(values, -np.repeat(exponents, vectors.lengths)))


def _pack_block(block: pa.Table) -> pa.Table:
    columns = {name: block[name].to_numpy() for name in PACKED_COLUMNS}
    packed = {
        name: [b"".join(values) if values.dtype == object else values.tobytes()]
        for name, values in columns.items()
    }
    return pa.table(
        {"width": block["width"][:1], "block": block["block"][:1], **packed}
    )


def _unpack_tile(tile: pa.Table) -> pa.Table:
    """Unpack the tile's blocks into one row per vector."""
    blocks = []
    for row in tile.to_pylist():
        columns = {name: np.frombuffer(row[name]) for name in ("scale", "error")}
        n_rows = len(columns["scale"])
        for name in ("key", "codes"):
            lengths = np.full(n_rows, len(row[name]) // n_rows)
            columns[name] = RaggedArray.of_lengths(
                np.frombuffer(row[name], np.uint8), lengths
            ).to_binary()
        blocks.append(
            pa.table(
                columns
                | {
                    name: np.full(n_rows, row[name], np.int32)
                    for name in ("block", *TILE_KEY_COLUMNS)
                }
            )
        )
    return pa.concat_tables(blocks)


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    is_candidate = np.zeros(len(tile), bool)
    for left, right in find_candidate_pairs(tile, threshold):
        is_candidate[left] = is_candidate[right] = True
    return tile.select(["key", *TILE_KEY_COLUMNS]).filter(is_candidate)


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    accumulator = LinkAccumulator(tile)
    vectors = np.empty((len(tile), tile["width"][0].as_py()))
    batch_size = max(1, STEP_VALUES // vectors.shape[1])
    for start in range(0, len(tile), batch_size):
        vectors[start : start + batch_size].flat = _rescale_vectors(
            tile["embedding"].slice(start, batch_size)
        ).values
    squared_norms = np.vecdot(vectors, vectors)
    for left_rows, right_rows in find_candidate_pairs(tile, threshold):
        for start in range(0, len(left_rows), batch_size):
            left = left_rows[start : start + batch_size]
            right = right_rows[start : start + batch_size]
            is_match = (
                np.vecdot(vectors[left], vectors[right])
                / np.sqrt(squared_norms[left] * squared_norms[right])
                >= threshold
            )
            accumulator.add(left[is_match], right[is_match])
    return accumulator.to_arrow()
