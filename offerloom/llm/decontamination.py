"""Detect benchmark contamination in training documents using size-partitioned MinHash containment search.

An item has leaked into a document if the document contains at least a `threshold` fraction of the item's word shingles.
MinHash estimates Jaccard similarity, which tends to zero as the document grows. Items are therefore partitioned by
size, as in Zhu et al., "LSH Ensemble" (2016), and each partition is compared against windows of the document's shingles
that are no larger than the partition's items.

For one hash function and a leaked item with q shingles, the item's minimum shingle is in the document with probability
at least `threshold`. If so, it is also the minimum of its window of w shingles with probability at least
q / (q + w - 1). This bound is independent of document length and of where the matching shingles occur. It determines,
per partition, how many hash functions must match for an item to become a candidate. Each candidate is then verified
against the full document.

Items shorter than one shingle are matched exactly against the document's n-grams of the same length.

The index is shipped to the executors, so documents are never shuffled. If the benchmark is too large for that, it stays
a DataFrame and a join is used instead. Documents are still sketched only once, and their MinHash values are prefiltered
with a Bloom filter of the items' values before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    xxhash64,
)

from offerloom.functions.joins import skew_join, tiled_join
from offerloom.functions.lineage import materialize
from offerloom.functions.measures import write_with_metrics
from offerloom.llm.bloom import DuplicateFilter, build_membership_filter
from offerloom.llm.selection import semi_join, anti_join, row_key
from offerloom.llm.text.columns import per_text, sanitize_utf8
from offerloom.llm.text.ragged import RaggedArray, concat_ranges
from offerloom.llm.text.words import (
    TokenizedTexts,
    chunk_slices,
    plain_words,
    find_in_sorted,
    mix_hash64,
)

LEAK_SCHEMA = "doc_id bigint, item_id bigint, n_shared bigint, n_item_shingles bigint, containment double"
SIGNATURE_SCHEMA = (
    "item_id bigint, window bigint, length bigint, needed bigint, shingles array<bigint>, tokens array<bigint>, "
    "hashes binary"
)

# Size of each index's prefilter, which rejects most windows by the low bits of their hash before the binary search.
PREFILTER_BYTES = 1 << 22


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and search parameters for leak detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 64
    miss_probability: float = 1e-9  # maximum false negative probability per leak
    index_bytes: int = (
        16 << 20
    )  # maximum size of item texts and signatures to ship as an in-memory index

    @property
    def multipliers(self) -> np.ndarray:
        """The odd multiplier that each hash function applies to a shingle hash."""
        return mix_hash64(np.arange(self.n_hashes)).astype(np.uint32) | np.uint32(1)

    def agreements_needed(self, window: int) -> int:
        """Return the number of hash matches required for a candidate with at least `window` shingles.

        A leaked item falls below this count with probability at most `miss_probability`.
        """
        p_match = self.threshold * window / (2 * window - 1)
        p_miss = 0.0
        for count in range(self.n_hashes + 1):
            p_miss += (
                math.comb(self.n_hashes, count)
                * p_match**count
                * (1 - p_match) ** (self.n_hashes - count)
            )
            if p_miss > self.miss_probability:
                break
        return count

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if (1 - self.threshold / 2) ** self.n_hashes > self.miss_probability:
            raise ValueError(
                f"{self.n_hashes} hash functions are too few for this threshold and miss probability"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return a `LEAK_SCHEMA` row for each document row (`doc_id`, `text`) and item (`item_id`, `text`) leaked into it.

    Words are runs of letters and digits, so matching ignores case, punctuation and line breaks. An item shorter than
    one shingle is treated as a single shingle and matches any document that contains its words consecutively. Null and
    empty texts never match, null ids are passed through, and duplicate items count once. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), sanitize_utf8())
    items_df = (
        benchmark_df.select(col("item_id").cast("bigint"), sanitize_utf8())
        .where("text != ''")
        .distinct()
    )
    items_df, metrics = write_with_metrics(
        items_df, n_bytes=F.sum(octet_length("text") + 4 * search.n_hashes)
    )
    if (metrics["n_bytes"] or 0) > search.index_bytes:
        return materialize(_search_by_joins(texts_df, items_df, search))
    return materialize(
        texts_df.mapInArrow(ItemIndex(items_df.toArrow(), search).leaks, LEAK_SCHEMA)
    )


def remove_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows of `docs_df` whose own text contains a leaked benchmark item, preserving all columns."""
    leaks_df = find_leaks(
        docs_df.select(row_key().alias("doc_id"), "text"), benchmark_df, search
    )
    return anti_join(docs_df, row_key(), leaks_df.select("doc_id"))


def _search_by_joins(
    texts_df: DataFrame, items_df: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Find leaks by joining on *tokens*: hashes of (size partition, hash function, MinHash value) or of short items."""
    raw_signatures_df = items_df.mapInArrow(
        partial(_compute_item_signatures, search), SIGNATURE_SCHEMA
    )
    signatures_df, metrics = write_with_metrics(
        raw_signatures_df.withColumn("item", monotonically_increasing_id()),
        windows=sort_array(collect_set("window")),
        lengths=collect_set("length"),
    )
    bloom_bits = texts_df.sparkSession.sparkContext.broadcast(
        build_membership_filter(signatures_df.select("hashes")).words
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            tokens = _sketch_texts(
                chunk["text"],
                DuplicateFilter(bloom_bits.value),
                metrics["windows"],
                metrics["lengths"],
                search,
            )
            yield chunk.drop_columns("text").append_column(
                "tokens", tokens.to_arrow()
            ).filter(tokens.lengths > 0)

    content_hash = xxhash64("text")
    keyed_df = texts_df.select("doc_id", content_hash.alias("content"), "text")
    raw_sketches_df = keyed_df.mapInArrow(
        sketch_batches, "doc_id bigint, content bigint, tokens array<bigint>"
    )
    sketches_df = materialize(
        raw_sketches_df.withColumn("row", monotonically_increasing_id())
    )
    doc_cols = ["row", "doc_id", "content"]
    token = explode("tokens").alias("token")
    matches_df = tiled_join(
        sketches_df.select(*doc_cols, token),
        signatures_df.select("item", "needed", token),
        "token",
    )
    pairs_df = (
        matches_df.groupBy(*doc_cols, "item", "needed")
        .count()
        .where("count >= needed")
        .drop("needed", "count")
    )
    candidates_df = materialize(
        skew_join(
            pairs_df,
            signatures_df.select("item", "item_id", "length", "shingles"),
            "item",
        )
    )

    to_verify_df = candidates_df.where("length IS NULL")
    shingles = per_text(
        "text",
        lambda texts: _shingle_sets(plain_words(texts), search).to_arrow(),
        "array<bigint>",
    )
    doc_shingles_df = semi_join(
        texts_df, content_hash, to_verify_df.select("content")
    ).select(content_hash.alias("content"), explode(shingles))
    item_shingles_df = to_verify_df.selectExpr(
        *doc_cols,
        "item",
        "item_id",
        "bigint(size(shingles)) AS size",
        "explode(shingles)",
    )
    shared_by_pair = item_shingles_df.join(
        doc_shingles_df, doc_shingles_df.columns, "left_semi"
    ).groupBy("row", "doc_id", "item", "item_id", "size")
    containment_df = shared_by_pair.count().selectExpr(
        "doc_id",
        "item_id",
        "count AS n_shared",
        "size AS n_item_shingles",
        "count / size AS containment",
    )
    short_leaks_df = candidates_df.where("length IS NOT NULL").selectExpr(
        "doc_id", "item_id", "1L", "1L", "1D"
    )
    return containment_df.where(col("containment") >= search.threshold).union(
        short_leaks_df
    )


def _shingle_sets(words: TokenizedTexts, search: LeakSearchConfig) -> RaggedArray:
    sets = words.shingles(search.shingle_words).as_sets()
    return sets.holding(sets.values.view(np.int64))


def _hash_tokens(
    window: int | np.ndarray, hash_index: int, minhashes: np.ndarray
) -> np.ndarray:
    return mix_hash64(mix_hash64(np.atleast_1d(window * 1024 + hash_index)) ^ minhashes)


def _compute_item_signatures(
    search: LeakSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `SIGNATURE_SCHEMA` batches. Short items set `length` (in words); the rest set their partition's `window`."""
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        words = plain_words(chunk["text"])
        item_rows = np.flatnonzero(words.texts.lengths)
        shingles = _shingle_sets(words, search).take(item_rows)
        lengths = words.texts.lengths[item_rows]
        is_short, windows = lengths < search.shingle_words, 1 << np.log2(
            shingles.lengths
        ).astype(np.int64)
        base_hashes, starts = shingles.values.astype(np.uint32), shingles.offsets[:-1]
        minhashes = (
            np.minimum.reduceat(base_hashes * multiplier, starts)
            for multiplier in search.multipliers
        )
        matrix = np.column_stack(
            [
                _hash_tokens(windows, hash_index, values)
                for hash_index, values in enumerate(minhashes)
            ]
        )
        matrix[is_short] = shingles.values[starts[is_short], None].view(np.uint64)
        tokens = RaggedArray.of_lengths(
            matrix.view(np.int64).ravel(), np.full(len(matrix), search.n_hashes)
        ).as_sets()
        min_matches = {
            window: search.agreements_needed(window) for window in set(windows.tolist())
        }
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(item_rows),
                "window": pa.array(windows, mask=is_short),
                "length": pa.array(lengths, mask=~is_short),
                "needed": np.where(
                    is_short, 1, [min_matches[window] for window in windows]
                ).astype(np.int64),
                "shingles": shingles.to_arrow(),
                "tokens": tokens.to_arrow(),
                "hashes": tokens.to_binary(),
            }
        )


def _sketch_texts(
    texts: pa.Array,
    bloom_filter: DuplicateFilter,
    windows: list[int],
    lengths: list[int],
    search: LeakSearchConfig,
) -> RaggedArray:
    """Return each text's distinct tokens that pass the Bloom filter."""
    words, tokens, doc_rows = (
        plain_words(texts),
        [np.zeros(0, np.uint64)],
        [np.zeros(0, int)],
    )

    def append_filtered(new_tokens: np.ndarray, new_doc_rows: np.ndarray) -> None:
        mask = bloom_filter.suspects(new_tokens)
        tokens.append(new_tokens[mask])
        doc_rows.append(new_doc_rows[mask])

    for ngrams in map(words.shingles, lengths):
        append_filtered(ngrams.values, ngrams.owners)
    if windows:
        shingle_windows = _ShingleWindows(_shingle_sets(words, search), windows)
        for hash_index, multiplier in enumerate(search.multipliers):
            for window, (minhashes, window_doc_rows) in zip(
                windows, shingle_windows.minima(multiplier)
            ):
                append_filtered(
                    _hash_tokens(window, hash_index, minhashes), window_doc_rows
                )
    doc_rows = np.concatenate(doc_rows)
    tokens_by_doc = np.concatenate(tokens).view(np.int64)[np.argsort(doc_rows)]
    return RaggedArray.of_lengths(
        tokens_by_doc, np.bincount(doc_rows, minlength=len(texts))
    ).as_sets()


class SizePartition(NamedTuple):
    """Index of the items whose shingle count is in the range [`window`, 2 * `window`).

    Row h of `minima` holds their sorted MinHash values for hash function h, and row h of `items` holds the
    corresponding item indices.
    """

    window: int
    agreements_needed: int
    minima: np.ndarray
    items: np.ndarray


class ShortItems(NamedTuple):
    """Exact-match index of `length`-word items shorter than a shingle: sorted `hashes` and the `items` for each hash."""

    length: int
    hashes: np.ndarray
    items: RaggedArray


class ItemIndex:
    """In-memory index of the shingles and MinHash signatures of benchmark items."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig) -> None:
        self._search = search
        self._ids = items["item_id"].combine_chunks()
        words = plain_words(items["text"].combine_chunks())
        self._shingles = words.shingles(search.shingle_words).as_sets()
        self._multipliers = search.multipliers
        self._screen = np.zeros(PREFILTER_BYTES, bool)
        self._partitions = []
        self._short_items = []
        for length in range(1, search.shingle_words):
            if len(item_rows := np.flatnonzero(words.texts.lengths == length)):
                shingles = self._shingles.take(item_rows).values
                hashes, counts = np.unique(shingles, return_counts=True)
                items_by_hash = RaggedArray.of_lengths(
                    item_rows[np.argsort(shingles)], counts
                )
                self._short_items.append(ShortItems(length, hashes, items_by_hash))
        sizes = np.where(
            words.texts.lengths >= search.shingle_words, self._shingles.lengths, 0
        )
        for window in sorted(
            {1 << (size.bit_length() - 1) for size in sizes.tolist() if size}
        ):
            item_rows = np.flatnonzero((sizes >= window) & (sizes < 2 * window)).astype(
                np.int32
            )
            shingles = self._shingles.take(item_rows)
            base_hashes = shingles.values.astype(np.uint32)
            minhashes = np.stack(
                [
                    np.minimum.reduceat(base_hashes * m, shingles.offsets[:-1])
                    for m in self._multipliers
                ]
            )
            self._screen[minhashes % PREFILTER_BYTES] = True
            min_matches = search.agreements_needed(window)
            self._partitions.append(
                SizePartition(
                    window,
                    min_matches,
                    np.sort(minhashes),
                    item_rows[np.argsort(minhashes)],
                )
            )

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified leaks found in batches of documents."""
        sizes = self._shingles.lengths
        for batch in batches if self._partitions or self._short_items else ():
            for rows in chunk_slices(batch["text"]):
                words = plain_words(batch["text"][rows])
                yield from self._short_leaks(batch["doc_id"][rows], words)
                doc_shingles = words.shingles(self._search.shingle_words).as_sets()
                for doc_row, item_rows in (
                    self.candidates(doc_shingles) if self._partitions else ()
                ):
                    item_shingles = self._shingles.take(item_rows)
                    n_shared = item_shingles.where(
                        find_in_sorted(doc_shingles.row(doc_row), item_shingles.values)
                        >= 0
                    ).lengths
                    containment = n_shared / sizes[item_rows]
                    leaks = {
                        "doc_id": pa.repeat(
                            batch["doc_id"][rows.start + doc_row], len(item_rows)
                        ),
                        "item_id": self._ids.take(item_rows),
                        "n_shared": n_shared,
                        "n_item_shingles": sizes[item_rows],
                        "containment": containment,
                    }
                    yield pa.record_batch(leaks).filter(
                        containment >= self._search.threshold
                    )

    def candidates(self, doc_shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for items with enough MinHash matches in the document's windows."""
        partition_matches = [[] for _ in self._partitions]
        windows = _ShingleWindows(
            doc_shingles, [partition.window for partition in self._partitions]
        )
        for hash_index, multiplier in enumerate(self._multipliers):
            for matches, partition, (minhashes, doc_rows) in zip(
                partition_matches, self._partitions, windows.minima(multiplier)
            ):
                hits = np.flatnonzero(
                    self._screen[minhashes & np.uint32(PREFILTER_BYTES - 1)]
                )
                start, end = (
                    np.searchsorted(partition.minima[hash_index], minhashes[hits], side)
                    for side in ("left", "right")
                )
                spans = np.stack(
                    [
                        doc_rows[hits],
                        start + hash_index * partition.items.shape[1],
                        end - start,
                    ],
                    axis=1,
                )
                matches.append(spans[end > start])
        for matches, partition in zip(partition_matches, self._partitions):
            spans = np.concatenate(matches)
            by_doc = RaggedArray.of_lengths(
                spans[np.argsort(spans[:, 0]), 1:], np.bincount(spans[:, 0])
            )
            for doc_row in np.flatnonzero(
                by_doc.lengths >= partition.agreements_needed
            ).tolist():
                item_rows, counts = np.unique(
                    partition.items.ravel()[concat_ranges(*by_doc.row(doc_row).T)],
                    return_counts=True,
                )
                if (is_candidate := counts >= partition.agreements_needed).any():
                    yield doc_row, item_rows[is_candidate]

    def _short_leaks(
        self, doc_ids: pa.Array, words: TokenizedTexts
    ) -> Iterator[pa.RecordBatch]:
        for length, hashes, items_by_hash in self._short_items:
            ngrams = words.shingles(length)
            positions = find_in_sorted(hashes, ngrams.values)
            matches = (
                ngrams.holding(positions)
                .where(positions >= 0)
                .as_sets()
                .expand(items_by_hash)
            )
            ones = np.ones(len(matches.values), np.int64)
            leaks = {
                "doc_id": doc_ids.take(matches.owners),
                "item_id": self._ids.take(matches.values),
                "n_shared": ones,
                "n_item_shingles": ones,
                "containment": ones.astype(float),
            }
            yield pa.record_batch(leaks)


class _ShingleWindows:
    """Document shingles grouped into tumbling windows of several widths, each a multiple of the previous width.

    Wider windows are built from narrower ones, so their minima are cheap to compute. A document's last window is padded
    by repeating its last element, which does not affect the minimum.
    """

    def __init__(self, doc_shingles: RaggedArray, widths: list[int]) -> None:
        self._levels = []
        children, child_width = doc_shingles, 1
        for width in widths:
            fan_in = width // child_width
            counts = -(-children.lengths // fan_in)
            doc_rows = np.repeat(np.arange(doc_shingles.n_rows), counts)
            starts = children.offsets[doc_rows] + fan_in * concat_ranges(
                np.zeros_like(counts), counts
            )
            steps = np.arange(min(fan_in, children.lengths.max(initial=1)))[:, None]
            self._levels.append(
                (
                    np.minimum(starts + steps, children.offsets[doc_rows + 1] - 1),
                    doc_rows,
                )
            )
            children = RaggedArray.of_lengths(doc_rows, counts)
            child_width = width
        self._seeds = doc_shingles.values.astype(np.uint32)[self._levels[0][0]]

    def minima(self, multiplier: np.uint32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per width, each window's MinHash value for one hash function and each window's document index."""
        minhashes = None
        for child_indices, doc_rows in self._levels:
            minhashes = (
                self._seeds * multiplier
                if minhashes is None
                else minhashes[child_indices]
            ).min(axis=0)
            yield minhashes, doc_rows
