"""Candidate duplicate detection with two Bloom filters: one for hashes seen once and one for hashes seen twice.

Both are blocked Bloom filters (Putze, Sanders and Singler, 2007): each hash sets one of 4,096 fixed bit patterns in a
single word. They are split into shards of bounded size, so they scale with the data and no task holds more than one
shard. Per-task filters would be very sparse, so each task instead shuffles lists of the *slots* (word index and
pattern packed into four bytes) that it has seen once or twice. Even a hot hash that occurs in a third of all rows
therefore costs only eight bytes per task.

Only the seen-twice filter is queried, in one of two ways. If it is small, it is collected and sent to the executors as
a `DuplicateFilter`. Alternatively, `find_candidate_duplicates` works at any size by probing each shard with the slot
lists that it was built from.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length, shiftright

from offerloom.functions.lineage import new_folder
from offerloom.functions.measures import write_with_metrics
from offerloom.llm.text.ragged import RaggedArray
from offerloom.llm.text.words import mix_hash64
from offerloom.sources.buckets import BucketSpec

PATTERN_BITS, WORD_BITS = 12, 20
BITS_PER_PATTERN = 5
# This load factor gives a false positive rate of about 1 in 200.
HASHES_PER_WORD = 4
# Default capacity of the seen-twice filter, as a fraction of all hashes.
EXPECTED_DUPLICATE_RATIO = 0.25
MAX_FILTER_BYTES = 64 << 20
HASHES_AT_ONCE = 1 << 21
# Rows are staged in blocks of at most 2 ^ BLOCK_BITS rows while the shards are probed.
BLOCK_BITS = 19

_SLOT_LIST_SCHEMA = "shard int, slots binary"
_PATTERN_HASHES = mix_hash64(np.arange(1 << PATTERN_BITS))
PATTERNS = np.bitwise_or.reduce(
    [
        np.uint64(1) << (_PATTERN_HASHES >> 6 * bit) % 64
        for bit in range(BITS_PER_PATTERN)
    ]
)


class FilterSize(NamedTuple):
    """The shard count and the number of words per shard in the seen-once and seen-twice filters."""

    n_shards: int
    once_words: int
    twice_words: int

    @property
    def n_bytes(self) -> int:
        """Total size of the seen-twice filter in bytes."""
        return 8 * self.n_shards * self.twice_words

    def within(self, max_bytes: int) -> FilterSize:
        """Return a copy with the seen-twice filter capped at `max_bytes`, which only raises the false positive rate."""
        return self._replace(
            twice_words=max(1, min(self.twice_words, max_bytes // (8 * self.n_shards)))
        )


class DuplicateFilter(NamedTuple):
    """Bloom filter of the hashes seen at least twice, with one row of `words` per shard."""

    words: np.ndarray

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be duplicates. There are no false negatives."""
        n_shards, n_words = self.words.shape
        word_idx, masks = _word_indices_and_masks(hashes.astype(np.uint32), n_words)
        return self.words[_shard_ids(hashes, n_shards), word_idx] & masks == masks


def keep_first_two_occurrences(numbers: np.ndarray) -> np.ndarray:
    """Sort `numbers` in ascending order, keeping at most two occurrences of each value."""
    sorted_numbers = np.sort(numbers)
    return np.delete(
        sorted_numbers, 2 + np.flatnonzero(sorted_numbers[2:] == sorted_numbers[:-2])
    )


def materialize_and_size_filter(
    hashes_df: DataFrame, room: float = EXPECTED_DUPLICATE_RATIO
) -> tuple[DataFrame, FilterSize]:
    """Materialize the 64-bit values packed in the binary column `hashes` and compute the filter size they require."""
    materialized, metrics = write_with_metrics(
        hashes_df, n_bytes=F.sum(octet_length("hashes"))
    )
    n_words = max(1, math.ceil((metrics["n_bytes"] or 0) / 8 / HASHES_PER_WORD))
    n_shards = max(
        hashes_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_words / (1 << WORD_BITS)),
    )
    once_words = 1 << (math.ceil(n_words / n_shards) - 1).bit_length()
    return materialized, FilterSize(
        n_shards, once_words, max(1, int(room * once_words))
    )


def collect_filter(hashes_df: DataFrame, size: FilterSize) -> DuplicateFilter:
    """Build and collect the duplicate filter for materialized `hashes`. The caller must check its size first."""
    slot_lists = hashes_df.mapInArrow(
        partial(_partition_slots, size.n_shards), _SLOT_LIST_SCHEMA
    )
    by_shard = slot_lists.repartitionById(size.n_shards, "shard").sortWithinPartitions(
        "shard"
    )
    words = np.zeros((size.n_shards, size.twice_words), np.uint64)
    for shard, shard_bytes in by_shard.mapInArrow(
        partial(_build_shard_filters, size), "shard int, words binary"
    ).collect():
        words[shard] = np.frombuffer(shard_bytes, np.uint64)
    return DuplicateFilter(words)


def build_duplicate_filter(
    hashes_df: DataFrame, room: float = EXPECTED_DUPLICATE_RATIO
) -> DuplicateFilter:
    """Build a duplicate filter for the binary column `hashes`, capped at `MAX_FILTER_BYTES`. Reads the input once."""
    materialized, size = materialize_and_size_filter(hashes_df, room)
    return collect_filter(materialized, size.within(MAX_FILTER_BYTES))


def build_membership_filter(hashes_df: DataFrame) -> DuplicateFilter:
    """Build a filter that matches every value in the binary column `hashes`."""
    return build_duplicate_filter(
        hashes_df.selectExpr("concat(hashes, hashes) AS hashes"), room=1 / 2
    )


def find_candidate_duplicates(df: DataFrame, size: FilterSize) -> DataFrame:
    """Return the rows whose binary `digest` may be a duplicate, without collecting the filter to the driver.

    The input is evaluated once and written in blocks by the tasks that produce it. Each block sends its slots to the
    shards, which return the candidate duplicates. The blocks are bucketed, so only the slot lists are shuffled, never
    the rows.
    """
    spark = df.sparkSession
    folder = new_folder(df.sparkSession, "blocks")
    bucket_spec = BucketSpec(
        "block",
        min(
            size.n_shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        ),
    )
    with_block_id = df.withColumn(
        "block", shiftright(monotonically_increasing_id(), BLOCK_BITS)
    )
    bucket_spec.write_in_place(with_block_id, folder)

    def build_probes(block: pa.Table) -> pa.Table:
        slot_lists = pa.table(
            _group_slots_by_shard(_digests_to_hashes(block), size.n_shards)
        )
        return slot_lists.append_column(
            "asker", pa.repeat(block["block"][0], slot_lists.num_rows)
        )

    def probe_shard(slot_lists: pa.Table) -> pa.Table:
        slots = RaggedArray.from_binary(slot_lists["slots"], np.uint32)
        chunks = np.split(
            slots.values, range(HASHES_AT_ONCE, len(slots.values), HASHES_AT_ONCE)
        )
        word_idx, masks = _word_indices_and_masks(slots.values, size.twice_words)
        hits = slots.where(
            build_shard_filter(chunks, size.once_words, size.twice_words)[word_idx]
            & masks
            == masks
        )
        return (
            slot_lists.drop_columns("slots")
            .append_column("slots", hits.to_binary())
            .filter(hits.lengths > 0)
        )

    def filter_candidates(block: pa.Table, slot_lists: pa.Table) -> pa.Table:
        slots = RaggedArray.from_binary(slot_lists["slots"], np.uint32)
        candidates = (
            slot_lists["shard"].to_numpy().astype(np.uint64)[slots.owners] << 32
            | slots.values
        )
        return block.drop_columns("block").filter(
            np.isin(
                _encode_shard_slots(_digests_to_hashes(block), size.n_shards),
                candidates,
            )
        )

    probe_df, staged_df = (
        bucket_spec.read(spark, folder, with_block_id.schema) for _ in range(2)
    )
    probes = (
        probe_df.select("block", "digest")
        .groupBy("block")
        .applyInArrow(build_probes, f"{_SLOT_LIST_SCHEMA}, asker bigint")
    )
    by_shard = probes.repartitionById(size.n_shards, "shard").groupBy("shard")
    matches = by_shard.applyInArrow(
        probe_shard, "shard int, asker bigint, slots binary"
    )
    return (
        staged_df.groupBy("block")
        .cogroup(matches.groupBy("asker"))
        .applyInArrow(filter_candidates, df.schema)
    )


def build_shard_filter(
    slot_lists: Iterable[np.ndarray], once_words: int, twice_words: int
) -> np.ndarray:
    """Insert slots into one shard's seen-once and seen-twice filters, and return the words of the latter."""
    seen_once = np.zeros(once_words, np.uint64)
    seen_twice = np.zeros(twice_words, np.uint64)
    for slot_list in slot_lists:
        slots, counts = np.unique(slot_list, return_counts=True)
        word_idx, masks = _word_indices_and_masks(slots, once_words)
        is_duplicate = (counts > 1) | (seen_once[word_idx] & masks == masks)
        np.bitwise_or.at(
            seen_twice, *_word_indices_and_masks(slots[is_duplicate], twice_words)
        )
        np.bitwise_or.at(seen_once, word_idx, masks)
    return seen_twice


def _shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> 32) % n_shards


def _word_indices_and_masks(
    slots: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return (slots >> PATTERN_BITS) % n_words, PATTERNS[slots % len(PATTERNS)]


def _encode_shard_slots(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each hash's shard id and slot into a single 64-bit integer."""
    return _shard_ids(hashes, n_shards) << 32 | hashes.astype(np.uint32)


def _digests_to_hashes(block: pa.Table) -> np.ndarray:
    return RaggedArray.from_binary(
        pc.binary_slice(block["digest"], 0, 8), np.uint64
    ).values


def _group_slots_by_shard(hashes: np.ndarray, n_shards: int) -> pa.RecordBatch:
    encoded = keep_first_two_occurrences(_encode_shard_slots(hashes, n_shards))
    shards, counts = np.unique(encoded >> 32, return_counts=True)
    slots = RaggedArray.of_lengths(encoded.astype(np.uint32), counts)
    return pa.record_batch(
        {"shard": shards.astype(np.int32), "slots": slots.to_binary()}
    )


def _partition_slots(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrays = (
        np.frombuffer(packed.as_buffer(), np.uint64)
        for batch in batches
        for packed in batch["hashes"]
    )
    return (
        _group_slots_by_shard(hashes, n_shards) for hashes in _coalesce_arrays(arrays)
    )


def _build_shard_filters(
    size: FilterSize, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["slots"])
    )
    for shard, shard_rows in itertools.groupby(rows, itemgetter(0)):
        slot_lists = (
            np.frombuffer(slots.as_buffer(), np.uint32) for _, slots in shard_rows
        )
        words = build_shard_filter(slot_lists, size.once_words, size.twice_words)
        yield pa.record_batch({"shard": np.int32([shard]), "words": [words.tobytes()]})


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of roughly `HASHES_AT_ONCE` elements."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= HASHES_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
