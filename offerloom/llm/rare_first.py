"""Sort each document's shingle set by global document frequency, rarest shingle first.

A corpus has about one shingle per word, so one row per shingle would shuffle many times the corpus size. Instead, texts
are hash-partitioned into blocks of bounded size, and a `DistributedCounter` gives each block the document frequencies
of its shingles.

A shared shingle is encoded as a *token*: its frequency class in the high bits, followed by 56 bits of its hash, so that
ascending token order is rarest first. Shingles unique to one document precede all tokens and can never match, so they
are only counted.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod

from offerloom.llm.frequencies import (
    MAX_FREQUENCY_CLASS,
    REQUEST_SCHEMA,
    DistributedCounter,
)
from offerloom.llm.selection import row_key
from offerloom.llm.text.columns import sanitize_utf8
from offerloom.llm.text.ragged import RaggedArray
from offerloom.llm.text.words import chunk_slices, spaced_words

MIN_BLOCK_BYTES = 1 << 20
BLOCKS_PER_CORE = 4
HASH_BITS = 63 - MAX_FREQUENCY_CLASS.bit_length()

# Maps a block of documents, all their shingles and their tokens to the output rows for that block.
SummarizeFn = Callable[[pa.Table, RaggedArray, RaggedArray], pa.Table]


def map_frequency_ordered_shingles(
    docs: DataFrame,
    shingle_words: int,
    block_bytes: int,
    summarize: SummarizeFn,
    schema: str,
) -> DataFrame:
    """Apply `summarize` to `docs` (`doc_id`, `text`) in blocks of about `block_bytes` of text."""
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_utf8())
    counter = DistributedCounter.of(_choose_num_blocks(texts, block_bytes))

    def build_count_requests(block: pa.Table) -> pa.Table:
        return counter.ask(
            block["block"][0].as_py(), _shingle_sets(block, shingle_words).values
        )

    def summarize_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        shingles = _shingle_sets(block, shingle_words)
        freq_classes = counter.classes(shingles.values, block_responses)
        shared = shingles.where(freq_classes > 0)
        hashes = (shared.values >> np.uint64(64 - HASH_BITS)).view(np.int64)
        tokens = shared.holding(
            freq_classes[freq_classes > 0].astype(np.int64) << HASH_BITS | hashes
        )
        return summarize(block, shingles, tokens.as_sets())

    # Both passes over the blocks reuse the same shuffle files.
    blocks = counter.grouped(
        texts.withColumn("block", pmod(row_key(), counter.n_blocks).cast("int")),
        "block",
    )
    responses = counter.answer(
        blocks.applyInArrow(build_count_requests, REQUEST_SCHEMA)
    )
    return blocks.cogroup(counter.grouped(responses, "asker")).applyInArrow(
        summarize_block, schema
    )


def _choose_num_blocks(texts: DataFrame, block_bytes: int) -> int:
    total_bytes = (
        texts.selectExpr("sum(16 + coalesce(octet_length(text), 0))").first()[0] or 1
    )
    target_parallelism = (
        BLOCKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(
        max(
            total_bytes / block_bytes,
            min(total_bytes / MIN_BLOCK_BYTES, target_parallelism),
        )
    )


def _shingle_sets(block: pa.Table, shingle_words: int) -> RaggedArray:
    texts = block["text"]
    chunks = [
        spaced_words(texts[rows].combine_chunks()).shingles(shingle_words).as_sets()
        for rows in chunk_slices(texts)
    ]
    return RaggedArray.of_lengths(
        np.concatenate([chunk.values for chunk in chunks]),
        np.concatenate([chunk.lengths for chunk in chunks]),
    )
