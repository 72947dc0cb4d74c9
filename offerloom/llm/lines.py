"""Line-level deduplication across documents, for content such as menus, licences and copied paragraphs.

Most lines are unique and are never shuffled. The first scan inserts all line hashes into the two Bloom filters from
`bloom`. The second scan emits only the candidate duplicates, each identified by the SHA-256 of its key. Spark then
computes exact document counts and picks the document that keeps each line, so a false positive costs one shuffled row
and does not affect the result. The third scan removes the lines.

The filters are sized to the corpus, so the false positive rate does not grow with it. If the second filter is too large
to broadcast, the second scan stores the digests of all lines, and the filter's shards determine which ones to shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from offerloom.functions.joins import lookup_table, skew_join
from offerloom.functions.lineage import materialize
from offerloom.llm.bloom import (
    MAX_FILTER_BYTES,
    DuplicateFilter,
    keep_first_two_occurrences,
    collect_filter,
    materialize_and_size_filter,
    find_candidate_duplicates,
)
from offerloom.llm.selection import unique_column_name, left_join_lookup
from offerloom.llm.text.columns import sanitize_utf8
from offerloom.llm.text.ragged import RaggedArray
from offerloom.llm.text.words import chunk_slices


@dataclass(frozen=True)
class LineDedupConfig:
    """Criteria for duplicate lines. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased."""

    min_chars: int = 40  # minimum key length, in code points
    min_documents: int = 2  # minimum number of distinct document ids
    keeper: Literal["first", "last"] = (
        "first"  # which document keeps the line, ordered by id
    )
    filter_bytes: int = (
        MAX_FILTER_BYTES  # maximum broadcast size; affects only the shuffle volume
    )

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.keeper not in ("first", "last"):
            raise ValueError(
                "a repeat needs at least two documents, and its keeper is the first or the last of them"
            )


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all rows and columns of `docs` (`doc_id`, `text`), with `text` deduplicated as in `deduplicate_lines`."""
    annotated_df, dropped = _with_dropped_lines(docs, rule)
    return annotated_df.withColumn("text", _deduplicated_text(dropped)).drop(dropped)


def deduplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and `n_dropped` for each row of `docs`.

    Lines are split on line feeds. Every occurrence of a duplicate key is removed, except in the document chosen by
    `rule.keeper`; other lines are unchanged. A null or empty text counts as one empty line and is unchanged. Rows with
    the same id count as one document, and all of them retain the lines it keeps. Rows with a null id do not count as
    documents, so they can only lose lines. Other columns are ignored, and empty input produces empty output.
    """
    annotated_df, dropped = _with_dropped_lines(docs.select("doc_id", "text"), rule)
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    return annotated_df.select(
        "doc_id",
        _deduplicated_text(dropped).alias("text"),
        (1 + coalesce(n_newlines, lit(0))).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("bigint").alias("n_dropped"),
    )


def find_candidate_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return `doc_id`, `row`, `line_no` and the key `digest` of each candidate duplicate line that meets `min_chars`."""
    hashes, filter_size = materialize_and_size_filter(
        docs.select(sanitize_utf8()).mapInArrow(
            partial(_hash_lines, rule), "hashes binary"
        )
    )
    if filter_size.n_bytes > rule.filter_bytes:
        return find_candidate_duplicates(
            _extract_lines(docs, rule, np.ones_like), filter_size
        )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        collect_filter(hashes, filter_size).words
    )
    return _extract_lines(
        docs,
        rule,
        lambda line_hashes: DuplicateFilter(broadcast_filter.value).suspects(
            line_hashes
        ),
    )


def _extract_lines(
    docs: DataFrame,
    rule: LineDedupConfig,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the `find_candidate_lines` columns for lines that meet `min_chars` and whose hash passes `predicate`."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, keys in _iter_chunks_with_keys(batches, rule):
            indices = np.flatnonzero(predicate(keys.hashes))
            digests = pa.array(
                [hashlib.sha256(key).digest() for key in keys.utf8[indices]],
                pa.binary(),
            )
            parent_rows = chunk.drop_columns("text").take(
                keys.line_numbers.owners[indices]
            )
            line_numbers = pa.array(keys.line_numbers.values[indices], pa.int32())
            yield parent_rows.append_column("line_no", line_numbers).append_column(
                "digest", digests
            )

    keyed_df = docs.select("doc_id", _row_key().alias("row"), sanitize_utf8())
    schema = StructType(
        [
            *keyed_df.drop("text").schema,
            *StructType.fromDDL("line_no int, digest binary"),
        ]
    )
    return keyed_df.mapInArrow(extract_partition, schema)


def _with_dropped_lines(
    docs: DataFrame, rule: LineDedupConfig
) -> tuple[DataFrame, str]:
    """Add a column of line numbers to drop (null if none), and return the DataFrame and that column's name."""
    candidates = materialize(find_candidate_lines(docs, rule))
    keeper_id = F.min("doc_id") if rule.keeper == "first" else F.max("doc_id")
    doc_counts = candidates.groupBy("digest").agg(
        keeper_id.alias("keeper"), count_distinct("doc_id").alias("n_documents")
    )
    duplicates = lookup_table(
        doc_counts.where(col("n_documents") >= rule.min_documents).drop("n_documents")
    )
    lines_to_drop = skew_join(candidates, duplicates, "digest").where(
        "NOT doc_id <=> keeper"
    )
    dropped = unique_column_name(docs, "dropped")
    dropped_by_row = lines_to_drop.groupBy("row").agg(
        collect_set("line_no").alias(dropped)
    )
    return left_join_lookup(docs, _row_key(), dropped_by_row), dropped


def _row_key() -> Column:
    """Build a row join key that is exact for unique ids and uses a text hash to distinguish rows with the same id."""
    return concat_ws(":", "doc_id", F.hex(xxhash64("text")))


class _LineKeys(NamedTuple):
    """The line keys in a chunk of texts that meet `min_chars`, with their line numbers within each text."""

    line_numbers: RaggedArray
    utf8: np.ndarray
    hashes: np.ndarray


def _iter_chunks_with_keys(
    batches: Iterator[pa.RecordBatch], rule: LineDedupConfig
) -> Iterator[tuple[pa.RecordBatch, _LineKeys]]:
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        offsets = lines.offsets.to_numpy()
        trimmed = pc.ascii_trim_whitespace(lines.flatten())
        line_numbers = RaggedArray(
            np.arange(len(trimmed)) - np.repeat(offsets[:-1], np.diff(offsets)), offsets
        )
        is_long_enough = pc.utf8_length(trimmed).to_numpy() >= rule.min_chars
        keys = (
            pc.ascii_lower(trimmed.filter(is_long_enough))
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
        yield chunk, _LineKeys(line_numbers.where(is_long_enough), keys, hashes)


def _hash_lines(
    rule: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, keys in _iter_chunks_with_keys(batches, rule):
        yield pa.record_batch(
            {"hashes": [keep_first_two_occurrences(keys.hashes).tobytes()]}
        )


def _deduplicated_text(dropped: str) -> Column:
    """Return `text` without the lines in column `dropped`. Only texts with lines to drop are sent to the Python UDF."""
    cleaned = arrow_udf(_drop_lines, "string")(
        sanitize_utf8(when(isnotnull(dropped), col("text"))), dropped
    )
    return coalesce(cleaned, "text")


def _drop_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    results = []
    for rows in chunk_slices(texts):
        lines = pc.split_pattern(texts[rows].fill_null(""), "\n")
        line_numbers = RaggedArray.from_arrow(dropped[rows])
        offsets = lines.offsets.to_numpy()
        kept_indices = np.delete(
            np.arange(offsets[-1]), offsets[line_numbers.owners] + line_numbers.values
        )
        kept_offsets = pa.array(np.searchsorted(kept_indices, offsets), pa.int32())
        kept_lines = pa.ListArray.from_arrays(
            kept_offsets, lines.flatten().take(kept_indices), mask=texts[rows].is_null()
        )
        results.append(pc.binary_join(kept_lines, pa.scalar("\n", texts.type)))
    return pa.concat_arrays(results)
