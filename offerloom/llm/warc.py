"""Write pages to WARC archives and read WARC records using Spark's built-in file readers and writers.

This supports any storage system Spark can access, and failed or duplicate task attempts leave no orphaned files.
"""

from __future__ import annotations

import itertools
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    struct,
    try_to_timestamp,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.functions.joins import broadcast_if_small, skew_join
from offerloom.functions.lineage import materialize
from offerloom.functions.measures import write_with_metrics
from offerloom.llm.warc_records import (
    CORRUPT_RECORD_TYPE,
    WARC_FIELDS_CONTENT_TYPE,
    decode,
    digest,
    encode,
    encode_header_uri,
)
from offerloom.sources.files import HadoopDirectory

RECORD_SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, declared_digest string, head string, payload binary, payload_bytes bigint, "
    "payload_digest string, truncated boolean, archive string"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE_ID_FIELD = "page-id"
HOST_AND_TARGET_PATTERN = re.compile(r"(?:.*?://([^/?#]*)/?([^#]*))?")
BATCH_BYTES = 8 << 20
# Split archives into chunks inside blank lines, so a read failure loses no bytes of the preceding record.
CHUNK_DELIMITER = b"\n\r"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Write one capture per row of `pages_df` (`page_id`, `url`, `html`) to `.warc.gz` files in a new `output_dir`.

    A capture consists of a request, a response with the UTF-8 HTML, and a metadata record with the page id, each in its
    own gzip member. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id
    stores the payload, and the others get a revisit record that references it.

    Null HTML is written as empty, a null URL becomes `about:blank`, and a null id sorts lowest. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces a directory with no records.
    """
    page = struct(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8("url").alias("url"),
    )
    payloads_df = pages_df.select(
        page.alias("page"), coalesce("html", lit("")).cast("binary").alias("payload")
    )
    hashed_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    originals_df = materialize(
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .select("content", "page")
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .select("content", "original.*")
    )
    shared_payloads_df = broadcast_if_small(
        originals_df.withColumn("shared", lit(True))
    )
    original_expr = "if(shared AND page != struct(page_id, url), struct(page_id, url), NULL) AS original"
    captures_df = skew_join(
        hashed_df, shared_payloads_df, "content", "left"
    ).selectExpr("page", "payload", original_expr)
    compress = partial(
        _compress_captures,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        compression_level,
    )
    # The text writer passes bytes through unchanged, and its line separator restores each row's trailing zero byte.
    captures_df.mapInArrow(compress, "members binary").selectExpr(
        "string(members)"
    ).write.text(output_dir, "none", "\0")
    directory = HadoopDirectory(pages_df.sparkSession, output_dir)
    for filename in directory.names():
        if filename.endswith(".txt"):
            directory.rename(filename, f"{filename.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    path_glob: str = "*",
) -> DataFrame:
    """Materialize and return the given `columns` of `RECORD_SCHEMA` for each record at `path`; see `warc_records.decode`.

    Every file matching `path_glob` must be `.warc` or `.warc.gz`, so an interrupted write is never mistaken for a
    complete one. A truncated or unreadable archive yields its complete records followed by one of type `damage`. Empty
    files, or no files, yield no rows. Payloads keep their transfer encoding, and `payload_digest` is computed from the
    bytes read.

    Each archive is streamed through a single task. Spark splits uncompressed archives, so reassembling them requires
    one shuffle.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=path_glob, recursiveFileLookup=True
    )
    archives_df, metrics = write_with_metrics(
        files_df.selectExpr("_metadata.file_path AS archive"),
        stranger=expr(r"min(if(archive RLIKE r'\.warc(\.gz)?$', NULL, archive))"),
    )
    if metrics["stranger"]:
        raise ValueError(f"{metrics['stranger']} is no archive; was its write stopped?")
    # With this option a corrupt file just ends early, which is detected below and by the decoder.
    reader = spark.read.option("ignoreCorruptFiles", True)
    chunks_df = reader.text(
        path,
        lineSep=CHUNK_DELIMITER.decode(),
        pathGlobFilter=path_glob,
        recursiveFileLookup=True,
    ).selectExpr("_metadata.file_path", "_metadata.file_block_start", "binary(value)")
    is_gzipped = col("file_path").endswith(".gz")
    chunk_columns = ["file_path", "value"]
    reassembled_df = (
        chunks_df.where(~is_gzipped)
        .withColumn("serial", monotonically_increasing_id())
        .repartition("file_path")
        .sortWithinPartitions("file_path", "file_block_start", "serial")
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    records_df = (
        chunks_df.where(is_gzipped)
        .select(*chunk_columns)
        .union(reassembled_df.select(*chunk_columns))
        .mapInArrow(partial(_parse_archives, to_arrow_schema(schema)), schema)
        .withColumn("date", try_to_timestamp("date"))
    )
    output_columns = records_df.select(*columns).columns
    materialized_df = materialize(
        records_df.select(*dict.fromkeys([*output_columns, "archive"]))
    )
    unreadable_df = materialize(
        archives_df.join(
            materialized_df.select("archive").distinct(), "archive", "left_anti"
        )
    )
    corrupt_records_df = unreadable_df.withColumns(
        {"record_type": lit(CORRUPT_RECORD_TYPE), "truncated": lit(True)}
    )
    return materialized_df.unionByName(
        corrupt_records_df, allowMissingColumns=True
    ).select(*output_columns)


def _compress_captures(
    date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each capture into concatenated gzip members, omitting the final byte.

    That byte is the most significant byte of the metadata record's length, which is zero because the record is short.
    """
    for batch in batches:
        rows = zip(
            batch["page"].to_pylist(), batch["payload"], batch["original"].to_pylist()
        )
        captures = (
            _build_capture_records(page, payload.as_py(), original, date)
            for page, payload, original in rows
        )
        compressed = [
            b"".join(zlib.compress(record, level, wbits=31) for record in records)[:-1]
            for records in captures
        ]
        yield pa.record_batch({"members": pa.array(compressed, pa.binary())})


def _build_capture_records(
    page: dict, payload: bytes, original: dict | None, date: str
) -> Iterator[bytes]:
    payload_digest = digest(payload)
    uri = encode_header_uri(page["url"])

    def build_record_id(record_type: str, source_page: dict) -> str:
        """Return a deterministic id, so a revisit can reference a record written by another task or attempt."""
        name = repr(
            (
                record_type,
                source_page["page_id"],
                source_page["url"],
                date,
                payload_digest,
            )
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def encode_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        fields: dict[str, str],
    ) -> bytes:
        return encode(
            {
                "WARC-Type": record_type,
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                **fields,
                "Content-Type": content_type,
            },
            block,
        )

    response_id = build_record_id("response", page)
    host, target = HOST_AND_TARGET_PATTERN.match(uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    request_fields = {"WARC-Target-URI": uri, "WARC-Concurrent-To": response_id}
    yield encode_record(
        "request",
        build_record_id("request", page),
        "application/http;msgtype=request",
        request,
        request_fields,
    )

    http_header = HTTP_RESPONSE_HEADER % len(payload)
    response_fields = {
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
    }
    if original:
        response_fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id("response", original),
            "WARC-Refers-To-Target-URI": encode_header_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    record_type, block = (
        ("revisit", http_header) if original else ("response", http_header + payload)
    )
    yield encode_record(
        record_type,
        response_id,
        "application/http;msgtype=response",
        block,
        response_fields,
    )

    metadata = (
        b""
        if page["page_id"] is None
        else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n".encode()
    )
    yield encode_record(
        "metadata",
        build_record_id("metadata", page),
        WARC_FIELDS_CONTENT_TYPE,
        metadata,
        {"WARC-Concurrent-To": response_id},
    )


def _parse_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse archive chunks into batches of WARC records. Each archive's chunks must be contiguous and in order."""
    chunk_rows = (
        row
        for batch in batches
        for row in zip(batch["file_path"].to_pylist(), batch["value"])
    )
    rows, buffered_bytes = [], 0
    for archive, archive_rows in itertools.groupby(chunk_rows, itemgetter(0)):
        chunks = (
            (CHUNK_DELIMITER if index else b"") + chunk.as_py()
            for index, (_, chunk) in enumerate(archive_rows)
        )
        for record in decode(chunks):
            rows.append((*record, archive))
            buffered_bytes += 1024 + record.payload_bytes + len(record.head or "")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
