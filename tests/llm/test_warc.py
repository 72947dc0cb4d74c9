"""All pages and archives in these tests are synthetic; some are intentionally corrupt."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter
from unittest import mock
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from offerloom.llm.captures import assemble_captures
from offerloom.llm.queries import CAPTURE_TIME, warc_round_trip
from offerloom.llm.warc import read_records, write_archives
from offerloom.sources.files import HadoopDirectory
from tests.llm.corpus import make_arrow_table, table
from tests.support import collect_sorted_rows, session_settings

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"
NESTED_WARC_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\nWARC/1.WARC/1."


def build_raw_warc_record(record_type, record_id, block, *extra_headers):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            f"WARC-Record-ID: {record_id}",
            *extra_headers,
        ]
    )
    return (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def summarize_captures(captures_df):
    columns = (
        "capture_id",
        "response.record_type",
        "requests.record_id AS requests",
        "metadata.record_id AS metadata",
    )
    return collect_sorted_rows(captures_df.selectExpr(*columns))


def test_round_trip_preserves_payloads_and_stores_duplicates_as_revisits(
    spark, tmp_path, long_text, either_join
):
    htmls = [
        "<p>é😀\0</p>",
        NESTED_WARC_PAYLOAD,
        None,
        "",
        "same",
        "same",
        "same",
        long_text,
    ]
    urls = [
        "http://a.test/x?y#z",
        None,
        "",
        "http://a.test/\r\nWARC-Type: request",
        "no scheme",
        *["http://a.test/"] * 3,
    ]
    rows = [*zip(range(-1, 7), urls, htmls), (5, urls[6], "same"), (None, None, "same")]
    pq.write_table(make_arrow_table(PAGE_SCHEMA, rows), tmp_path / "pages.parquet")

    actual = collect_sorted_rows(warc_round_trip(spark, str(tmp_path)))

    def build_expected_row(page_id, payload):
        original_page_id = {1: 2, 3: 5, 4: 5, None: 5}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_page_id else "response",
            original_page_id,
        )

    assert Counter(actual) == Counter(
        build_expected_row(page_id, (html or "").encode()) for page_id, _, html in rows
    )


def test_writes_one_well_formed_record_per_gzip_member(spark, tmp_path):
    rows = [
        (1, "http://a.test/p?q", NESTED_WARC_PAYLOAD),
        (2, "http://b.test", NESTED_WARC_PAYLOAD),
        (3, None, "tiny"),
        (4, None, "tiny"),
    ]
    pages_df = table(
        spark, PAGE_SCHEMA, rows, ["payload", "content", "original"]
    ).repartition(3)
    output_dir = tmp_path / "archives"
    write_archives(pages_df, str(output_dir), CAPTURE_TIME, min_revisit_bytes=5)

    remaining = b"".join(path.read_bytes() for path in output_dir.glob("*.warc.gz"))
    type_counts = Counter()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([^:]+): ([^\r]*)", header.decode()))
        assert (header[:8], block[int(fields["Content-Length"]) :]) == (
            b"WARC/1.1",
            b"\r\n\r\n",
        )
        type_counts[fields["WARC-Type"]] += 1
        remaining = decompressor.unused_data
    assert type_counts == {"request": 4, "response": 3, "revisit": 1, "metadata": 4}

    captures_by_page = {
        row.metadata[0].head: row
        for row in assemble_captures(read_records(spark, str(output_dir))).collect()
    }
    revisit = captures_by_page["page-id: 1\r\n"]
    original = captures_by_page["page-id: 2\r\n"]
    assert revisit.requests[0].head == "GET /p?q HTTP/1.1\r\nHost: a.test"
    assert (revisit.response.payload, original.response.payload) == (
        b"",
        NESTED_WARC_PAYLOAD.encode(),
    )
    assert revisit.response.refers_to == original.capture_id
    assert (
        revisit.response.declared_digest == f"sha1:{original.response.payload_digest}"
    )
    assert original.response.date.timestamp() == CAPTURE_TIME.timestamp()
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(output_dir), CAPTURE_TIME)


def test_assembles_external_archives_across_files_despite_corruption(spark, tmp_path):
    binary_payload = bytes(range(256)) * 1000
    content_type_header = "Content-Type: application/http; msgtype=response"
    response = build_raw_warc_record(
        "response",
        "<r>",
        b"HTTP/1.1 200 OK\r\n\r\n" + binary_payload,
        content_type_header,
        "WARC-Concurrent-To:\r\n <q>",
    )
    corrupt_bytes = b"stray bytes WARC/1.0\r\nContent-Length: many\r\n\r\n"
    truncated_record = build_raw_warc_record(
        "resource", "<cut>", b"0123456789", "WARC-Date: never"
    )[:-10]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(corrupt_bytes + response + corrupt_bytes + truncated_record)
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            build_raw_warc_record("warcinfo", "<i>", b"")
            + build_raw_warc_record("request", "<q>", b"")
        )
    )

    captures_df = assemble_captures(read_records(spark, str(tmp_path)))

    assert summarize_captures(captures_df) == [
        ("<cut>", "resource", [], []),
        ("<r>", "response", ["<q>"], []),
    ]
    assert collect_sorted_rows(
        captures_df.select("response.truncated", "response.payload")
    ) == [(False, binary_payload), (True, b"0123")]


def test_concurrent_to_links_are_bidirectional_and_transitive(spark, either_join):
    rows = [
        *[("a", "response", ["a-request", "missing"]), ("a-request", "request", None)],
        *[
            ("a-note", "metadata", ["a-request", "a-far"]),
            ("a-far", "metadata", [None]),
        ],
        *[
            ("b", "revisit", []),
            ("b-request", "request", ["b", "b"]),
            ("b-request", "request", ["b", "b"]),
        ],
        *[
            ("both", "metadata", ["b", "a"]),
            ("lost", "request", ["lost", "missing"]),
            ("x", None, ["a"]),
        ],
    ]
    captures_df = assemble_captures(
        table(
            spark,
            RECORD_SCHEMA,
            [*rows, (None, "response", [])],
            ["id", "record", "part"],
        )
    )
    *captures_with_id, (generated_id, *_) = summarize_captures(captures_df)
    assert captures_with_id == [
        ("a", "response", ["a-request"], ["a-far", "a-note", "both"]),
        ("b", "revisit", ["b-request"], []),
        ("lost", None, ["lost"], []),
    ]
    assert generated_id.startswith("unnamed:")


def test_capture_with_many_records_yields_single_row(spark):
    metadata_records = [(f"note {i}", "metadata", ["hot"]) for i in range(2500)]
    rows = summarize_captures(
        assemble_captures(
            table(spark, RECORD_SCHEMA, [("hot", "response", []), *metadata_records])
        )
    )
    assert rows == [
        (
            "hot",
            "response",
            [],
            sorted(record_id for record_id, _, _ in metadata_records),
        )
    ]


def test_recovers_complete_records_and_reports_corruption_in_plain_and_gzip_archives(
    spark, tmp_path
):
    payloads = [
        random.Random(n).randbytes(300)
        + NESTED_WARC_PAYLOAD.encode()
        + b"\r\n" * (n % 3)
        for n in range(60)
    ]
    records = [
        build_raw_warc_record("resource", f"<{n}>", payload)
        for n, payload in enumerate(payloads)
    ]
    gzip_members = [gzip.compress(record) for record in records]
    archives = {
        "plain text.warc": (b"".join(records), 60, False),
        "plain-cut.warc": (b"".join(records[:7]) + records[7][:20], 7, True),
        "whole.warc.gz": (b"".join(gzip_members), 60, False),
        "cut-early.warc.gz": (
            b"".join(gzip_members[:41]) + gzip_members[41][:15],
            41,
            True,
        ),
        "cut-late.warc.gz": (
            b"".join(gzip_members[:30]) + gzip_members[30][:300],
            30,
            True,
        ),
        "unreadable.warc.gz": (b"no gzip at all", 0, True),
    }
    for name, (content, *_) in archives.items():
        (tmp_path / name).write_bytes(content)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual = collect_sorted_rows(
            read_records(
                spark, str(tmp_path), ["archive", "record_type", "truncated", "payload"]
            )
        )

    for name, (_, n_complete, is_corrupt) in archives.items():
        archive_rows = [
            row[1:] for row in actual if unquote(row[0]).endswith(f"/{name}")
        ]
        assert [
            payload for _, truncated, payload in archive_rows if not truncated
        ] == sorted(payloads[:n_complete])
        assert (
            sum(record_type == "damage" for record_type, *_ in archive_rows)
            == is_corrupt
        )


def test_read_rejects_output_of_interrupted_write(spark, tmp_path):
    pages_df = table(spark, PAGE_SCHEMA, [(1, None, "a"), (2, None, "b")]).repartition(
        2
    )
    output_dir = f"{tmp_path}/archives"
    with mock.patch.object(
        HadoopDirectory, "rename", side_effect=OSError
    ), pytest.raises(OSError):
        write_archives(pages_df, output_dir, CAPTURE_TIME)
    with pytest.raises(ValueError, match="is no archive"):
        read_records(spark, output_dir)


def test_round_trip_handles_empty_input(spark, tmp_path):
    pq.write_table(make_arrow_table(PAGE_SCHEMA, []), tmp_path / "pages.parquet")
    assert warc_round_trip(spark, str(tmp_path)).count() == 0
