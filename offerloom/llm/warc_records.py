"""Encode and decode individual WARC 1.1 records (ISO 28500), for the tasks that write and read archives."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

HEADER_TERMINATOR = b"\r\n\r\n"
WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
CORRUPT_RECORD_TYPE = "damage"

WARC_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n]+\r\n)+)\r\n")
CONTROL_OR_SPACE_PATTERN = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A parsed WARC record.

    `head` holds the start line and headers of an HTTP message, or a block of named fields. `payload` holds the rest.
    """

    record_id: str | None
    record_type: str | None
    date: str | None
    target_uri: str | None
    concurrent_to: list[str]
    refers_to: str | None
    declared_digest: str | None
    head: str | None
    payload: bytes
    payload_bytes: int
    payload_digest: str
    truncated: bool


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters for use in a header. A missing URL becomes `about:blank`."""
    return CONTROL_OR_SPACE_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def encode(fields: Mapping[str, str], block: bytes) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode(),
            HEADER_TERMINATOR,
            block,
            HEADER_TERMINATOR,
        ]
    )


def decode(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse the records of one archive from arbitrarily split `chunks`, holding one record in memory at a time.

    Record boundaries come from `Content-Length`, so a payload may contain anything, including other records. Bytes
    outside a record with a valid header are skipped, and a record cut off by the end of the archive is marked
    `truncated`. If the archive does not end on a record boundary, a final `CORRUPT_RECORD_TYPE` record is emitted.
    """
    chunks, buffer, is_record_complete = iter(chunks), bytearray(), False

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find_next_header() -> re.Match[bytes] | None:
        while not (match := WARC_HEADER_PATTERN.search(buffer)):
            # A header never spans a blank line, so bytes before the last one can be discarded.
            del buffer[: max(0, buffer.rfind(HEADER_TERMINATOR))]
            if not read_next_chunk():
                break
        return match

    while header := find_next_header():
        fields = _parse_header_fields(bytes(header[1]))
        block_start = header.end()
        del buffer[:block_start]
        content_length = fields.get("content-length", [""])[0]
        is_record_complete = False
        if content_length.isascii() and content_length.isdigit():
            while len(buffer) < int(content_length) and read_next_chunk():
                pass
            is_record_complete = len(buffer) >= int(content_length)
            yield _record(
                fields,
                bytes(buffer[: int(content_length)]),
                cut_off=not is_record_complete,
            )
            del buffer[: int(content_length)]
    if not (is_record_complete and buffer == HEADER_TERMINATOR):
        yield _record({"warc-type": [CORRUPT_RECORD_TYPE]}, b"", cut_off=True)


def _parse_header_fields(header: bytes) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    for line in (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    ):
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip(" \t"))
    return fields


def _record(fields: Mapping[str, list[str]], block: bytes, cut_off: bool) -> WarcRecord:
    first_values = {name: values[0] for name, values in fields.items()}
    content_type = first_values.get("content-type", "").lower()
    head, payload = None, block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(HEADER_TERMINATOR)
    elif content_type.startswith(WARC_FIELDS_CONTENT_TYPE):
        head, payload = block, b""
    return WarcRecord(
        record_id=first_values.get("warc-record-id"),
        record_type=first_values.get("warc-type"),
        date=first_values.get("warc-date"),
        target_uri=first_values.get("warc-target-uri"),
        concurrent_to=fields.get("warc-concurrent-to", []),
        refers_to=first_values.get("warc-refers-to"),
        declared_digest=first_values.get("warc-payload-digest"),
        head=None if head is None else head.decode(errors="replace"),
        payload=payload,
        payload_bytes=len(payload),
        payload_digest=digest(payload),
        truncated=cut_off or "warc-truncated" in first_values,
    )
