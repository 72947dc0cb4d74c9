"""Conversion between code point offsets and UTF-8 byte offsets, without decoding the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The smallest lead bytes of two-, three- and four-byte characters.
LEAD_BYTES = (0xC0, 0xE0, 0xF0)


class MultibyteIndex:
    """A sparse index of non-ASCII character positions and their cumulative continuation byte counts.

    Between two such characters, byte and character offsets increase at the same rate. A conversion therefore takes one
    binary search and one addition, and the index is empty for pure ASCII text.
    """

    def __init__(self, utf8: np.ndarray) -> None:
        self._in_bytes = np.flatnonzero(utf8 >= LEAD_BYTES[0])
        extra_bytes = np.searchsorted(LEAD_BYTES, utf8[self._in_bytes], side="right")
        self._excess_before = np.append(0, np.cumsum(extra_bytes))
        self._in_chars = self._in_bytes - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._in_bytes)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must fall on character boundaries, to code point offsets."""
        return (
            byte_offsets
            - self._excess_before[np.searchsorted(self._in_bytes, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._in_chars, char_offsets)]
        )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts`, and their offsets. Nulls are not supported."""
    large_strings = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        large_strings.buffers()[1],
        np.int64,
        len(large_strings) + 1,
        8 * large_strings.offset,
    )
    return (
        np.frombuffer(large_strings.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ],
        offsets - offsets[0],
    )


def from_utf8_buffers(utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and ascending byte offsets."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(utf8)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
