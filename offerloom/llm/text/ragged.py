"""Variable-length rows stored in one flat array, so that a batch is processed without a per-word Python loop."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list column, treating null lists as empty rows."""
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        return cls.of_lengths(
            values, pc.list_value_length(lists).fill_null(0).to_numpy()
        )

    @classmethod
    def from_binary(cls, column: pa.ChunkedArray, dtype: type) -> RaggedArray:
        """Deserialize rows produced by `to_binary`."""
        values = np.frombuffer(b"".join(column.to_numpy()), dtype)
        return cls.of_lengths(
            values, pc.binary_length(column).to_numpy() // values.itemsize
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row as one binary value, which Spark copies in bulk instead of element by element."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            self.n_rows,
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row lengths and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the entire row of `lookup` at that index."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], axis=0
        )
        sums = np.zeros((self.n_rows, *nonempty_sums.shape[1:]), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def as_sets(self) -> RaggedArray:
        """Return each row deduplicated and sorted in ascending order."""
        return self.counted()[0]

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the sorted, deduplicated rows and the count of each value within its original row."""
        values = self.values.copy()
        for start, end in itertools.pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)
