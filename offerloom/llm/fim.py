"""Fill-in-the-middle (FIM) transformation.

Follows Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).

Each text is split into prefix, middle and suffix, and the middle is moved to the end so that a left-to-right model
learns infilling. Texts stay UTF-8 encoded throughout: line boundaries are byte offsets, character split points are
sampled in code points, and a `MultibyteIndex` converts between the two. Random values come from a hash of the seed and
the id, so task retries produce the same splits. No shuffle is required.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    concat_ws,
    lit,
    sha2,
    substring_index,
    unhex,
    when,
)

from offerloom.llm.text.columns import sanitize_utf8
from offerloom.llm.text.offsets import (
    MultibyteIndex,
    to_utf8_buffers,
    from_utf8_buffers,
)
from offerloom.llm.text.words import chunk_slices

EXAMPLE_TYPE = "struct<n_units: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, text: string>"

# Layout slots: the three text segments, followed by the separators (three sentinels and the empty string).
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK, NOTHING = range(7)
FIM_FORMATS = {
    "plain": (NOTHING, PREFIX, NOTHING, MIDDLE, NOTHING, SUFFIX),
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}


@dataclass(frozen=True)
class FillInMiddleConfig:
    """FIM settings: the split unit, the FIM and SPM rates, and the sentinel tokens that delimit the segments."""

    unit: Literal["character", "line"] = "character"  # a line includes its line feed
    percent: int = 50  # percentage of texts to transform
    spm_percent: int = (
        50  # percentage of transformed texts that use suffix-prefix-middle order
    )
    seed: int = 0
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        if self.unit not in ("character", "line") or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(
                "the unit is a character or a line, and percentages are from 0 to 100"
            )
        for (i, sentinel), (j, other) in itertools.product(
            enumerate(self.sentinels), repeat=2
        ):
            suffixes = (sentinel[start:] for start in range(i == j, len(sentinel)))
            if not sentinel or any(
                suffix.startswith(other) or other.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"the sentinels {sentinel!r} and {other!r} can overlap"
                )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.middle_mark, self.suffix_mark

    def transform(
        self, text_col: str | Column = "text", id_col: str | Column = "doc_id"
    ) -> Column:
        """Apply FIM to each whole text and return an `EXAMPLE_TYPE` struct.

        The first four 32-bit words of the SHA-256 of `<seed>:<id>` determine the two split points among the text's
        `n_units`, whether it is transformed, and its `form`. Split points may coincide or fall at either end, which
        gives empty segments.

        A text that is null, empty or contains a sentinel stays `plain`, with null lengths. Null texts and null ids are
        treated as empty strings, and duplicate rows are split identically. Other columns never affect the result,
        regardless of their names.
        """

        def transform_batch(texts: pa.Array, digests: pa.Array) -> pa.Array:
            draws = (
                np.frombuffer(b"".join(digests.to_pylist()), ">u4")
                .reshape(-1, 8)[:, :4]
                .astype(np.int64)
            )
            return pa.concat_arrays(
                [
                    self._examples(texts[rows].fill_null(""), draws[rows])
                    for rows in chunk_slices(texts)
                ]
            )

        digest = unhex(sha2(concat_ws("", lit(f"{self.seed}:"), id_col), 256))
        return arrow_udf(transform_batch, EXAMPLE_TYPE)(sanitize_utf8(text_col), digest)

    def restore(self, text_col: Column, form_col: Column) -> Column:
        """Invert the transformation and return the original text."""
        context, middle = (
            substring_index(text_col, self.middle_mark, side) for side in (1, -1)
        )
        prefix = substring_index(
            substring_index(context, self.prefix_mark, -1), self.suffix_mark, 1
        )
        suffix = substring_index(
            substring_index(context, self.suffix_mark, -1), self.prefix_mark, 1
        )
        return when(form_col == "plain", text_col).otherwise(
            concat(prefix, middle, suffix)
        )

    def _examples(self, texts: pa.Array, draws: np.ndarray) -> pa.StructArray:
        utf8, offsets = to_utf8_buffers(texts)
        index = MultibyteIndex(utf8)
        if self.unit == "line":
            boundaries = np.union1d(offsets, np.flatnonzero(utf8 == ord("\n")) + 1)
            unit_offsets = np.searchsorted(boundaries, offsets)
            to_bytes = boundaries.take
        else:
            unit_offsets = index.to_chars(offsets)
            to_bytes = index.to_bytes
        n_units = np.diff(unit_offsets)
        split_points = to_bytes(
            unit_offsets[:-1, None] + np.sort(draws[:, :2] % (n_units[:, None] + 1))
        )
        starts = np.column_stack([offsets[:-1], split_points])

        has_sentinel = pc.match_substring_regex(
            texts, "|".join(map(re.escape, self.sentinels))
        )
        is_plain = (
            (n_units == 0)
            | has_sentinel.to_numpy(zero_copy_only=False)
            | (draws[:, 2] % 100 >= self.percent)
        )
        format_ids = np.where(is_plain, 0, 1 + (draws[:, 3] % 100 < self.spm_percent))
        prefix_chars, middle_chars = (
            pa.array(size, mask=is_plain) for size in np.diff(index.to_chars(starts)).T
        )
        transformed = self._rearranged(
            from_utf8_buffers(utf8, np.append(starts, len(utf8))), format_ids
        )
        fields = {
            "n_units": pa.array(n_units),
            "form": pa.array(list(FIM_FORMATS), texts.type).take(format_ids),
            "prefix_chars": prefix_chars,
            "middle_chars": middle_chars,
            "text": transformed.cast(texts.type),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _rearranged(self, segments: pa.Array, format_ids: np.ndarray) -> pa.Array:
        """Concatenate each text's three `segments` and the sentinels in the order given by its format."""
        lookup = pa.concat_arrays(
            [segments, pa.array([*self.sentinels, ""], segments.type)]
        )
        layouts = np.array(list(FIM_FORMATS.values()))[format_ids]
        segment_idx = 3 * np.arange(len(format_ids))[:, None] + layouts
        sentinel_idx = len(segments) + layouts - PREFIX_MARK
        utf8, offsets = to_utf8_buffers(
            lookup.take(
                np.where(layouts < PREFIX_MARK, segment_idx, sentinel_idx).ravel()
            )
        )
        return from_utf8_buffers(utf8, offsets[:: layouts.shape[1]])
