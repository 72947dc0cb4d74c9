"""Format chat turns as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged under one header,
and the fragments are concatenated. Control strings inside a message are escaped with a backslash, so message content
cannot inject a turn and the original rows can always be parsed back out.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from offerloom.functions.joins import broadcast_if_small, null_safe_join
from offerloom.functions.lineage import materialize
from offerloom.functions.ranking import weighted_rank

TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn layout: `turn_start`, the role, `text_start`, the messages separated by `text_joint`, then `turn_end`."""

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    text_joint: str = "<|more|>"
    turn_end: str = "<|end|>"
    # Special tokens of common tokenizers, which must also be escaped in message text.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"a control string needs two characters and no backslash: {control!r}"
                )
        for (i, left), (j, right) in itertools.product(
            enumerate(self.controls), repeat=2
        ):
            suffixes = (left[start:] for start in range(i == j, len(left)))
            if any(
                suffix.startswith(right) or right.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.text_start,
            self.text_joint,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Put a backslash after each backslash, and after the first character of each control string."""
        targets = ("\\", *self.controls)
        first_chars = re.escape("".join(sorted({target[0] for target in targets})))
        return regexp_replace(
            text,
            f"(?s)(?=[{first_chars}])(?={'|'.join(map(re.escape, targets))}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an ordered array with the `role` and `text` of each source row."""

        def parse_turn(turn: Column) -> Column:
            role = self.unescape(substring_index(turn, self.text_start, 1))
            body = substring_index(
                substring_index(turn, self.text_start, -1), self.turn_end, 1
            )
            texts = split(body, re.escape(self.text_joint))
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return flatten(
            transform(
                array_remove(split(formatted, re.escape(self.turn_start)), ""),
                parse_turn,
            )
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each loss span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_rows: int = 1024,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) into rows of `conv_id`, `segment`, `text` and `loss_spans`.

    Each span holds the `start` and `end` of one message from a role in `template.loss_roles`, as zero-based code point
    offsets into that row's text. A conversation is output as segment 0 unless it exceeds `max_rows` rows or `max_bytes`
    of text, in which case it is split into several segments to bound how much a task collects. Segments are slices of
    the same formatted text, split at row boundaries, so the limits do not affect `merge_conversation_segments` output.

    Rows are sorted by turn (nulls last), then by role and text. A null role or text is treated as empty, duplicate rows
    are kept, and rows with a null `conv_id` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    coalesced_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows_df = turns_df.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", *coalesced_cols
    )
    return (
        _collect_segments(rows_df, max_rows, max_bytes)
        .withColumn(
            "pieces",
            _render_fragments(
                _merged(col("rows")), col("role_before"), col("is_last"), template
            ),
        )
        .select(
            "conv_id",
            "segment",
            array_join("pieces.text", "").alias("text"),
            _loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def merge_conversation_segments(formatted_df: DataFrame) -> DataFrame:
    """Merge segments into one `text` and its `loss_spans` per `conv_id`. Each conversation must fit in one task."""

    def append_segment(acc: Column, segment: Column) -> Column:
        shifted = transform(
            segment.loss_spans,
            lambda span: _make_span(acc.at + span.start, acc.at + span.end),
        )
        return struct(
            (acc.at + length(segment.text)).alias("at"),
            concat(acc.spans, shifted).alias("spans"),
        )

    segments = sort_array(collect_list(struct("segment", "text", "loss_spans"))).alias(
        "parts"
    )
    text = array_join("parts.text", "")
    spans = aggregate("parts", _empty_span_accumulator(), append_segment).spans
    return (
        formatted_df.groupBy("conv_id")
        .agg(segments)
        .select("conv_id", text.alias("text"), spans.alias("loss_spans"))
    )


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for reconciliation with the source.

    Returns, per `conv_id`: `n_turns` (the row count), `turns_sha256` (over role, newline, text, newline for each row),
    `loss_chars` and `loss_sha256` (over all text in the loss spans), and `formatted_chars`. Hashing needs the full text
    in a single value, so unlike formatting, this audit requires each conversation to fit in one task.
    """
    rows = template.read_turns(col("text"))
    lines = transform(
        rows, lambda row: concat(row.role, lit("\n"), row.text, lit("\n"))
    )
    loss_text = array_join(template.read_loss_texts(col("text"), col("loss_spans")), "")
    return (
        merge_conversation_segments(formatted_df)
        .withColumns({"lines": lines, "loss": loss_text})
        .selectExpr(
            "conv_id",
            "bigint(size(lines)) AS n_turns",
            "sha2(array_join(lines, ''), 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "bigint(length(text)) AS formatted_chars",
        )
    )


def _collect_segments(rows_df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Collect sorted `rows` per `conv_id` and `segment`, with the preceding role (`role_before`) and an `is_last` flag.

    Only oversized conversations go through the range-partitioned ranking.
    """
    row_bytes = octet_length("role").cast("bigint") + octet_length("text")
    oversized_df = materialize(
        rows_df.groupBy("conv_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum(row_bytes).alias("n_bytes"),
            F.max(row_bytes).alias("longest"),
        )
        .where(f"n_rows > {max_rows} OR n_bytes > {max_bytes}")
        .selectExpr(
            "*",
            f"greatest(1, least({max_rows}, {max_bytes} DIV greatest(longest, 1))) AS per_segment",
        )
    )
    sorted_rows = sort_array(collect_list(struct(*TURN_ORDER))).alias("rows")

    def collect_single_segment(df: DataFrame) -> DataFrame:
        collected_df = df.groupBy("conv_id").agg(sorted_rows)
        return collected_df.selectExpr(
            "*", "0L AS segment", "true AS is_last", "string(NULL) AS role_before"
        )

    if oversized_df.isEmpty():
        return collect_single_segment(rows_df)
    flagged_df = null_safe_join(
        rows_df, broadcast_if_small(oversized_df), ["conv_id"], "left"
    )
    to_split_df = flagged_df.where("per_segment IS NOT NULL").selectExpr(
        "*", "monotonically_increasing_id() AS serial", "1 AS one"
    )
    ranked_df = weighted_rank(
        materialize(to_split_df), ["conv_id"], [*TURN_ORDER, "serial"], "one", "place"
    )
    is_last = expr("bool_or(place = n_rows) AS is_last")
    segments_df = ranked_df.groupBy(
        "conv_id", expr("(place - 1) DIV per_segment AS segment")
    ).agg(sorted_rows, is_last)
    boundaries_df = ranked_df.where("place % per_segment = 0")
    prev_roles_df = boundaries_df.selectExpr(
        "conv_id", "place DIV per_segment AS segment", "role AS role_before"
    )
    split_df = null_safe_join(
        segments_df, prev_roles_df, ["conv_id", "segment"], "left"
    )
    return collect_single_segment(flagged_df.where("per_segment IS NULL")).unionByName(
        split_df
    )


def _merged(rows: Column) -> Column:
    """Merge consecutive sorted rows with the same role into turns of `role` and `texts`, in linear time."""
    boundaries = transform(
        rows,
        lambda row, index: when(~row.role.eqNullSafe(get(rows, index - 1).role), index),
    )
    starts = array_compact(boundaries)
    ends = array_append(F.slice(starts, 2, size(rows)), size(rows))

    def build_turn(start: Column, end: Column) -> Column:
        texts = transform(sequence(start, end - 1), lambda index: get(rows, index).text)
        return struct(get(rows, start).role.alias("role"), texts.alias("texts"))

    return zip_with(starts, ends, build_turn)


def _render_fragments(
    turns: Column, prev_role: Column, is_last: Column, template: ChatTemplate
) -> Column:
    """Render turns as ordered delimiter and escaped message fragments, each with `text` and a `trained` loss flag.

    A turn's end delimiter is emitted by whatever follows it, so a turn that continues in the next segment stays open.
    """

    def make_fragment(text: Column, in_loss: Column = lit(False)) -> Column:
        return struct(text.alias("text"), in_loss.alias("trained"))

    def render_turn(turn: Column, turn_index: Column) -> Column:
        prev_end = when((turn_index == 0) & prev_role.isNull(), "").otherwise(
            template.turn_end
        )
        header = concat(
            prev_end,
            lit(template.turn_start),
            template.escape(turn.role),
            lit(template.text_start),
        )
        is_continuation = (turn_index == 0) & prev_role.eqNullSafe(turn.role)

        def render_message(text: Column, index: Column) -> Column:
            prefix = when((index == 0) & ~is_continuation, header).otherwise(
                template.text_joint
            )
            return array(
                make_fragment(prefix),
                make_fragment(
                    template.escape(text), turn.role.isin(*template.loss_roles)
                ),
            )

        return flatten(transform(turn.texts, render_message))

    terminator = make_fragment(when(is_last, template.turn_end).otherwise(""))
    return array_append(flatten(transform(turns, render_turn)), terminator)


def _loss_spans(fragments: Column) -> Column:
    def append_fragment(acc: Column, fragment: Column) -> Column:
        end = acc.at + length(fragment.text)
        new_spans = array_append(acc.spans, _make_span(acc.at, end))
        return struct(
            end.alias("at"),
            when(fragment.trained, new_spans).otherwise(acc.spans).alias("spans"),
        )

    return aggregate(fragments, _empty_span_accumulator(), append_fragment).spans


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _empty_span_accumulator() -> Column:
    return struct(lit(0), array()).cast(
        "struct<at: int, spans: array<struct<start: int, end: int>>>"
    )
