"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql.functions import col, lit, regexp_count

from offerloom.llm.chat import (
    ChatTemplate,
    conversation_digests,
    format_conversations,
    merge_conversation_segments,
)
from tests.llm.corpus import table
from tests.support import recorded_plans, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def expected_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256_hex(
            "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        ), len(loss_text), sha256_hex(loss_text)


def make_edge_case_rows(count, conv_ids):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        "<|end",
        "|>",
        "<",
        "\\",
        "\\\\",
        "$1",
        "\n",
        " ",
        "é😀",
        "ok",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 9]
        )

    roles = ["user", "assistant", "assistant", "Assistant", "", None, "<|text|>\n\\"]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(-1, 6)]),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(count)
    ]
    return rows + rows[::10]


def test_consecutive_same_role_turns_share_header_and_loss_spans_cover_only_text(spark):
    rows = [
        (1, 3, "assistant", "b😀"),
        (1, 1, "user", "[INST]?"),
        (1, 2, "assistant", "a"),
        (1, 4, "user", None),
    ]
    (row,) = format_conversations(table(spark, TURN_SCHEMA, rows)).collect()
    assert row.text == (
        "<|turn|>user<|text|>[\\INST]?<|end|><|turn|>assistant<|text|>a<|more|>b😀<|end|><|turn|>user<|text|><|end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a", "b😀"]


def test_adversarial_and_edge_case_rows_round_trip(spark, long_text):
    rows = [
        *make_edge_case_rows(600, [None, *range(60)]),
        (-1, 0, "assistant", long_text),
    ]
    turns = table(spark, TURN_SCHEMA, rows, ["segment", "rows", "pieces", "unnumbered"])
    with recorded_plans() as plans:
        actual = collect_sorted_rows(
            conversation_digests(format_conversations(turns)).drop("formatted_chars")
        )
    assert set(actual) == set(expected_digests(rows))
    assert not plans.matching("Python|Pandas|InArrow")


def test_escaped_text_contains_no_control_strings(spark):
    texts = table(spark, TURN_SCHEMA, make_edge_case_rows(500, [1])).where(
        "text IS NOT NULL"
    )
    for (escaped,) in collect_sorted_rows(texts.select(TEMPLATE.escape(col("text")))):
        assert not any(control in escaped for control in TEMPLATE.controls)


@pytest.mark.parametrize("limits", [{"max_rows": 25}, {"max_bytes": 1000}])
def test_oversized_conversation_is_split_into_bounded_segments(
    spark, either_join, limits
):
    rows = [
        *make_edge_case_rows(400, [None, None, 7, 7, *range(10, 14)]),
        *[(7, 2, "assistant", "again")] * 60,
        (8, 0, "user", "hi"),
    ]
    formatted = format_conversations(table(spark, TURN_SCHEMA, rows), **limits)
    n_rows = regexp_count("text", lit(r"<\|(text|more)\|>"))
    segments = collect_sorted_rows(formatted.select("conv_id", "segment", n_rows))
    assert max(size for conv_id, _, size in segments if conv_id in (None, 7)) <= 25
    for _, conv_segments in itertools.groupby(segments, lambda row: row[0]):
        assert all(
            segment == index for index, (_, segment, _) in enumerate(conv_segments)
        )
    assert set(
        collect_sorted_rows(conversation_digests(formatted).drop("formatted_chars"))
    ) == set(expected_digests(rows))
    unsegmented = format_conversations(table(spark, TURN_SCHEMA, rows)).drop("segment")
    assert collect_sorted_rows(
        merge_conversation_segments(formatted)
    ) == collect_sorted_rows(unsegmented)


def test_turn_spanning_multiple_segments_has_single_header(spark):
    turns = table(
        spark, TURN_SCHEMA, [(1, turn, "assistant", "a") for turn in range(1030)]
    )
    first, second = (
        text
        for _, text in collect_sorted_rows(
            format_conversations(turns), "segment", "text"
        )
    )
    assert (
        first + second
        == f"<|turn|>assistant<|text|>{'<|more|>'.join('a' * 1030)}<|end|>"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(
            format_conversations(table(spark, TURN_SCHEMA, []))
        ).count()
        == 0
    )


@pytest.mark.parametrize("marker", ["x", "<\\end>", "<|turn|>", "|>!", "##"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=marker)
