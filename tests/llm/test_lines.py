"""Test line deduplication against a brute-force reference implementation. All texts are synthetic."""

import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest

from offerloom.llm import bloom
from offerloom.llm.lines import (
    LineDedupConfig,
    deduplicate_lines,
    remove_repeated_lines,
    find_candidate_lines,
)
from offerloom.llm.text.words import mix_hash64
from tests.llm.corpus import BLANK_TEXTS, DOCUMENT_SCHEMA, prose, table
from tests.support import make_df, recorded_plans, collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FOOTER = "All rights reserved by the made-up publisher of this page"
PARAMETRIZE_FILTER_MODES = pytest.mark.parametrize(
    "rule",
    [LineDedupConfig(), LineDedupConfig(filter_bytes=0)],
    ids=["broadcast", "sharded"],
)


def brute_force(rows, config):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        is_repeated = (
            len(normalize(line)) >= config.min_chars
            and len(doc_ids) >= config.min_documents
        )
        return not is_repeated or doc_id == (min if config.keeper == "first" else max)(
            doc_ids
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_brute_force(spark, rows, config):
    expected_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, n_lines bigint, n_dropped bigint",
        list(brute_force(rows, config)),
    )
    actual = collect_sorted_rows(
        deduplicate_lines(table(spark, DOCUMENT_SCHEMA, rows).repartition(5), config)
    )
    assert actual == collect_sorted_rows(expected_df)
    return actual


def make_edge_case_rows():
    """Build rows with null and duplicate IDs from variants of a few lines; only some normalize to the same key."""
    rng = random.Random(0)
    lines = [prose(rng, rng.randint(1, 4), lang) for lang in ("en", "ru") * 30]
    lines += ["", "🙂" * 7, "🙂" * 8, "école ouverte"]
    formatters = [
        str,
        str,
        str.upper,
        " \t{}\r".format,
        "\v{}\f".format,
        " {}".format,
        "{}\x1c".format,
    ]
    sampled_lines = [rng.choices(lines, k=rng.randint(1, 9)) for _ in range(90)]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in doc_lines)
        for doc_lines in sampled_lines
    ]
    rows = list(enumerate([*texts, *BLANK_TEXTS], start=-5))
    return [
        *rows,
        *rows[:4],
        (3, texts[20]),
        (None, texts[21]),
        (None, texts[22]),
        (2**63 - 1, texts[0]),
    ]


@pytest.mark.parametrize(
    "rule",
    [LineDedupConfig(8, 3, "last"), LineDedupConfig(0, 2, "first", filter_bytes=0)],
)
def test_edge_cases_match_brute_force(spark, either_join, rule):
    actual = assert_matches_brute_force(spark, make_edge_case_rows(), rule)
    assert 0 < sum(row[3] for row in actual) < sum(row[2] for row in actual)


def test_keeps_lines_repeated_within_a_single_doc_id(spark):
    rows = [(1, f"{FOOTER}\n{FOOTER}"), (1, FOOTER), (None, FOOTER)]
    assert not any(
        row[3] for row in assert_matches_brute_force(spark, rows, LineDedupConfig())
    )


@PARAMETRIZE_FILTER_MODES
def test_handles_long_lines_and_large_line_counts(spark, long_text, rule):
    many_lines = "\n".join(f"{FOOTER} {i % 30_000}" for i in range(60_000))
    rows = [
        (1, f"{long_text}\n{many_lines}"),
        (2, f"{many_lines}\nown line\n{long_text}"),
        (3, f"{long_text}!"),
    ]
    assert [row[3] for row in assert_matches_brute_force(spark, rows, rule)] == [
        0,
        60_001,
        0,
    ]


def test_preserves_extra_columns_with_conflicting_names(spark, either_join):
    extra_columns = ("row", "dropped", "key", "n_lines", "digest", "word", "number")
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, f"a\n{FOOTER}"), (2, f"{FOOTER}\nb"), (3, None)],
        extra_columns,
    )
    deduplicated_df = remove_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == [
        (1, f"a\n{FOOTER}", *extra_columns),
        (2, "b", *extra_columns),
        (3, None, *extra_columns),
    ]
    assert collect_sorted_rows(deduplicate_lines(docs), "doc_id", "n_lines") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


@PARAMETRIZE_FILTER_MODES
def test_empty_input_returns_empty_output(spark, rule):
    assert deduplicate_lines(table(spark, DOCUMENT_SCHEMA, []), rule).isEmpty()


@PARAMETRIZE_FILTER_MODES
def test_most_unique_lines_are_filtered_before_the_shuffle(spark, rule):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat(sha2(string(id), 256), '\\n{FOOTER}') AS text"
    )
    counts_by_line_no = dict(
        collect_sorted_rows(find_candidate_lines(docs, rule).groupBy("line_no").count())
    )
    assert counts_by_line_no[1] == 30_000
    assert counts_by_line_no.get(0, 0) < 300


def test_sharded_filter_handles_many_blocks_and_shuffles_only_slots(spark, monkeypatch):
    for name, value in {"WORD_BITS": 7, "BLOCK_BITS": 8, "HASHES_AT_ONCE": 100}.items():
        monkeypatch.setattr(bloom, name, value)
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "sha2(string(id % 5500), 256) AS text"
    )
    with recorded_plans() as plans:
        candidate_ids = {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                find_candidate_lines(docs, LineDedupConfig(filter_bytes=0)), "doc_id"
            )
        }
    assert candidate_ids >= {*range(500), *range(5500, 6000)}
    assert len(candidate_ids) < 1100
    shuffled_columns = re.findall(r"Exchange .*\n.*\[(.*)\]", plans[-1])
    assert [set(re.findall(r"(\w+)#", columns)) for columns in shuffled_columns] == [
        {"shard", "asker", "slots"}
    ] * 2
    assert plans[-1].count("Exchange") == 2
    assert not plans.matching("words#")


def test_duplicate_filter_has_no_false_negatives_across_tasks_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "WORD_BITS", 6)
    monkeypatch.setattr(bloom, "HASHES_AT_ONCE", 1000)
    hashes = mix_hash64(np.random.default_rng(0).integers(0, 100_000, 20_000))
    packed_df = make_df(
        spark, "hashes", [(chunk.tobytes(),) for chunk in np.split(hashes, 40)]
    ).repartition(7)
    duplicate_filter = bloom.build_duplicate_filter(packed_df)
    distinct_hashes, counts = np.unique(hashes, return_counts=True)
    assert len(duplicate_filter.words) > 70
    assert duplicate_filter.suspects(distinct_hashes[counts > 1]).all()
    assert duplicate_filter.suspects(distinct_hashes[counts == 1]).mean() < 0.02


@pytest.mark.parametrize("settings", [{"min_documents": 1}, {"keeper": "any"}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match="at least two"):
        LineDedupConfig(**settings)
