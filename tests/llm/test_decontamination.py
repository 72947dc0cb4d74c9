import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from offerloom.definitions import resolve_sql
from offerloom.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    find_leaks,
    remove_leaks,
)
from offerloom.llm.queries import SQL_FOLDERS
from offerloom.llm.text.words import plain_words
from tests.llm.corpus import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    make_arrow_table,
    apply_random_edits,
    prose,
    table,
)
from tests.support import recorded_plans, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"
CONFLICTING_COLUMNS = ("item_id", "containment", "key")


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def extract_ngrams(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {
        tuple(words[start : start + size])
        for size in range(1, 6)
        for start in range(len(words) - size + 1)
    }


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(threshold=0.5, n_hashes=96, index_bytes=15_000),
    ],
)
def test_leaks_match_brute_force(spark, search):
    rng = random.Random(0)
    questions = [
        prose(rng, count)
        for count in (1, 3, 5, 6, 9, 9, 12, 20, 35, 36, 70, 300)
        for _ in range(3)
    ]
    items = [
        *enumerate(questions + BLANK_TEXTS),
        (20, questions[20]),
        (None, questions[21]),
        (77, "?!"),
    ]
    texts = [
        f"{prose(rng, rng.choice([0, 30, 2000]))} {apply_random_edits(rng, text, n_edits)}"
        for text in questions
        for n_edits in range(4)
    ]
    question_words = questions[-1].split()
    texts += [
        " ".join([*question_words[150:], prose(rng, 3000), *question_words[:150]]),
        questions[22].upper().replace(" ", ",\n"),
    ]
    docs = [*enumerate(texts + BLANK_TEXTS), (80, texts[80]), (None, texts[80])]

    with recorded_plans() as plans:
        leaks_df = find_leaks(
            table(spark, DOCUMENT_SCHEMA, docs, CONFLICTING_COLUMNS),
            table(spark, ITEM_SCHEMA, items, ["doc_id"]),
            search,
        )
    assert len(plans.matching(r"MapInArrow (leaks|sketch)\(")) == 1

    doc_sets = [(doc_id, extract_ngrams(text)) for doc_id, text in docs]
    item_sets = [(item_id, shingles(text)) for item_id, text in set(items)]
    pairs = [
        (doc_id, item_id, len(doc_ngrams & item_shingles), len(item_shingles))
        for doc_id, doc_ngrams in doc_sets
        for item_id, item_shingles in item_sets
        if item_shingles
    ]
    expected = Counter(
        (*pair, pair[2] / pair[3])
        for pair in pairs
        if pair[2] / pair[3] >= search.threshold
    )
    assert Counter(collect_sorted_rows(leaks_df)) == expected
    assert any(leak[-1] == search.threshold for leak in expected)


def test_detects_short_item_at_end_of_long_document(spark, long_text, either_join):
    item = "what is the made up capital of nowhere"
    docs = [
        (1, f"{long_text} {item}"),
        (2, "clean"),
        (None, item),
        (None, "clean too"),
        (3, None),
        (3, item),
    ]
    clean_df = remove_leaks(
        table(spark, DOCUMENT_SCHEMA, docs, CONFLICTING_COLUMNS),
        table(spark, ITEM_SCHEMA, [(0, item)]),
    )
    assert collect_sorted_rows(clean_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, "clean"), (3, None), (None, "clean too")]
    ]


def test_detects_items_shorter_than_shingle_size_in_longer_documents(spark):
    # Synthetic items and documents.
    items = [
        (1, "zorp"),
        (2, "Blue zorp"),
        (3, "a blue zorp"),
        (4, "name a blue zorp"),
        (5, "blue, zorp!"),
    ]
    docs = [
        (1, "now NAME a blue\nzorp or a blue zorp"),
        (2, "zorp is not a blue one"),
        (3, "a blue zorps"),
        (4, None),
    ]
    expected = [
        (doc_id, item_id, 1, 1, 1.0)
        for doc_id, item_id in [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1)]
    ]
    assert (
        collect_sorted_rows(
            find_leaks(
                table(spark, DOCUMENT_SCHEMA, docs), table(spark, ITEM_SCHEMA, items)
            )
        )
        == expected
    )
    with duckdb.connect() as conn:
        conn.register("documents", make_arrow_table(DOCUMENT_SCHEMA, docs))
        conn.register("benchmark", make_arrow_table(ITEM_SCHEMA, items))
        assert (
            sorted(conn.sql(resolve_sql("benchmark_leaks", SQL_FOLDERS)).fetchall())
            == expected
        )


def test_phrase_shared_by_all_items_yields_few_candidates(spark):
    rng = random.Random(0)
    phrase = "which of the following is"
    index = ItemIndex(
        make_arrow_table(
            ITEM_SCHEMA, [(n, f"{phrase} {prose(rng, 60)}") for n in range(500)]
        ),
        LeakSearchConfig(),
    )
    doc_shingles = (
        plain_words(pa.array([f"{phrase} {prose(rng, 500)}"])).shingles(5).as_sets()
    )
    assert sum(len(items) for _, items in index.candidates(doc_shingles)) < 25


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_returns_no_leaks(spark, docs, items):
    assert (
        find_leaks(
            table(spark, DOCUMENT_SCHEMA, docs), table(spark, ITEM_SCHEMA, items)
        ).count()
        == 0
    )


def test_oversized_benchmark_without_words_returns_no_leaks(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "a"), (2, None)])
    items = table(spark, ITEM_SCHEMA, [(1, "?!")])
    assert find_leaks(docs, items, LeakSearchConfig(index_bytes=0)).isEmpty()


def test_rejects_too_few_hash_functions():
    with pytest.raises(ValueError, match="too few"):
        LeakSearchConfig(n_hashes=8)
