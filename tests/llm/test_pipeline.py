"""End-to-end pipeline tests on a synthetic corpus with documents targeting each stage."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from offerloom.llm import queries
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_arrow_table,
    apply_random_edits,
    add_insults,
    junk,
    prose,
    table,
)
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, key string, score string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
CLEAN, TOXIC = range(400), range(400, 480)
UNIDENTIFIED = range(500, 505)
COPIES = range(600, 620)
LEAKS = range(700, 705)


def write_corpus(data_dir, documents, labels, benchmark):
    tables = {
        "documents": (DOCUMENT_SCHEMA, documents),
        "labels": (LABEL_SCHEMA, labels),
        "benchmark": ("item_id bigint, text string", benchmark),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    languages = rng.choices(["en", "de", "fr"], [6, 2, 2], k=480)
    texts = [
        junk(rng, 60) if n % 10 == 0 and lang == "en" else prose(rng, 60, lang)
        for n, lang in enumerate(languages)
    ]
    benchmark_items = [prose(rng, 20) for _ in LEAKS]
    multilingual_text = " ".join(prose(rng, 30, lang) for lang in ("en", "de", "fr"))
    rows = [
        *((n, texts[n], languages[n]) for n in (*CLEAN, 1, 1)),
        *((n, add_insults(rng, texts[n]), languages[n]) for n in TOXIC),
        *(
            (n, text, None)
            for n, text in zip(UNIDENTIFIED, [*BLANK_TEXTS, "1 2 3", multilingual_text])
        ),
        *((n, f"{texts[n % 5]} {prose(rng, n % 2)}", None) for n in COPIES),
        *(
            (n, f"{prose(rng, 200)} {item} {prose(rng, 50)}", "en")
            for n, item in zip(LEAKS, benchmark_items)
        ),
    ]
    labels = [(n, int("$" not in texts[n]), int(n in TOXIC)) for n in range(0, 480, 2)]
    return (
        [(*row, "key", None) for row in rows],
        [*labels, labels[0], (3, None, None), (None, 1, 1)],
        list(enumerate(benchmark_items)),
    )


def test_each_stage_removes_only_its_target_documents(
    spark, tmp_path, corpus, monkeypatch
):
    stage_inputs = []

    def record_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            collect_sorted_rows(docs)
        ) or stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )

    mixed_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, write_corpus(tmp_path, *corpus))
    )

    ids_by_stage = [{row[0] for row in rows} for rows in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == list(map(set, (TOXIC, UNIDENTIFIED, COPIES, LEAKS)))
    assert stage_inputs[-1] == corpus[0][: len(CLEAN)]
    assert {row[:-1] for row in mixed_rows} < set(stage_inputs[-1])
    assert sum(row[2] == "de" for row in mixed_rows) > 1.1 * sum(
        row[2] == "de" for row in stage_inputs[-1]
    )


def test_heavily_duplicated_toxic_text_causes_no_false_positives(
    spark, tmp_path, corpus
):
    documents, labels, benchmark = corpus
    toxic_row = next(row for row in documents if row[0] in TOXIC)
    duplicate_ids = range(1000, 1500)
    data_dir = write_corpus(
        tmp_path,
        [*documents, *((n, *toxic_row[1:]) for n in duplicate_ids)],
        [*labels, *((n, 1, 1) for n in duplicate_ids)],
        benchmark,
    )
    flagged_df = queries.toxicity_scores(spark, data_dir).where("predicted = 1")
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (n,) for n in (*TOXIC, *duplicate_ids)
    ]


def test_near_duplicates_of_long_toxic_text_do_not_affect_other_predictions(
    spark, tmp_path, corpus
):
    documents, labels, benchmark = corpus
    rng = random.Random(1)
    duplicate_ids = range(1000, 1300)
    toxic_text = add_insults(
        rng, " ".join(prose(rng, 1000, lang) for lang in ("en", "de", "fr"))
    )
    data_dir = write_corpus(
        tmp_path,
        [
            *documents,
            *(
                (n, apply_random_edits(rng, toxic_text, 5), "en", "key", None)
                for n in duplicate_ids
            ),
        ],
        [*labels, *((n, 1, 1) for n in duplicate_ids[::2])],
        benchmark,
    )
    flagged_df = queries.toxicity_scores(spark, data_dir).where("predicted = 1")
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (n,) for n in (*TOXIC, *duplicate_ids)
    ]


def test_every_stage_preserves_long_clean_text_and_conflicting_columns(
    spark, tmp_path, corpus, long_text
):
    extra_columns = "copy key row_key n_copies place item_id component_id id found rate word number".split()
    rows = [(9000, long_text), (9001, prose(random.Random(5), 80))]
    data_dir = write_corpus(tmp_path, *corpus)
    docs = table(spark, "doc_id bigint, text string", rows, extra_columns)
    for _, stage in corpus_pipeline.STAGES:
        assert collect_sorted_rows(stage(spark, docs, data_dir), *docs.columns) == [
            (*row, *extra_columns) for row in rows
        ]


def test_empty_input_returns_empty_output(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "key", "score", "copy"],
        0,
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory, corpus, query):
    documents, labels, benchmark = corpus
    held_out_ids = {
        row[0] for row in documents if zlib.crc32(str(row[0]).encode()) % 4 == 2
    }
    mislabelled_corpus = (
        [
            (*row[:2], "xx", *row[3:]) if row[0] in held_out_ids else row
            for row in documents
        ],
        [(row[0], 0, 1) if row[0] in held_out_ids else row for row in labels],
        benchmark,
    )
    baseline_scores, mislabelled_scores = (
        collect_sorted_rows(
            query(spark, write_corpus(tmp_path_factory.mktemp("corpus"), *tables)),
            "doc_id",
            "held_out",
            "score",
        )
        for tables in (corpus, mislabelled_corpus)
    )
    assert {
        doc_id for doc_id, is_held_out, _ in baseline_scores if is_held_out
    } == held_out_ids
    assert [row[2] for row in baseline_scores] == pytest.approx(
        [row[2] for row in mislabelled_scores]
    )
