import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr

from offerloom.llm.quality import fit_importance, resample
from tests.llm.corpus import BLANK_TEXTS, DOCUMENT_SCHEMA, junk, prose, table
from tests.support import collect_sorted_rows, session_settings

CONFLICTING_COLUMNS = ("log_weight", "noise", "selected", "place")


def test_importance_weights_match_ngram_likelihood_ratio(spark):
    target_texts = ["A b, c", "a b"]
    raw_texts = ["a b, c", "c c d!", "a b", "a b"]
    n_buckets = 1 << 20
    docs = table(spark, DOCUMENT_SCHEMA, enumerate(raw_texts))
    model = fit_importance(
        table(spark, DOCUMENT_SCHEMA, enumerate(target_texts)),
        docs,
        n_buckets,
        smoothing=2 / n_buckets,
    )

    def extract_features(text):
        tokens = text.lower().replace(",", " ,").replace("!", " !").split()
        return [*tokens, *zip(tokens, tokens[1:])]

    target_counts, raw_counts = (
        Counter(feature for text in texts for feature in extract_features(text))
        for texts in (target_texts, raw_texts)
    )
    raw_probs = {
        feature: (count + 1) / (raw_counts.total() + n_buckets)
        for feature, count in raw_counts.items()
    }
    ratios = {
        feature: (target_counts[feature] / p + 2) / (target_counts.total() + 2)
        for feature, p in raw_probs.items()
    }
    expected = [
        sum(math.log(ratios[feature]) for feature in extract_features(text))
        for text in raw_texts
    ]
    assert [
        weight
        for _, weight in collect_sorted_rows(docs.select("doc_id", model.log_weight()))
    ] == pytest.approx(expected)


def test_selects_unseen_prose_and_rejects_junk(spark, long_text):
    rng = random.Random(0)
    target_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(None, None), *((n, prose(rng, 2000)) for n in range(100))],
        CONFLICTING_COLUMNS,
    )
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, (prose if n % 3 else junk)(rng, 80)) for n in range(300)],
        CONFLICTING_COLUMNS,
    )
    model = fit_importance(target_df, docs)
    assert collect_sorted_rows(resample(docs, model, 200), "doc_id", "selected") == [
        (n, n % 3 > 0) for n in range(300)
    ]
    edge_case_df = table(
        spark,
        DOCUMENT_SCHEMA,
        enumerate([*BLANK_TEXTS, long_text, f"{long_text} {junk(rng, 500)}"]),
    )
    *blank_weights, clean_weight, junk_suffix_weight = (
        weight
        for _, weight in collect_sorted_rows(
            edge_case_df.select("doc_id", model.log_weight())
        )
    )
    assert blank_weights == [0, 0, 0]
    assert junk_suffix_weight < clean_weight


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    class StubImportanceModel:
        def log_weight(self):
            return expr("if(doc_id % 2 = 0, ln(3), 0)")

    docs = spark.range(100_000).selectExpr("id AS doc_id", "'' AS text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        baseline_df, repartitioned_df = (
            resample(df, StubImportanceModel(), 2000)
            for df in (docs, docs.repartition(3))
        )
    sampled_ids = collect_sorted_rows(baseline_df.where("selected"), "doc_id")
    assert sampled_ids == collect_sorted_rows(
        repartitioned_df.orderBy(desc("gumbel_key")).limit(2000), "doc_id"
    )
    assert sum(doc_id % 2 == 0 for (doc_id,) in sampled_ids) == pytest.approx(
        1500, abs=70
    )


@pytest.mark.parametrize(("n_rows", "k"), [(5, 2), (5, 0), (2, 9), (0, 3)])
def test_selects_exactly_k_tied_rows_with_empty_target(spark, n_rows, k):
    docs = table(spark, DOCUMENT_SCHEMA, [(None, "the same")] * n_rows)
    rows = resample(docs, fit_importance(docs.limit(0), docs), k).collect()
    assert (len(rows), sum(row.selected for row in rows)) == (n_rows, min(k, n_rows))
    assert [row.log_weight for row in rows] == pytest.approx([0] * n_rows)


def test_blank_texts_are_ranked_last(spark):
    rng = random.Random(0)
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        enumerate([*BLANK_TEXTS, prose(rng, 50), junk(rng, 500)]),
    )
    model = fit_importance(docs.where("doc_id = 3"), docs, n_buckets=64, smoothing=0.01)
    assert collect_sorted_rows(
        resample(docs, model, 2).where("selected"), "doc_id"
    ) == [(3,), (4,)]
