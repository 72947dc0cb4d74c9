"""Test the queries on the sample tables against reference SQL where possible, otherwise against held-out labels."""

import duckdb
import pyarrow.parquet as pq
import pytest

from offerloom.definitions import resolve_sql
from offerloom.llm import queries
from offerloom.llm.quality import fit_importance, resample
from tests.support import assert_same_rows, collect_sorted_rows


def ask(data_dir, sql, **tables):
    with duckdb.connect() as connection:
        for name in (
            "documents",
            "labels",
            "benchmark",
            "pages",
            "embeddings",
            "conversations",
        ):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.chat_digests, "chat_digests"),
        (queries.url_verdicts, "rule_verdicts"),
        (queries.embedding_duplicates, "embedding_duplicates"),
        (queries.warc_round_trip, "warc_round_trip"),
        (queries.benchmark_leaks, "benchmark_leaks"),
        (queries.trigram_duplicates, "trigram_duplicates"),
        (queries.deduplicated_lines, "deduplicated_lines"),
        (queries.fill_in_middle_examples, "fill_in_middle"),
    ],
)
def test_query_matches_reference_sql(spark, sample, query, name):
    expected = ask(sample, resolve_sql(name, queries.SQL_FOLDERS))
    assert expected.num_rows > 0
    assert_same_rows(query(spark, str(sample)), expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, sample):
    sql = "SELECT toxic, avg(predicted) FROM scored JOIN labels USING (doc_id) WHERE held_out GROUP BY toxic"
    flag_rates = dict(
        collect_sorted_rows(
            ask(sample, sql, scored=queries.toxicity_scores(spark, str(sample)))
        )
    )
    # With fewer than 40 positive examples, the model can only learn insults in the most frequent language.
    assert flag_rates[1] >= 0.6
    assert flag_rates[0] <= 0.03


def test_language_identification_accuracy_on_held_out_set(spark, sample):
    sql = "SELECT count(*), avg((lang = lang_pred)::INT) FROM found JOIN documents USING (doc_id) WHERE held_out"
    ((count, accuracy),) = collect_sorted_rows(
        ask(sample, sql, found=queries.document_languages(spark, str(sample)))
    )
    assert 200 < count < 300
    assert accuracy >= 0.99


def test_resampling_favors_high_quality_documents(spark, sample):
    sql = "SELECT quality, avg(CAST(selected AS INT)) FROM drawn JOIN labels USING (doc_id) GROUP BY quality"
    selection_rates = dict(
        collect_sorted_rows(
            ask(sample, sql, drawn=queries.quality_resampling(spark, str(sample)))
        )
    )
    assert selection_rates[1] >= 0.98
    assert selection_rates[0] <= 0.25


def test_resampling_generalizes_to_held_out_set(spark, sample):
    docs, labels = (
        queries.read_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    training_labels = labels.where(~queries.held_out())
    model = fit_importance(
        docs.join(training_labels.where("quality = 1"), "doc_id", "left_semi"), docs
    )
    resampled_df = resample(
        docs,
        model,
        round(training_labels.selectExpr("avg(quality)").first()[0] * docs.count()),
    )
    sql = "SELECT quality, avg(CAST(selected AS INT)) FROM drawn JOIN labels USING (doc_id) GROUP BY quality"
    selection_rates = dict(
        collect_sorted_rows(
            ask(sample, sql, drawn=resampled_df.where(queries.held_out()))
        )
    )
    assert selection_rates[1] >= 0.9
    assert selection_rates[0] <= 0.4


def test_mixing_rates_match_production_weights(spark, sample):
    rows = queries.domain_mixing_rates(spark, str(sample)).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    weights = queries.MIXTURE.weights
    shares = {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        / total_tokens
        for domain in weights
    }
    assert shares == pytest.approx(weights, abs=1e-4)


def test_every_conversation_is_formatted(spark, sample):
    expected = ask(sample, "SELECT DISTINCT conv_id FROM conversations")
    assert collect_sorted_rows(
        queries.formatted_conversations(spark, str(sample)), "conv_id"
    ) == collect_sorted_rows(expected)
