import math
import random
from collections import Counter

import numpy as np
import pytest

from offerloom.llm.domains import train_domain_classifier
from offerloom.llm.mixing import (
    MixtureConfig,
    MixtureError,
    fit_rates,
    apply_mixing_rates,
    mixing_rates,
)
from offerloom.llm.queries import MIXTURE
from tests.llm.corpus import BLANK_TEXTS, DOCUMENT_SCHEMA, prose, table
from tests.support import recorded_plans, collect_sorted_rows

LABELLED_SCHEMA = "text string, domain string"
MEMBERSHIP_SCHEMA = (
    "doc_id bigint, n_rows bigint, n_tokens bigint, posteriors array<double>"
)
CONFLICTING_COLUMNS = ("key", "row_key", "n_copies", "rate", "token", "place")
WEIGHTS = {"de": 0.3, "en": 0.2, "fr": 0.5}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(prose(rng, 100, lang), lang) for lang in WEIGHTS for _ in range(40)]
    return table(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "xx"), ("no domain", None)],
        ["bucket", "overall"],
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return train_domain_classifier(labelled)


def fit_sampling_rates(spark, token_counts, posteriors, config):
    rows = [
        (doc_id, 1, n_tokens, doc_posteriors)
        for doc_id, (n_tokens, doc_posteriors) in enumerate(
            zip(token_counts.tolist(), posteriors.tolist())
        )
    ]
    rates_df = fit_rates(
        table(spark, MEMBERSHIP_SCHEMA, rows), list(config.weights), config
    )
    return np.array(
        [rate for _, rate in collect_sorted_rows(rates_df, "doc_id", "rate")]
    )


def test_mixed_corpus_matches_target_weights(spark, classifier, either_join):
    rng = random.Random(1)
    languages = rng.choices(list(WEIGHTS), [2, 6, 2], k=1500)
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, prose(rng, rng.randint(20, 60), lang))
            for n, lang in enumerate(languages)
        ],
        CONFLICTING_COLUMNS,
    )

    rates_df = mixing_rates(docs, classifier, MixtureConfig(WEIGHTS))

    rows = sorted(rates_df.collect())
    total_tokens = sum(row.n_tokens for row in rows)
    assert [row.domain for row in rows] == languages
    expected_shares = {
        lang: sum(row.rate * row.n_tokens * row.posteriors[lang] for row in rows)
        / total_tokens
        for lang in WEIGHTS
    }
    assert expected_shares == pytest.approx(WEIGHTS, abs=1e-4)
    mixed_rows = collect_sorted_rows(apply_mixing_rates(docs, rates_df))
    sampled_shares = Counter()
    for doc_id, text, *_ in mixed_rows:
        sampled_shares[languages[doc_id]] += len(text.split()) / total_tokens
    assert sampled_shares == pytest.approx(WEIGHTS, abs=0.03)
    assert [(row[0], *row[2:]) for row in mixed_rows] == [
        (row.doc_id, *CONFLICTING_COLUMNS, copy_index + 1)
        for row in rows
        for copy_index in range(row.n_copies)
    ]


def test_soft_memberships_meet_targets_with_some_zero_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 1000, 300)
    posteriors = rng.dirichlet([1, 3, 1], 300)
    rates = fit_sampling_rates(
        spark,
        token_counts,
        posteriors,
        MixtureConfig({"a": 0.35, "b": 0.3, "c": 0.35}, max_rate=50),
    )
    assert rates * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [0.35, 0.3, 0.35], abs=1e-4
    )
    assert rates.min() == 0


@pytest.mark.parametrize("doubt", [0, 0.01])
def test_rare_domain_is_upsampled_to_its_target(spark, caplog, doubt):
    domains = np.repeat(
        np.arange(5), [1 if name == "es" else 25 for name in MIXTURE.weights]
    )
    token_counts = np.full(len(domains), 100)
    posteriors = (1 - doubt) * np.eye(5)[domains] + doubt / 5
    rates = fit_sampling_rates(spark, token_counts, posteriors, MIXTURE)
    assert rates * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        list(MIXTURE.weights.values()), abs=1e-4
    )
    assert "misses its targets" not in caplog.text


@pytest.mark.parametrize(
    ("present", "n_documents"),
    [(["de", "en"], 24), (["de", "en"], 6000), (["en"], 6000)],
)
def test_missing_domain_weight_is_redistributed_at_any_corpus_size(
    spark, classifier, present, n_documents
):
    rng = random.Random(2)
    texts = [
        prose(rng, 40, present[n % len(present)]) if n % 25 else "unheard of"
        for n in range(n_documents)
    ]
    rows = mixing_rates(
        table(spark, DOCUMENT_SCHEMA, enumerate(texts)),
        classifier,
        MixtureConfig(WEIGHTS),
    ).collect()
    domain_tokens = np.array(
        [
            sum(row.rate * row.n_tokens * row.posteriors[lang] for row in rows)
            for lang in present
        ]
    )
    weights = np.array([WEIGHTS[lang] for lang in present])
    assert domain_tokens / domain_tokens.sum() == pytest.approx(
        weights / weights.sum(), abs=2e-4
    )
    assert all(0.7 < row.rate < 1.4 for row in rows)


def test_posteriors_match_reference_naive_bayes(spark):
    examples = [("x y y", "a"), ("x, x", "a"), ("y z", "b")]
    counts = {"a": Counter("xyyx,x"), "b": Counter("yz")}
    corpus_counts = counts["a"] + counts["b"]
    priors = {"a": 2 / 3, "b": 1 / 3}
    tokens = ["z", "x", "x", ",", "unseen"]

    def unnormalized_posterior(domain):
        domain_counts = counts[domain]
        log_probs = [
            math.log(
                0.9 * domain_counts[token] / domain_counts.total()
                + 0.1 * corpus_counts[token] / 8
            )
            for token in tokens[:-1]
        ]
        return priors[domain] * math.exp(sum(log_probs) / math.sqrt(len(tokens)))

    docs = table(spark, DOCUMENT_SCHEMA, [(1, " ".join(tokens))])
    (row,) = (
        train_domain_classifier(table(spark, LABELLED_SCHEMA, examples))
        .posteriors(docs)
        .collect()
    )
    assert row.posteriors == pytest.approx(
        [
            unnormalized_posterior(domain)
            / (unnormalized_posterior("a") + unnormalized_posterior("b"))
            for domain in "ab"
        ]
    )


def test_infeasible_targets_raise_or_use_least_squares_rates_if_allowed(spark, caplog):
    token_counts = np.array([100, 100])
    posteriors = np.array([[0.8, 0.2], [0.4, 0.6]])
    with pytest.raises(MixtureError, match="misses its targets"):
        fit_sampling_rates(
            spark,
            token_counts,
            posteriors,
            MixtureConfig({"a": 1, "b": 0}, max_steps=3),
        )
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, MixtureConfig({"a": 1, "b": 0}, allowed_miss=1)
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 4, 401)] * 2), -1).reshape(-1, 2)
    losses = (
        (grid * token_counts @ posteriors - [200, 0]) ** 2 / (token_counts @ posteriors)
    ).sum(axis=1)
    assert rates == pytest.approx(grid[losses.argmin()], abs=0.02)
    assert "misses its targets" in caplog.text


def test_edge_case_rows_have_well_defined_rates(spark, classifier, long_text):
    rows = [*enumerate(BLANK_TEXTS), (3, long_text), *[(None, "thing whly")] * 3]
    docs = table(spark, DOCUMENT_SCHEMA, rows, ["copy"])
    rates_df = mixing_rates(
        docs,
        classifier,
        MixtureConfig({"en": 1, "absent": 5}, total_tokens=2 * 700_006),
    )
    actual = collect_sorted_rows(
        rates_df.selectExpr("doc_id", "n_rows", "n_tokens", "domain", "round(rate, 1)")
    )
    assert actual == [
        *((n, 1, 0, "de", 0) for n in range(3)),
        (3, 1, 700_000, "en", 2),
        (None, 3, 2, "en", 2),
    ]
    mixed_table = apply_mixing_rates(docs, rates_df).toArrow()
    assert collect_sorted_rows(mixed_table, "doc_id", "_copy") == [
        (3, 1),
        (3, 2),
        *[(None, 1)] * 3,
        *[(None, 2)] * 3,
    ]
    assert set(collect_sorted_rows(mixed_table, "copy")) == {("copy",)}


def test_handles_empty_corpus_and_empty_training_set(spark, classifier):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "some text")])
    assert mixing_rates(docs.limit(0), classifier, MixtureConfig(WEIGHTS)).count() == 0
    untrained_rates_df = mixing_rates(
        docs,
        train_domain_classifier(table(spark, LABELLED_SCHEMA, [])),
        MixtureConfig(WEIGHTS),
    )
    assert collect_sorted_rows(untrained_rates_df, "domain", "rate", "n_copies") == [
        (None, 1, 1)
    ]


def test_plans_have_no_python_udfs_or_cross_joins(spark, labelled):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "thing whly"), (2, "schung zu")])
    with recorded_plans() as plans:
        collect_sorted_rows(
            apply_mixing_rates(
                docs,
                mixing_rates(
                    docs, train_domain_classifier(labelled), MixtureConfig(WEIGHTS)
                ),
            )
        )
    assert not plans.matching("Python|Pandas|InArrow|Cartesian|NestedLoop")
