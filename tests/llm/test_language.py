import itertools
import random
from collections import Counter

import numpy as np
import pytest

from offerloom.llm.language import (
    maximize_likelihood,
    select_mixture,
    train_language_model,
)
from tests.llm.corpus import BLANK_TEXTS, DOCUMENT_SCHEMA, SYLLABLES, prose, table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(prose(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(30)]
    edge_case_rows = [(prose(rng, 5000, "de"), None), (None, "xx"), ("", "en"), rows[0]]
    return train_language_model(
        table(spark, LABELLED_SCHEMA, rows + edge_case_rows, ["language", "count"])
    )


def identify(spark, model, texts):
    rows = (
        table(spark, DOCUMENT_SCHEMA, enumerate(texts))
        .select("doc_id", model.identify())
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_identifies_unseen_monolingual_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 25
    predictions = identify(
        spark,
        model,
        [prose(rng, rng.choice([5, 40, 400]), lang).title() for lang in languages],
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [(row.lang, row.proportions) for row in predictions] == [
        (lang, {lang: 1}) for lang in languages
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


@pytest.mark.parametrize(
    "shares",
    [
        {"en": 0.7, "ru": 0.3},
        {"de": 0.5, "fr": 0.3, "en": 0.2},
        {"fr": 0.95, "de": 0.05},
    ],
)
def test_estimates_language_proportions_of_multilingual_text(spark, model, shares):
    rng = random.Random(2)
    (prediction,) = identify(
        spark,
        model,
        [
            " ".join(
                prose(rng, round(600 * share), lang) for lang, share in shares.items()
            )
        ],
    )
    assert prediction.lang == max(shares, key=shares.get)
    assert prediction.proportions == pytest.approx(shares, abs=0.02)
    assert prediction.score == pytest.approx(max(shares.values()), abs=0.02)


def test_single_foreign_word_does_not_add_a_language(spark, model):
    (prediction,) = identify(spark, model, [f"{prose(random.Random(3), 200)} стножия"])
    assert prediction.proportions == {"en": 1}


def test_long_text_is_not_truncated(spark, model, long_text):
    (prediction,) = identify(
        spark, model, [f"{prose(random.Random(4), 50_000, 'de')} {long_text}"]
    )
    assert list(prediction.proportions) in (["en", "de"], ["de", "en"])
    assert prediction.lang == "en"


def test_only_texts_without_letters_are_undetermined(spark, model):
    *no_letters, unknown_script = identify(
        spark, model, [*BLANK_TEXTS, "12 + 34!", "😀\u0301", "漢字"]
    )
    assert {(row.lang, row.score, len(row.proportions)) for row in no_letters} == {
        ("und", 0, 0)
    }
    assert unknown_script.lang in model.languages
    assert unknown_script.score < 0.5


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, rows, expected):
    (prediction,) = identify(
        spark, train_language_model(table(spark, LABELLED_SCHEMA, rows)), ["same"]
    )
    assert (prediction.lang, round(prediction.score, 9)) == expected


@pytest.mark.parametrize("seed", range(10))
def test_selected_languages_maximize_penalized_likelihood(seed):
    rng = np.random.default_rng(seed)
    likelihoods = rng.dirichlet(np.full(300, 0.2), size=4).T + 1e-9
    counts = rng.multinomial(
        400, likelihoods @ rng.dirichlet(np.full(4, 0.4)) / (1 + 1e-6)
    )
    subsets = [
        list(subset)
        for size in range(1, 5)
        for subset in itertools.combinations(range(4), size)
    ]
    penalized_scores = [
        maximize_likelihood(likelihoods[:, subset], counts)[1]
        - 2 * np.log(401) * len(subset)
        for subset in subsets
    ]
    selected, _ = select_mixture(np.log(likelihoods), counts, np.zeros(4), penalty=2)
    assert sorted(selected) == subsets[np.argmax(penalized_scores)]


def test_proportions_match_grid_search_over_exact_ngram_counts(spark):
    rng = random.Random(3)
    training_texts = {lang: prose(rng, 40, lang) for lang in ("de", "en")}
    mixed_words = [
        *training_texts["de"].split()[:21],
        *training_texts["en"].split()[:9],
        "a",
        "sh",
        "ch",
    ]

    def extract_ngrams(word):
        padded = f" {word} "
        return [
            padded[i : i + size]
            for size in (1, 2, 3, 4)
            for i in range(max(1, len(padded) - size + 1))
        ]

    def log_likelihood(word, text):
        counts = Counter(
            ngram
            for training_word in text.split()
            for ngram in extract_ngrams(training_word)
        )
        return (
            sum(
                np.log(0.999 * counts[ngram] / counts.total() + 0.001 / 2**17)
                for ngram in extract_ngrams(word)
            )
            / 4
        )

    log_likelihoods = np.array(
        [
            [log_likelihood(word, text) for text in training_texts.values()]
            for word in mixed_words
        ]
    )
    likelihoods = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ).clip(min=1e-4)
    shares = np.linspace(0, 1, 2001)
    best_share = shares[np.log(likelihoods @ [shares, 1 - shares]).sum(axis=0).argmax()]
    model = train_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [(text, lang) for lang, text in training_texts.items()],
        )
    )
    (prediction,) = identify(spark, model, [" ".join(mixed_words)])
    assert prediction.proportions == pytest.approx(
        {"de": best_share, "en": 1 - best_share}, abs=0.002
    )
