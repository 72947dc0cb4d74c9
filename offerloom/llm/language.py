"""Language identification that treats each text as a mixture of languages.

Each language is modeled by the character n-grams within its words. Each word of a text is assumed to come from one
language, and expectation-maximization (EM) estimates the mixture proportions. Languages are added greedily in order of
weight as long as each improves the log-likelihood by more than a penalty, following Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (2014).

Training aggregates n-gram counts in Spark into a table of bounded size. Prediction is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from offerloom.llm.text.columns import sum_count_arrays, per_text, sanitize_utf8
from offerloom.llm.text.ragged import RaggedArray
from offerloom.llm.text.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    letter_words,
    hash_ngrams,
)

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
MAX_LANGUAGES = 1024
MAX_BUCKETS = 1 << 17

# Floor on a word's likelihood relative to its best language, so that an outlier such as a name has limited influence.
MIN_RELATIVE_LIKELIHOOD = 1e-4
EM_TOLERANCE = 1e-4
MAX_EM_STEPS = 200

RESULT_TYPE = "struct<lang: string, score: double, proportions: map<string, double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams (rows) per language (columns), and the log prior of each language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def identify(self, text: str | Column = "text", penalty: float = 2.0) -> Column:
        """Return a struct with the primary language `lang`, a `score` and the language `proportions` of each full text.

        Each additional language must improve the log-likelihood by `penalty * log(n_words + 1)`. The score is the
        primary language's proportion times the posterior probability that the words assigned to it are in that
        language. Texts that are null or contain no letters get `UNDETERMINED`, score 0 and empty proportions, as do
        all texts if the model has no languages. Ties are broken alphabetically.
        """
        arrow_type = pa.struct(
            {
                "lang": pa.string(),
                "score": pa.float64(),
                "proportions": pa.map_(pa.string(), pa.float64()),
            }
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            words = letter_words(texts)
            word_scores = self._word_log_likelihoods(words)
            word_counts = (
                np.unique(words.texts.row(row), return_counts=True)
                for row in range(len(texts))
            )
            return pa.array(
                [
                    self._describe(word_scores[ids], counts, penalty)
                    for ids, counts in word_counts
                ],
                arrow_type,
            )

        return per_text(
            text,
            predict_batch,
            RESULT_TYPE,
            CHUNK_BYTES // (1 + len(self.languages) // 16),
        )

    def _word_log_likelihoods(self, words: TokenizedTexts) -> np.ndarray:
        """Return each distinct word's log-likelihood per language, relative to its most likely language."""
        if not self.languages:
            return np.zeros((len(words.vocabulary), 0))
        buckets_by_size = _ngram_buckets_by_size(words, len(self.log_probabilities))
        # Each n-gram size covers the whole word, so average across sizes to count the word only once.
        means = np.mean(
            [
                buckets.holding(self.log_probabilities[buckets.values]).sums()
                for buckets in buckets_by_size
            ],
            0,
            np.float64,
        )
        return np.maximum(
            means - means.max(axis=1, keepdims=True), np.log(MIN_RELATIVE_LIKELIHOOD)
        )

    def _describe(
        self, log_likelihoods: np.ndarray, counts: np.ndarray, penalty: float
    ) -> tuple:
        if not log_likelihoods.size:
            return UNDETERMINED, 0.0, []
        selected, proportions = select_mixture(
            log_likelihoods, counts, self.log_priors, penalty
        )
        if len(selected) > 1:
            weighted = np.exp(log_likelihoods[:, selected]) * proportions
            counts = counts * weighted[:, 0] / weighted.sum(axis=1)
        log_joint = counts @ log_likelihoods + self.log_priors
        posterior = np.exp(log_joint[selected[0]] - np.logaddexp.reduce(log_joint))
        names = [self.languages[language] for language in selected]
        return (
            names[0],
            float(proportions[0] * posterior),
            list(zip(names, proportions.tolist())),
        )


def train_language_model(
    labelled_df: DataFrame, smoothing: float = 0.001, max_cells: int = 1 << 23
) -> LanguageModel:
    """Train a model on all rows with a non-null `text` and `lang`. Duplicate rows are counted each time.

    `smoothing` is the fraction of each language's probability mass spread uniformly over all n-grams. The probability
    table has at most `max_cells` entries, so with the default, more than 64 languages means fewer hash buckets each.
    """
    labelled_df = labelled_df.where("text IS NOT NULL AND lang IS NOT NULL")
    language_counts = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not language_counts:
        return LanguageModel((), np.zeros((1, 0), np.float32), np.zeros(0))
    languages, n_texts = zip(*language_counts)
    shape = n_buckets, n_languages = min(MAX_BUCKETS, max_cells // len(languages)), len(
        languages
    )

    def count_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        words = letter_words(chunk["text"])
        pair_ids = words.texts.values.astype(np.int64) * n_languages + np.repeat(
            chunk["language"], words.texts.lengths
        )
        pair_ids, pair_counts = np.unique(pair_ids, return_counts=True)
        cells, weights = [], []
        for buckets in _ngram_buckets_by_size(words, n_buckets):
            word_buckets = buckets.take(pair_ids // n_languages)
            cells.append(
                word_buckets.values * n_languages
                + np.repeat(pair_ids % n_languages, word_buckets.lengths)
            )
            weights.append(np.repeat(pair_counts, word_buckets.lengths))
        return np.bincount(
            np.concatenate(cells), np.concatenate(weights), n_buckets * n_languages
        ).reshape(shape)

    language_index = array_position(lit(list(languages)), col("lang")) - 1
    counts = sum_count_arrays(
        labelled_df.select(sanitize_utf8(), language_index.alias("language")),
        count_ngrams,
        shape,
    )
    probabilities = (1 - smoothing) * counts / counts.sum(axis=0).clip(
        min=1
    ) + smoothing / n_buckets
    return LanguageModel(
        languages,
        np.log(probabilities).astype(np.float32),
        np.log(np.divide(n_texts, sum(n_texts))),
    )


def select_mixture(
    log_likelihoods: np.ndarray,
    counts: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select a text's languages and their proportions, largest first, from its distinct words (rows) and counts."""
    n_words = counts.sum()
    totals = counts @ log_likelihoods
    best = np.argmax(totals + log_priors)
    selected = np.array([best])
    proportions = np.ones(1)
    score = totals[best]
    likelihoods = np.exp(log_likelihoods)
    min_gain = penalty * np.log(n_words + 1)
    # Jensen's inequality gives an upper bound on the gain of any mixture, which lets most texts skip EM entirely.
    if (
        n_words
        * np.log(((counts / likelihoods[:, best]) @ likelihoods).max() / n_words)
        <= min_gain
    ):
        return selected, proportions
    for language in np.argsort(
        -maximize_likelihood(likelihoods, counts)[0], kind="stable"
    ):
        if language != best:
            candidate = np.append(selected, language)
            candidate_proportions, candidate_score = maximize_likelihood(
                likelihoods[:, candidate], counts
            )
            if candidate_score - min_gain <= score:
                break
            selected = candidate
            proportions = candidate_proportions
            score = candidate_score
    order = np.lexsort([selected, -proportions])
    return selected[order], proportions[order]


def maximize_likelihood(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the proportions of the given languages (columns) with EM, and return them with the log-likelihood."""
    frequencies = counts / counts.sum()
    proportions = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(MAX_EM_STEPS):
        previous = proportions
        proportions = proportions * (
            (frequencies / (likelihoods @ proportions)) @ likelihoods
        )
        if np.abs(proportions - previous).max() < EM_TOLERANCE:
            break
    return proportions, counts @ np.log(likelihoods @ proportions)


def _ngram_buckets_by_size(words: TokenizedTexts, n_buckets: int) -> list[RaggedArray]:
    spellings = words.spellings()
    hashes_by_size = (hash_ngrams(spellings, size) for size in NGRAM_SIZES)
    return [
        hashes.holding((hashes.values % np.uint64(n_buckets)).astype(np.int64))
        for hashes in hashes_by_size
    ]
