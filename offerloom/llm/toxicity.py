"""Toxicity scoring by positive-unlabelled learning, which needs confirmed toxic texts but no confirmed clean ones.

The risk estimator follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The
classifier is linear in the words of a window and their character n-grams, with feature values of 1 + log(count).
Windows cover the whole text, and a text's score is the maximum over its windows. Weights are non-negative, so harmless
words cannot offset an insult, and windows are short, so harmless words cannot accumulate to a toxic score either.

Spark samples the examples, counts their features and selects those significantly more frequent in toxic texts. The
feature vectors are collected to the driver for training if their measured size is small; otherwise Spark aggregates the
same gradients with one job per step. Scoring takes a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, when, xxhash64

from offerloom.functions.joins import broadcast_if_small, spread
from offerloom.functions.lineage import checkpoint
from offerloom.llm.copies import near_duplicate_weights
from offerloom.llm.selection import sample_texts
from offerloom.llm.text.columns import per_text, sanitize_utf8
from offerloom.llm.text.ragged import RaggedArray, concat_ranges
from offerloom.llm.text.words import (
    TokenizedTexts,
    chunk_slices,
    hash_ngrams,
    plain_words,
    find_in_sorted,
    mix_hash64,
)

CHARACTER_NGRAM = 5
WINDOW_WORDS = 128
N_VIEWS = 3
VIEWS_TYPE = (
    "struct<at: array<array<int>>, values: array<float>, n_windows: array<bigint>>"
)
BYTES_PER_VALUE = 8


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity model."""

    max_examples: int = (
        20_000  # maximum size of each random sample, toxic and unlabelled
    )
    collect_bytes: int = (
        64 << 20
    )  # maximum feature size to collect; above it, the same training runs on Spark
    min_lift: float = (
        2.0  # minimum ratio of a feature's frequency in toxic texts to that in other texts
    )
    min_evidence: float = (
        10.83  # minimum G statistic for that difference; corresponds to p = 0.001
    )
    steps: int = 300
    learning_rate: float = 0.05
    miss_cost: float = (
        7 / 3
    )  # false negative cost relative to a false positive; implies a probability threshold of 0.3
    weight_decay: float = 0.2  # relative to the loss of one toxic example
    seed: int = 0


class WindowFeatures(NamedTuple):
    """Feature indices (`present`) and `values` for each window, and the number of windows per text (at least one)."""

    present: RaggedArray
    values: np.ndarray
    per_text: np.ndarray

    def scores(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and each window's share of it: 1 for the top window, split evenly on ties."""
        logits = RaggedArray.of_lengths(
            self.present.holding(weights[self.present.values] * self.values).sums(),
            self.per_text,
        )
        max_logits = np.maximum.reduceat(logits.values, logits.offsets[:-1])
        is_max = logits.holding(
            (logits.values == max_logits[logits.owners]).astype(float)
        )
        return (
            0.5 + 0.5 * np.tanh((bias + max_logits) / 2),
            is_max.values / is_max.sums()[logits.owners],
        )


class TrainingExamples(NamedTuple):
    """Window features, and each text's weight in the toxic and unlabelled samples (0 if it is not in the sample)."""

    windows: WindowFeatures
    toxic: np.ndarray
    unlabelled: np.ndarray

    @classmethod
    def from_views(cls, table: pa.Table) -> TrainingExamples:
        """Create one example per view of each row; see `_build_dropout_views`."""
        feature_indices, values, window_counts = map(
            pc.list_flatten, table["views"].flatten()
        )
        sample_weights = (
            np.repeat(table[label].to_numpy(), N_VIEWS)
            for label in ("toxic", "unlabelled")
        )
        return cls(
            WindowFeatures(
                RaggedArray.from_arrow(feature_indices),
                values.to_numpy(),
                window_counts.to_numpy(),
            ),
            *sample_weights,
        )

    @property
    def n_features(self) -> int:
        return self.windows.present.values.max(initial=-1) + 1

    @property
    def sample_sizes(self) -> np.ndarray:
        return np.array([self.toxic.sum(), self.unlabelled.sum()])

    def score_sums(self, parameters: np.ndarray) -> np.ndarray:
        """Return one row per sample: the gradient of its score sum w.r.t. the weights and bias, then the sum itself."""
        (indices, values, window_counts), weights = self.windows, parameters[:-1]
        scores, window_shares = self.windows.scores(weights, parameters[-1])
        rows = []
        for sample_weights in (self.toxic, self.unlabelled):
            logit_grads = sample_weights * scores * (1 - scores)
            window_grads = np.repeat(logit_grads, window_counts) * window_shares
            weight_grads = np.bincount(
                indices.values,
                np.repeat(window_grads, indices.lengths) * values,
                len(weights),
            )
            rows.append(
                np.append(
                    weight_grads, [logit_grads.sum(), (sample_weights * scores).sum()]
                )
            )
        return np.stack(rows)


class DistributedExamples(NamedTuple):
    """`TrainingExamples` kept on Spark as `rows` of dropout views. Only model-sized aggregates are collected."""

    rows: DataFrame
    n_features: int
    sample_sizes: np.ndarray

    def score_sums(self, parameters: np.ndarray) -> np.ndarray:
        """Aggregate `TrainingExamples.score_sums` over all rows."""
        shape = 2, len(parameters) + 1

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                sums += TrainingExamples.from_views(pa.table(batch)).score_sums(
                    parameters
                )
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "part": sums.flat[nonzero_indices]}
            )

        partial_sums = self.rows.mapInArrow(sum_partition, "cell bigint, part double")
        cell_sums = (
            partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
        )
        totals = np.zeros(shape)
        totals.flat[cell_sums["cell"].to_numpy()] = cell_sums["total"].to_numpy()
        return totals


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the sorted hashes of the selected features, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | Column = "text") -> Column:
        """Score each whole text from 0 to 1. Null and empty texts score the same as texts with no toxic features."""
        return per_text(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_window_features(plain_words(texts), self.features).scores(
                self.weights, self.bias
            )[0]
        )


def train_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the `text` column of both inputs. `prior` is the fraction of toxic texts in `unlabelled_df`.

    Null texts are dropped, exact duplicates count once, and near-duplicates are weighted by `near_duplicate_weights`,
    also in the prior, so that harmless words in a heavily duplicated text do not appear toxic. Without examples of both
    classes, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be from 0 to 1, not {prior}")
    toxic_df, unlabelled_df = (
        sample_texts(df, config.max_examples, config.seed).select(
            sanitize_utf8(), lit(is_toxic).alias("toxic")
        )
        for df, is_toxic in ((toxic_df, True), (unlabelled_df, False))
    )
    label_flags = expr("bool_or(toxic) AS toxic"), expr(
        "bool_or(NOT toxic) AS unlabelled"
    )
    sampled_df = checkpoint(
        spread(toxic_df.union(unlabelled_df).groupBy("text").agg(*label_flags), "text")
    )
    examples_df = sampled_df.withColumn("content", xxhash64("text")).join(
        broadcast_if_small(near_duplicate_weights(sampled_df)), "content"
    )
    n_toxic, n_others = examples_df.selectExpr(
        "sum(weight * int(toxic))", "sum(weight * int(NOT toxic))"
    ).first()
    if not (n_toxic and n_others and 0 < prior < 1):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    features = _select_features(examples_df, n_toxic, n_others, config)

    views = per_text(
        "text", lambda texts: _build_dropout_views(texts, features), VIEWS_TYPE
    ).alias("views")
    weight_cols = (
        expr(f"double(weight) * int({label}) AS {label}")
        for label in ("toxic", "unlabelled")
    )
    views_df = checkpoint(examples_df.select(*weight_cols, views, "content"))
    agg_exprs = (
        "sum(size(views.values) + size(views.at))",
        "sum(toxic)",
        "sum(unlabelled)",
    )
    n_values, *sample_sizes = views_df.selectExpr(*agg_exprs).first()
    if BYTES_PER_VALUE * n_values <= config.collect_bytes:
        # Sort so that training is reproducible across runs, including floating-point rounding.
        training_data = TrainingExamples.from_views(
            views_df.toArrow().sort_by("content")
        )
    else:
        training_data = DistributedExamples(
            views_df, len(features), N_VIEWS * np.array(sample_sizes)
        )
    return ToxicityModel(features, *minimize_risk(training_data, prior, config))


def minimize_risk(
    examples: TrainingExamples | DistributedExamples,
    prior: float,
    config: ToxicityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the non-negative risk under the sigmoid loss, using projected Adam.

    The risk is `prior` times the cost of missing toxic texts, plus the loss of flagging clean ones. No texts are
    labelled clean, so the latter is the loss of flagging unlabelled texts minus `prior` times that of flagging toxic
    ones. A negative estimate indicates overfitting, in which case the step does gradient ascent on that term instead.
    """
    sample_sizes = examples.sample_sizes
    parameters = np.append(np.zeros(examples.n_features), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        toxic, unlabelled = examples.score_sums(parameters) / sample_sizes[:, None]
        clean = unlabelled - prior * toxic
        gradient = (
            clean - config.miss_cost * prior * toxic if clean[-1] >= 0 else -clean
        )[:-1]
        gradient[:-1] += config.weight_decay * prior / sample_sizes[0] * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        parameters -= config.learning_rate * first_moment / (1 - 0.9**step) / scale
        weights.clip(min=0, out=weights)
    return weights, float(parameters[-1])


def _select_features(
    examples_df: DataFrame,
    n_toxic: float,
    n_others: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Return the sorted hashes of features significantly more frequent in toxic examples, by lift and G-test."""
    counts_df = (
        examples_df.mapInArrow(
            _count_features, "feature bigint, toxic double, others double"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
    )
    toxic_count = col("toxic")
    other_count = col("others")

    def log_likelihood(successes: Column, trials: float) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    per_class_loglik = log_likelihood(toxic_count, n_toxic) + log_likelihood(
        other_count, n_others
    )
    g_statistic = 2 * (
        per_class_loglik - log_likelihood(toxic_count + other_count, n_toxic + n_others)
    )
    meets_min_lift = toxic_count / n_toxic >= config.min_lift * other_count / n_others
    selected_df = counts_df.where(
        meets_min_lift & (g_statistic >= config.min_evidence)
    ).select("feature")
    return np.sort(selected_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's weighted document frequency in toxic texts and in other texts."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            words = plain_words(batch["text"][chunk])
            word_features = _word_features(words)
            features, feature_indices = np.unique(
                word_features.values, return_inverse=True
            )
            text_features = (
                words.texts.as_sets()
                .expand(word_features.holding(feature_indices))
                .as_sets()
            )
            is_toxic = np.repeat(
                batch["toxic"][chunk].to_numpy(zero_copy_only=False),
                text_features.lengths,
            )
            weights = np.repeat(
                batch["weight"][chunk].to_numpy(), text_features.lengths
            )
            toxic_counts, other_counts = (
                np.bincount(text_features.values, weights * mask, len(features)).astype(
                    float
                )
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "toxic": toxic_counts,
                    "others": other_counts,
                }
            )


def _word_features(words: TokenizedTexts) -> RaggedArray:
    """Return the hash of each vocabulary word, followed by the hashes of its character n-grams."""
    char_ngrams = hash_ngrams(words.spellings(), CHARACTER_NGRAM)
    return RaggedArray.of_lengths(
        np.insert(
            char_ngrams.values, char_ngrams.offsets[:-1], words.vocabulary_hashes()
        ),
        char_ngrams.lengths + 1,
    )


def _build_window_features(
    words: TokenizedTexts, features: np.ndarray
) -> WindowFeatures:
    """Encode each window as indices into `features`. Windows without features are dropped, except a text's first."""
    word_features = _word_features(words)
    texts = words.texts
    feature_indices = find_in_sorted(features, word_features.values).astype(np.int32)
    window_counts = np.maximum(1, -(-texts.lengths // WINDOW_WORDS))
    window_indices = RaggedArray.of_lengths(
        concat_ranges(np.zeros_like(window_counts), window_counts), window_counts
    )
    window_starts = (
        texts.offsets[window_indices.owners] + WINDOW_WORDS * window_indices.values
    )
    matches = RaggedArray(
        texts.values, np.append(window_starts, len(texts.values))
    ).expand(word_features.holding(feature_indices).where(feature_indices >= 0))
    keep_mask = (matches.lengths > 0) | (window_indices.values == 0)
    unique_matches, counts = matches.take(np.flatnonzero(keep_mask)).counted()
    return WindowFeatures(
        unique_matches,
        1 + np.log(counts, dtype=np.float32),
        window_indices.where(keep_mask).lengths,
    )


def _build_dropout_views(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Build three feature views of each text: the whole text, and two random halves of its distinct words.

    The halves act as dropout: an insult that usually co-occurs with others must still get enough weight on its own.
    Their values are rescaled to approximately match the L2 norm of the whole text's vector.
    """
    words = plain_words(texts)
    hashes = words.vocabulary_hashes()[words.texts.values]
    text_ids = words.texts.owners
    half_ids = (
        mix_hash64(hashes + words.texts.holding(hashes).sums()[text_ids]) % np.uint64(2)
    ).astype(np.int64)
    view_ids = np.concatenate([N_VIEWS * text_ids, N_VIEWS * text_ids + 1 + half_ids])
    view_tokens = RaggedArray.of_lengths(
        np.tile(words.texts.values, 2)[np.argsort(view_ids, kind="stable")],
        np.bincount(view_ids, None, N_VIEWS * len(texts)),
    )
    feature_indices, values, window_counts = _build_window_features(
        words._replace(texts=view_tokens), features
    )
    view_windows = RaggedArray.of_lengths(
        np.arange(feature_indices.n_rows), window_counts
    )
    values[view_windows.owners[feature_indices.owners] % N_VIEWS > 0] *= np.sqrt(2)
    window_offsets = view_windows.offsets[::N_VIEWS]
    fields = {
        "at": pa.ListArray.from_arrays(window_offsets, feature_indices.to_arrow()),
        "values": RaggedArray(
            values, feature_indices.offsets[window_offsets]
        ).to_arrow(),
        "n_windows": RaggedArray.of_lengths(
            window_counts, np.full(len(texts), N_VIEWS)
        ).to_arrow(),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
