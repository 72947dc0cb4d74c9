"""Select the documents most similar to a target corpus by importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The target and raw corpora
each get a generative model of hashed word unigrams and bigrams, counted in Spark over all their documents. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log-weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log, monotonically_increasing_id

from offerloom.functions.lineage import materialize
from offerloom.functions.ranking import with_row_index
from offerloom.llm.selection import row_key, deterministic_uniform
from offerloom.llm.text.columns import sum_count_arrays, per_text, sanitize_utf8
from offerloom.llm.text.ragged import RaggedArray
from offerloom.llm.text.words import hash_ngrams, words_and_punctuation


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: str | Column = "text") -> Column:
        """Return the log importance weight of each full text, or 0 if the text is null or empty."""
        return per_text(text, self._log_weights, "double")

    def _log_weights(self, texts: pa.Array) -> pa.Array:
        features = _hashed_ngrams(texts, len(self.log_ratios))
        return pa.array(
            sum(
                buckets.holding(self.log_ratios[buckets.values]).sums()
                for buckets in features
            )
        )


def fit_importance(
    target_df: DataFrame,
    raw_df: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 1.0,
) -> ImportanceModel:
    """Fit a model to the n-gram counts of the `text` column in both DataFrames. Duplicate rows are counted each time.

    The target model is smoothed with `smoothing` pseudocounts per bucket, allocated according to the raw distribution.
    Buckets with too little target data thus get a ratio near 1, and an empty target weights all documents equally.
    """

    def count_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(buckets.values, minlength=n_buckets)
            for buckets in _hashed_ngrams(chunk["text"], n_buckets)
        )

    target_counts, raw_counts = (
        sum_count_arrays(df.select(sanitize_utf8()), count_ngrams, (n_buckets,))
        for df in (target_df, raw_df)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_probs = (target_counts + smoothing * n_buckets * raw_probs) / (
        target_counts.sum() + smoothing * n_buckets
    )
    return ImportanceModel(np.log(target_probs / raw_probs))


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Sample `k` documents, returning `doc_id`, `log_weight`, `gumbel_key` and a `selected` flag for each input row.

    Exactly `k` rows are selected, or all rows if there are fewer. The noise depends only on the seed, id and text. Rows
    with the same id and text tie, and at the cutoff only as many are selected as fit within `k`. Null and blank texts
    rank last despite their neutral weight, because they have no content to match the target.
    """
    noise = -log(-log(deterministic_uniform(seed, "importance resampling", row_key())))
    is_blank = expr(r"NOT coalesce(text RLIKE r'\S', false) AS is_blank")
    weighted_df = docs.select(
        "doc_id", model.log_weight().alias("log_weight"), noise.alias("noise"), is_blank
    )
    return gumbel_top_k(weighted_df, k)


def gumbel_top_k(weighted_df: DataFrame, k: int) -> DataFrame:
    """Replace `noise` with `gumbel_key` (`log_weight + noise`) and flag the top `k` rows by that key as `selected`.

    Rows with `is_blank` rank last. Ranks are computed per range partition, so `k` can far exceed what fits in one task.
    """
    keyed_df = materialize(
        weighted_df.withColumns(
            {
                "falling": expr("-(log_weight + noise)"),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    ranked_df, _ = with_row_index(keyed_df, ["is_blank", "falling", "serial"], "place")
    output_cols = weighted_df.drop("noise", "is_blank").columns
    return ranked_df.select(
        *output_cols,
        expr("-falling AS gumbel_key"),
        (col("place") < k).alias("selected"),
    )


def _hashed_ngrams(texts: pa.Array, n_buckets: int) -> list[RaggedArray]:
    unigrams = words_and_punctuation(texts).shingles(1)
    return [
        hashes.holding((hashes.values % np.uint64(n_buckets)).astype(np.int64))
        for hashes in (unigrams, hash_ngrams(unigrams, 2))
    ]
