"""Soft deduplication: downweight near-duplicates so each cluster counts as roughly one text, without dropping any.

MinHash samples a few shingles from each text, and near-duplicates mostly yield the same ones. A text's cluster size is
estimated as the median, over its sampled shingles, of the number of texts that sampled each. The median is robust to
small edits and boilerplate lines, and no pairwise comparison is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode_outer, expr, xxhash64

from offerloom.functions.joins import broadcast_if_small
from offerloom.functions.lineage import materialize
from offerloom.llm.text.columns import per_text
from offerloom.llm.text.ragged import RaggedArray
from offerloom.llm.text.words import plain_words, mix_hash64

SHINGLE_WORDS = 5
N_HASHES = 15


def near_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Return `content` (the `xxhash64`) and `weight` per distinct `text`. A text with no near-duplicates has weight 1."""
    signature = per_text("text", _minhash_signatures, "array<bigint>").alias("minima")
    signatures_df = materialize(
        texts.select(xxhash64("text").alias("content"), signature).distinct()
    )
    shingles_df = signatures_df.select(
        "content", explode_outer("minima").alias("shingle")
    )
    shared_df = materialize(
        shingles_df.groupBy("shingle")
        .agg(count("shingle").alias("n_texts"))
        .where("n_texts > 1")
    )
    counts_df = shingles_df.join(broadcast_if_small(shared_df), "shingle", "left")
    return materialize(
        counts_df.groupBy("content").agg(
            expr("float(1 / median(coalesce(n_texts, 1))) AS weight")
        )
    )


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's minimum shingle hash per hash function. Texts with no words get an empty signature."""
    shingles = plain_words(texts).shingles(SHINGLE_WORDS)
    non_empty = shingles.lengths > 0
    multipliers = mix_hash64(np.arange(N_HASHES)) | np.uint64(1)
    minhashes = np.stack(
        [
            np.minimum.reduceat(shingles.values * m, shingles.offsets[:-1][non_empty])
            for m in multipliers
        ],
        1,
    )
    return RaggedArray.of_lengths(
        minhashes.ravel().view(np.int64), N_HASHES * non_empty
    ).to_arrow()
