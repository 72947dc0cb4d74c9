"""Word tokenization, and 64-bit hashing of word and character n-grams.

Each batch is dictionary-encoded first, so expensive per-word operations such as regular expressions run only once per
distinct word.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from offerloom.llm.text.ragged import RaggedArray, concat_ranges

# Intermediate arrays are about 20 times the size of the input text, so tasks process it in chunks of this size.
CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """The vocabulary of a batch of texts, and each text encoded as indices into it."""

    vocabulary: pa.Array
    texts: RaggedArray

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def shingles(self, size: int) -> RaggedArray:
        """Return each text's word n-gram hashes in order; see `hash_ngrams`."""
        return hash_ngrams(
            self.texts.holding(self.vocabulary_hashes()[self.texts.values]), size
        )

    def spellings(self) -> RaggedArray:
        """Return the character hashes of each vocabulary word, padded with a space on both sides."""
        padded = "".join(
            f" {word} " for word in self.vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        return RaggedArray.of_lengths(
            mix_hash64(code_points), pc.utf8_length(self.vocabulary).to_numpy() + 2
        )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of at most `chunk_bytes`, not counting their first text. Texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(texts)])
    )


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace and lowercase ASCII letters. A null text has no tokens."""
    return _split_words(pc.ascii_lower(texts))


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters and digits."""
    return _resplit_words(spaced_words(texts), r"[^\pL\pM\pN]+", " ")


def letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters and their combining marks."""
    return _resplit_words(spaced_words(texts), r"^\PL+|[^\pL\pM]\PL*", " ")


def words_and_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like `plain_words`, but keep runs of punctuation and symbols as separate tokens."""
    return _resplit_words(spaced_words(texts), r"[^\pL\pM\pN]+", r" \0 ")


def hash_ngrams(hashes: RaggedArray, size: int) -> RaggedArray:
    """Hash every `size` consecutive values in each row. A shorter row yields one n-gram, and an empty row none."""
    lengths, padding = hashes.lengths, size - 1
    # Zeros do not affect the polynomial hash, so left-padding each row avoids a special case for short rows.
    starts = hashes.offsets[:-1] + padding * np.arange(1, hashes.n_rows + 1)
    padded = np.zeros(len(hashes.values) + padding * (hashes.n_rows + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes.values
    windows = padded[: len(padded) - padding].copy()
    for offset in range(1, size):
        windows *= np.uint64(GOLDEN_RATIO)
        windows += padded[offset : offset + len(windows)]
    counts = np.maximum(lengths - padding, lengths > 0)
    return RaggedArray.of_lengths(
        mix_hash64(
            windows[concat_ranges(starts + np.minimum(lengths - size, 0), counts)]
        ),
        counts,
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash, in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_RATIO)
    for shift, multiplier in ((30, FIRST_MIXER), (27, SECOND_MIXER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending `sorted_array`, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def _split_words(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pc.dictionary_encode(tokens.flatten())
    token_ids = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(tokens).to_numpy()
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    return TokenizedTexts(
        encoded.dictionary,
        token_ids.where(token_ids.values != pc.index(encoded.dictionary, "").as_py()),
    )


def _resplit_words(
    words: TokenizedTexts, pattern: str, replacement: str
) -> TokenizedTexts:
    subtokens = _split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), pattern, replacement
        )
    )
    return TokenizedTexts(subtokens.vocabulary, words.texts.expand(subtokens.texts))
