"""Property-based tests comparing the vectorized text functions with pure Python reference implementations."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm.text import words

texts = st.lists(
    st.none() | st.text("abAB1éÉж\u0301\u00a0😀.$ \t\n\v\f\r\0", max_size=30),
    max_size=6,
)
fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def rows(ragged):
    return [ragged.row(i).tolist() for i in range(ragged.n_rows)]


@pytest.mark.parametrize(
    ("split", "pattern", "lower"),
    [
        (
            words.spaced_words,
            r"[^\x20\x09-\x0D]+",
            lambda text: text.encode().lower().decode(),
        ),
        (words.plain_words, r"[\pL\pM\pN]+", str.lower),
        (words.letter_words, r"\pL[\pL\pM]*", str.lower),
        (
            words.words_and_punctuation,
            r"[\pL\pM\pN]+|[^\pL\pM\pN\x20\x09-\x0D]+",
            str.lower,
        ),
    ],
)
@fast_settings
@given(texts)
def test_tokenization_matches_reference_regex(split, pattern, lower, batch):
    tokenized = split(pa.array(batch, pa.string()))
    vocabulary = tokenized.vocabulary.to_pylist()
    assert [
        [vocabulary[token_id] for token_id in row] for row in rows(tokenized.texts)
    ] == [regex.findall(pattern, lower(text or "")) for text in batch]


@fast_settings
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=9), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(batch, size):
    hashes = rows(
        words.spaced_words(pa.array(map(" ".join, batch), pa.string())).shingles(size)
    )
    shingles = [
        [
            tuple(tokens[i : i + size])
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        ]
        for tokens in batch
    ]
    pairs = {
        pair
        for row in zip(hashes, shingles, strict=True)
        for pair in zip(*row, strict=True)
    }
    assert (
        len(pairs)
        == len({shingle_hash for shingle_hash, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


@fast_settings
@given(texts, st.integers(1, 40))
def test_chunks_cover_each_text_once_and_have_bounded_size(batch, size):
    chunks = [
        batch[chunk_slice]
        for chunk_slice in words.chunk_slices(pa.array(batch, pa.string()), size)
    ]
    assert [text for chunk in chunks for text in chunk] == batch
    assert all(
        len("".join(text or "" for text in chunk[1:]).encode()) <= size
        for chunk in chunks
    )
