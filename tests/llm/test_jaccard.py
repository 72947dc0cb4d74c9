import random
from collections import Counter

import pytest

from offerloom.llm import frequencies, jaccard
from offerloom.llm.jaccard import (
    JaccardJoinConfig,
    jaccard_components,
    jaccard_groups,
    remove_near_duplicates,
)
from offerloom.llm.rare_first import map_frequency_ordered_shingles
from tests.llm.corpus import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    apply_random_edits,
    brute_force_degrees_and_components,
    prose,
    table,
)
from tests.support import collect_sorted_rows

CONFLICTING_COLUMNS = ("id", "key", "block", "n_shingles", "component_id", "place")


def brute_force(rows, shingle_size, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    node_stats = brute_force_degrees_and_components(
        [doc_id for doc_id, _ in rows], is_linked
    )
    return Counter(
        (row[0], len(shingles), component_id, degree)
        for row, shingles, (degree, component_id) in zip(rows, shingle_sets, node_stats)
    )


def brute_force_components(rows, shingle_size, threshold_percent):
    return Counter(
        row[:3] for row in brute_force(rows, shingle_size, threshold_percent).elements()
    )


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tiles DataFrame of each Jaccard join that the test runs."""
    original_into_tiles = jaccard._into_tiles
    captured = []
    monkeypatch.setattr(
        jaccard,
        "_into_tiles",
        lambda *args: captured.append(original_into_tiles(*args)) or captured[-1],
    )
    return captured


def make_mixed_corpus():
    """Build a corpus of exact and near duplicates, an edit chain, boilerplate, low-vocabulary texts and edge cases."""
    rng = random.Random(0)
    base_texts = [prose(rng, count) for count in (4, 12, 30, 60, 60, 150)]
    boilerplate = prose(rng, 40)
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(4))
        for base_text in base_texts
        for _ in range(25)
    ]
    chain = [prose(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts += chain + [
        f"{boilerplate} {prose(rng, rng.randrange(12))}" for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(60)]
    texts += [
        base_texts[2].upper().replace(" ", "\n\t"),
        "É b",
        "é b",
        "a\u00a0b",
        *BLANK_TEXTS,
        *BLANK_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    return [*rows, rows[0], rows[-1], (None, base_texts[2]), (None, base_texts[2])]


@pytest.mark.parametrize(
    ("size", "percent", "stripe_tokens"),
    [(3, 90, 1 << 18), (5, 80, 2000), (2, 50, 5000), (1, 100, 2000)],
)
def test_groups_and_degrees_match_brute_force(spark, size, percent, stripe_tokens):
    rows = make_mixed_corpus()
    config = JaccardJoinConfig(
        size, percent / 100, block_bytes=20_000, stripe_tokens=stripe_tokens
    )
    result_df = jaccard_groups(
        table(spark, DOCUMENT_SCHEMA, rows, CONFLICTING_COLUMNS), config
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force(rows, size, percent)


def test_groups_match_brute_force_with_multi_stage_shingle_counting(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(frequencies, "MAX_TASKS", 5)
    rows = make_mixed_corpus()
    result_df = jaccard_groups(
        table(spark, DOCUMENT_SCHEMA, rows), JaccardJoinConfig(block_bytes=10_000)
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force(rows, 5, 80)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h i j"),
        (3, "k l m n o p"),
        (4, "k l m n o p q r s"),
    ]
    result_df = jaccard_groups(
        table(spark, DOCUMENT_SCHEMA, rows), JaccardJoinConfig(1, 0.7)
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_large_near_duplicate_cluster_is_split_into_bounded_tiles(spark, tiles):
    base_words = prose(random.Random(1), 150).split()
    rows = list(
        enumerate(
            " ".join(base_words[start : 150 - end])
            for start in range(15)
            for end in range(15)
        )
    )
    result_df = jaccard_groups(
        table(spark, DOCUMENT_SCHEMA, rows),
        JaccardJoinConfig(stripe_tokens=20 * jaccard.MIN_SET_WEIGHT),
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force(rows, 5, 80)
    tile_sizes = Counter(
        collect_sorted_rows(tiles[0], "block", "resident_stripe", "visitor_stripe")
    )
    assert len(tile_sizes) > 50
    assert max(tile_sizes.values()) < 70


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 50)])
def test_components_match_brute_force_when_every_block_has_a_pivot(
    spark, size, percent
):
    rows = make_mixed_corpus()
    config = JaccardJoinConfig(size, percent / 100, stripe_tokens=2000)
    result_df = jaccard_components(
        table(spark, DOCUMENT_SCHEMA, rows, CONFLICTING_COLUMNS), config
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force_components(
        rows, size, percent
    )


def test_dense_clusters_skip_pairwise_comparison_but_keep_external_edges(
    spark, tiles, either_join
):
    rng = random.Random(2)
    chain = [prose(rng, 150)]
    for _ in range(8):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # The first two clusters are connected only through the edit chain.
    texts = [
        apply_random_edits(rng, base_text, 1)
        for base_text in (chain[0], chain[-1], prose(rng, 150))
        for _ in range(200)
    ]
    rows = list(enumerate(texts + chain))

    config = JaccardJoinConfig(stripe_tokens=20 * jaccard.MIN_SET_WEIGHT)
    result_df = jaccard_components(table(spark, DOCUMENT_SCHEMA, rows), config)

    assert Counter(collect_sorted_rows(result_df)) == brute_force_components(
        rows, 5, 80
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,), (400,)}
    side_counts = Counter(
        collect_sorted_rows(
            tiles[0], "block", "resident_stripe", "visitor_stripe", "resident"
        )
    )
    n_candidate_pairs = sum(
        count * side_counts[*tile, False]
        for (*tile, is_build_side), count in side_counts.items()
        if is_build_side
    )
    assert n_candidate_pairs < 10 * len(rows)


def test_both_passes_reuse_one_text_shuffle(spark, capsys):
    result_df = map_frequency_ordered_shingles(
        table(spark, DOCUMENT_SCHEMA, make_mixed_corpus()),
        3,
        20_000,
        lambda docs, *_: docs.select(["doc_id"]),
        "doc_id bigint",
    )
    assert len(result_df.collect()) == len(make_mixed_corpus())
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("- ReusedExchange")) == (
        3,
        1,
    )


def test_long_texts_are_compared_without_truncation(spark, long_text):
    first_half = long_text[: len(long_text) // 2]
    rows = [
        (1, long_text),
        (2, f"a new start {long_text}"),
        (3, f"{first_half} {first_half[::-1]}"),
    ]
    assert collect_sorted_rows(
        jaccard_groups(table(spark, DOCUMENT_SCHEMA, rows)), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, either_join
):
    rows = [
        (5, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, None),
        (3, None),
        (4, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    deduplicated_df = remove_near_duplicates(
        table(spark, DOCUMENT_SCHEMA, rows, CONFLICTING_COLUMNS)
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, "A  b"), (3, None), (4, ""), *[(None, "a b")] * 2]
    ]


@pytest.mark.parametrize("rows", [[], list(enumerate(BLANK_TEXTS))])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_sorted_rows(jaccard_groups(table(spark, DOCUMENT_SCHEMA, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]
