from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offerloom.llm.embeddings import cluster_embeddings, find_candidate_pairs, quantize
from tests.llm.corpus import brute_force_degrees_and_components, table
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_borderline_vectors(rng, dim):
    """Generate heavy-tailed vectors, which quantize poorly, each with neighbors just above and below the threshold."""
    base_vectors = rng.standard_cauchy((25, dim))
    return np.array(
        [
            make_vector_at_cosine(rng, base, cosine)
            for base in base_vectors
            for cosine in (1, 0.95 + 1e-9, 0.95 - 1e-9)
        ]
    )


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("block_values", [1 << 21, 700])
def test_clusters_and_degrees_match_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr("offerloom.llm.embeddings.STEP_VALUES", 50**2)
    rng = np.random.default_rng(0)
    chain = [rng.normal(size=16)]
    for _ in range(30):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.96))
    dense_cluster = [make_vector_at_cosine(rng, -chain[0], 0.975) for _ in range(80)]
    vectors = np.array(
        [
            *make_borderline_vectors(rng, 16),
            *chain,
            *dense_cluster,
            *[dense_cluster[0]] * 20,
            3 * dense_cluster[0],
        ]
    )
    ids = [*(rng.permutation(len(vectors) - 3) - 50).tolist(), 900, 900, None]
    is_similar = compute_cosine_similarities(vectors) >= 0.95
    reference = brute_force_degrees_and_components(ids, lambda a, b: is_similar[a, b])

    embeddings_df = table(
        spark, SCHEMA, zip(ids, vectors.tolist()), ["id", "key", "kept", "block"]
    )

    expected = Counter(
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, (degree, cluster_id) in zip(ids, reference)
    )
    assert (
        Counter(
            collect_sorted_rows(
                cluster_embeddings(embeddings_df, block_values=block_values)
            )
        )
        == expected
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_candidate_pairs_have_no_false_negatives_and_few_false_positives(width):
    vectors = make_borderline_vectors(np.random.default_rng(width), width)
    tile = pa.Table.from_struct_array(quantize(pa.array(vectors.tolist())))
    for name, value in {
        "width": width,
        "block": 0,
        "low_block": 0,
        "high_block": 0,
    }.items():
        tile = tile.append_column(name, pa.repeat(value, len(tile)))
    candidates = [
        pair
        for index_arrays in find_candidate_pairs(tile, 0.95)
        for pair in zip(*index_arrays)
    ]
    similarities = np.triu(compute_cosine_similarities(vectors), 1)
    assert len(candidates) == len(set(candidates))
    assert (
        set(zip(*np.nonzero(similarities >= 0.95)))
        <= set(candidates)
        <= set(zip(*np.nonzero(similarities >= 0.7)))
    )


def test_invalid_vectors_and_mismatched_dimensions_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    vectors = [
        [1e300, 1e300],
        [1e-310, 1e-310],
        [1.0, 1.0, 0.0],
        *invalid_vectors,
        *invalid_vectors,
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(2, len(vectors))]
    clusters_df = cluster_embeddings(table(spark, SCHEMA, enumerate(vectors)))
    assert collect_sorted_rows(clusters_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, SCHEMA, [])).count() == 0
