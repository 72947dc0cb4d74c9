"""Test whitening against the eigendecomposition of a dense covariance matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerloom.functions import arrays
from offerloom.llm import queries, whitening
from offerloom.llm.lanczos import leading_singular_vectors
from offerloom.llm.whitening import fit_whitening
from tests.llm.corpus import make_arrow_table, table
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0, 3.0, 4.0],
    [math.nan] * 5,
    [math.inf, 0.0, 0.0, 0.0, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_singular_values(singular_values, n_rows=300):
    rng = np.random.default_rng(0)
    left, right = (
        np.linalg.qr(rng.normal(size=(size, len(singular_values))))[0]
        for size in (n_rows, len(singular_values))
    )
    return left * singular_values @ right.T


def run_truncated_svd(matrix, n_components):
    passes = []

    def compute_products(coefficients):
        passes.append(left := matrix @ coefficients)
        return left @ left, matrix.T @ left

    return *leading_singular_vectors(
        compute_products, matrix.shape[1], np.square(matrix).sum(), n_components
    ), len(passes)


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(1.1, 1, 64),
        [*np.linspace(1.1, 1, 60), 0, 0, 0, 0],
        [5] * 3 + [2] * 40 + [0.5] * 7,
        [9, 9, 9, *np.geomspace(3, 0.1, 197)],
        [1e8, 1e4, *np.linspace(2, 1, 30)],
        [3, 2, 1e-6, *[0] * 20],
        [0] * 4,
        [7],
    ],
)
def test_svd_handles_flat_repeated_rank_deficient_and_ill_conditioned_spectra(spectrum):
    matrix = make_matrix_with_singular_values(np.array(spectrum, float))
    expected = [value for value in spectrum if value][:16]
    values, vectors, _ = run_truncated_svd(matrix, 16)
    np.testing.assert_allclose(values, expected, rtol=1e-7)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    whitened = matrix @ vectors.T / values
    np.testing.assert_allclose(whitened.T @ whitened, np.eye(len(values)), atol=1e-6)


def test_low_rank_svd_of_high_dimensional_data_converges_in_few_passes():
    *_, n_passes = run_truncated_svd(
        make_matrix_with_singular_values(1 / np.arange(1, 257)), 4
    )
    assert n_passes < 40


def compute_dense_whitening(training_vectors, vectors, n_components):
    """Return the whitened vectors (up to the sign of each component) and the explained variance ratios."""
    origin = training_vectors[0]
    mean = (training_vectors - origin).mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.cov((training_vectors - origin).T, bias=True)
    )
    top_indices = np.argsort(-variances)[:n_components]
    whitened = (
        (vectors - origin - mean)
        @ eigenvectors[:, top_indices]
        / np.sqrt(variances[top_indices])
    )
    return whitened, variances[top_indices] / variances.sum()


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-9
    )


def test_whitening_handles_large_offset_with_invalid_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 200)
    monkeypatch.setattr(whitening, "MIN_BYTES_PER_TASK", 1000)
    monkeypatch.setattr(arrays, "COLLECT_BYTES", 0)
    matrix = np.random.default_rng(1).normal(size=(70, 5)) * [5, 1, 3, 0, 2] + 1e9
    matrix = np.vstack([matrix, matrix[:1].repeat(30, axis=0)])
    embeddings_df = table(
        spark,
        EMBEDDING_SCHEMA,
        list(enumerate([*matrix.tolist(), *INVALID_VECTORS])),
        ["vector", "block"],
    ).repartition(4)

    model = fit_whitening(embeddings_df, n_components=5)

    actual = [
        vector
        for _, vector in collect_sorted_rows(
            embeddings_df.select("vec_id", model.transform().alias("whitened"))
        )
    ]
    expected, explained_variance = compute_dense_whitening(matrix, matrix, 4)
    assert model.n_vectors == 100
    assert actual[100:] == [None] * len(INVALID_VECTORS)
    assert_equal_up_to_signs(np.array(actual[:100]), expected)
    np.testing.assert_allclose(model.explained, explained_variance)
    assert model.identity_error(embeddings_df) < 1e-12
    subset_covariance = np.cov(np.array(actual[:9]).T, bias=True)
    assert model.identity_error(embeddings_df.where("vec_id < 9")) == pytest.approx(
        np.abs(subset_covariance - np.eye(4)).max()
    )


def write_embeddings(tmp_path, vectors):
    pq.write_table(
        make_arrow_table(EMBEDDING_SCHEMA, list(enumerate(vectors))),
        tmp_path / "embeddings.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS[:5], [[0.5, 0.25]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert queries.whitened_embeddings(
        spark, write_embeddings(tmp_path, vectors)
    ).isEmpty()


def assert_query_matches_dense_algebra(result_df, vectors, n_components):
    quantized = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    distinct_vectors = np.unique(quantized, axis=0)
    whitened, explained_variance = compute_dense_whitening(
        distinct_vectors, quantized, n_components
    )
    actual = {
        name: np.reshape(column, (-1, n_components))
        for name, column in zip(result_df.columns, zip(*collect_sorted_rows(result_df)))
    }
    assert (actual["component"] == np.arange(1, n_components + 1)).all()
    assert (actual["n"] == len(distinct_vectors)).all()
    assert (
        actual["deviation"].T
        == np.square(
            len(distinct_vectors) * quantized - distinct_vectors.sum(axis=0)
        ).sum(axis=1)
    ).all()
    assert_equal_up_to_signs(actual["whitened"], whitened)
    np.testing.assert_allclose(actual["explained"][0], explained_variance)
    assert actual["identity_error"].max() < 1e-11


def test_query_deduplicates_quantized_vectors_before_fitting(spark, tmp_path):
    vectors = np.random.default_rng(2).integers(-9, 9, (4, 5)) / 64
    vectors = [*vectors.tolist(), *(vectors[:2] + 0.001).tolist()]
    result_df = queries.whitened_embeddings(
        spark, write_embeddings(tmp_path, [*vectors, *INVALID_VECTORS, [1e30] * 5])
    )
    assert_query_matches_dense_algebra(result_df, vectors, 3)


def test_query_matches_dense_reference_on_sample_data(spark, sample):
    vectors = (
        pq.read_table(sample / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert_query_matches_dense_algebra(
        queries.whitened_embeddings(spark, str(sample)), vectors, 16
    )
