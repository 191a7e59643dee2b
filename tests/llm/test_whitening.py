"""Tests for Chebyshev-filtered subspace iteration and the PCA whitening built on it."""

import math
from unittest.mock import Mock

import numpy as np
import pytest
from numpy.polynomial import Chebyshev

from lobbygraph.llm import centred_rows, queries
from lobbygraph.llm.subspace_iteration import (
    TOLERANCE,
    apply_chebyshev_filter,
    leading_eigenpairs,
)
from lobbygraph.llm.tables import load_table
from lobbygraph.llm.whitening import (
    exact_deviation,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.samples import assert_columns_preserved, with_clashing_columns

ROTATION = np.linalg.qr(np.random.default_rng(0).normal(size=(120, 120))).Q
SPECTRA = {
    "flat": np.linspace(66, 58, 120),
    "falling": 1 / np.arange(1, 121),
    "one huge": np.r_[1e7, np.linspace(2, 1, 119)],
    "tied beyond the block": np.r_[np.ones(50), np.zeros(70)],
    "nearly tied beyond the block": np.r_[
        1 - 1e-7 * np.arange(40), np.linspace(0.5, 0, 80)
    ],
    "low rank": np.r_[3, 2, 1, np.zeros(117)],
    "all equal": np.ones(120),
}


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


@pytest.mark.parametrize("shape", SPECTRA)
def test_leading_eigenpairs_converge_to_double_precision(shape):
    spectrum = SPECTRA[shape]
    matrix = ROTATION * spectrum @ ROTATION.T
    eigvals, eigvecs, residual = leading_eigenpairs(matrix.dot, 120, 16)
    np.testing.assert_allclose(eigvals, spectrum[:16], rtol=0, atol=1e-13 * spectrum[0])
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(16), atol=1e-13)
    assert (
        residual <= TOLERANCE
        and np.abs(matrix @ eigvecs - eigvecs * eigvals).max() <= 1e-13 * spectrum[0]
    )


def test_flat_spectrum_converges_in_few_thin_matrix_products():
    matmul_spy = Mock(wraps=(ROTATION * SPECTRA["flat"] @ ROTATION.T).dot)
    leading_eigenpairs(matmul_spy, 120, 32)
    # Unfiltered subspace iteration would need over 1,500 matrix products.
    assert (
        matmul_spy.call_count < 60
        and max(call.args[0].shape[1] for call in matmul_spy.call_args_list) == 49
    )


def test_filtered_subspace_matches_explicit_chebyshev_polynomial():
    spectrum = SPECTRA["falling"]
    block = np.random.default_rng(1).normal(size=(120, 5))
    matrix = ROTATION * spectrum @ ROTATION.T
    actual = np.linalg.qr(
        apply_chebyshev_filter(matrix.dot, block, matrix @ block, 0.1, 0.1, degree=5)
    ).Q
    expected = np.linalg.qr(
        ROTATION * Chebyshev.basis(5, domain=(0, 0.2))(spectrum) @ ROTATION.T @ block
    ).Q
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-9)


def test_tree_aggregation_of_partial_products_matches_covariance(spark, monkeypatch):
    monkeypatch.setattr(centred_rows, "SUMS_AT_ONCE", 3)
    vectors = 1e9 + np.random.default_rng(2).normal(size=(50, 3))
    rows = centred_rows.CentredRows(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))).repartition(7),
        "embedding",
    )
    np.testing.assert_allclose(
        rows.covariance_times(np.eye(3)), np.cov(vectors.T - 1e9, bias=True), rtol=1e-10
    )


def test_whitens_edge_cases_along_components_with_nonzero_variance(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 2.0, 0.0]),
        (1, [1.0, 2.0, 0.0]),
        (None, [-3.0, 0.5]),
        (2, []),
        (3, [4.0]),
    ]
    invalid_rows = [(4, None), (5, [None, 1.0]), (6, [math.nan]), (7, [math.inf] * 9)]
    vectors = with_clashing_columns(
        create_embeddings_df(spark, valid_rows + invalid_rows)
    ).selectExpr("*", "1 AS whitened")
    save_whitening(spark, fit_whitening(vectors), f"{tmp_path}/model")
    model = load_whitening(spark, f"{tmp_path}/model")
    result = whiten(vectors, model)
    actual = [row.whitened for row in result.collect()]

    assert (model.n_vectors, model.components.shape, actual[5:]) == (
        5,
        (3, 2),
        [None] * 4,
    )
    np.testing.assert_allclose(
        np.cov(np.transpose(actual[:5]), bias=True), np.eye(2), atol=1e-12
    )
    assert model.explained.sum() == pytest.approx(1) and identity_error(result) < 1e-12
    assert identity_error(vectors.filter("vec_id IN (2, 3)"), "embedding") == 3
    assert_columns_preserved(result, vectors, {"whitened"})


@pytest.mark.parametrize("rows", [[], [(1, [0.1, 0.7])] * 3])
def test_zero_variance_input_produces_no_components(spark, rows, tmp_path):
    create_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert not len(fit_whitening(create_embeddings_df(spark, rows)).variances)
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_deviations_are_exact_or_null_on_overflow(spark):
    def compute_deviations(*vectors):
        df = create_embeddings_df(spark, list(enumerate(vectors)))
        return [row[0] for row in df.select(exact_deviation(df, "embedding")).collect()]

    assert compute_deviations(
        [-(2.0**62), 0.0], [-(2.0**62), 0.0], [-(2.0**62), 3e9 + 1]
    ) == [(3 * 10**9 + 1) ** 2] * 2 + [None]
    assert compute_deviations([1.0], [1e30]) == [None, None]


def test_query_matches_dense_eigendecomposition(spark, any_data_dir):
    rows = load_table(spark, any_data_dir, "embeddings").orderBy("vec_id").collect()
    rows = [
        row
        for row in rows
        if row.embedding and np.isfinite(np.array(row.embedding, float)).all()
    ]
    quantized = (
        np.floor(64 * np.array([row.embedding for row in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    eigvals, eigvecs = np.linalg.eigh(scaled.T @ scaled / len(quantized) ** 3)
    expected = (scaled / len(quantized) @ eigvecs / np.sqrt(eigvals))[:, :-33:-1]

    table = (
        queries.whitened_embeddings(spark, any_data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: table[name].to_numpy().reshape(len(rows), 32)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == [row.vec_id for row in rows]).all() and (
        actual["component"] == range(1, 33)
    ).all()
    assert (actual["n"] == len(rows)).all() and (
        actual["deviation"].T == np.square(scaled).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"], expected * signs, atol=1e-9)
    np.testing.assert_allclose(
        actual["explained"][0], eigvals[:-33:-1] / eigvals.sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12
