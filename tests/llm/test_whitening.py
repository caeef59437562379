import math

import numpy as np
import pytest

from tests.llm.brute_force import (
    preserves_clashing_columns,
    table,
    with_clashing_columns,
)
from themeloom.llm.jobs import read_corpus_table, whitened_embeddings
from themeloom.llm.spectral import compute_eigenpairs, compute_polar_factor
from themeloom.llm.whitening import MAX_DIMENSIONS, Whitener

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
SPECTRA = {
    "spread": np.linspace(-3, 5, 65),
    "graded": np.logspace(0, -15, 40),
    "tied": np.repeat([2.0, 1.0, 0.0], 11),
    "nearly tied": 1 + 1e-13 * np.arange(30),
    "rank one": np.eye(20)[0],
    "huge": 1e200 * np.arange(5.0),
    "flat": np.ones(7),
    "zero": np.zeros(4),
    "single": np.array([3.0]),
}


def random_orthogonal_matrix(rng, size):
    return np.linalg.qr(rng.standard_normal((size, size))).Q


def make_correlated_matrix(seed, n_rows, offset=0.0):
    mixing = np.logspace(0, -3, 6)[:, None] * random_orthogonal_matrix(
        np.random.default_rng(0), 6
    )
    return np.random.default_rng(seed).standard_normal((n_rows, 6)) @ mixing + offset


def make_embeddings_df(spark, matrix, extra_rows=()):
    return table(
        spark,
        [*enumerate(np.asarray(matrix, float).tolist()), *extra_rows],
        EMBEDDINGS_SCHEMA,
    )


def test_polar_factor_matches_svd():
    rng = np.random.default_rng(0)
    left = random_orthogonal_matrix(rng, 30)
    right = random_orthogonal_matrix(rng, 30)
    np.testing.assert_allclose(
        compute_polar_factor(left * np.logspace(3, -2, 30) @ right),
        left @ right,
        atol=1e-10,
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("n_largest", [None, 3])
def test_eigenpairs_are_accurate_to_double_precision(name, n_largest):
    for seed in range(5):
        spectrum = SPECTRA[name]
        basis = random_orthogonal_matrix(
            np.random.default_rng(seed), len(SPECTRA[name])
        )
        matrix = basis * spectrum @ basis.T
        tolerance = 1e-13 * np.abs(spectrum).max()
        eigenvalues, eigenvectors = compute_eigenpairs(
            (matrix + matrix.T) / 2, n_largest
        )
        np.testing.assert_allclose(
            eigenvalues, np.sort(spectrum)[::-1][:n_largest], rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-13
        )


def test_eigensolver_handles_shift_equal_to_eigenvalue():
    eigenvalues, _ = compute_eigenpairs(
        np.array([[2.0, 1, 0, 0], [1, 2, 0, 0], [0, 0, 2, 0], [0, 0, 0, 2]])
    )
    np.testing.assert_allclose(eigenvalues, [3, 2, 2, 1], rtol=1e-14)


def test_whitening_matches_dense_svd_with_large_offset(spark):
    matrix = make_correlated_matrix(1, 400, offset=1e5)
    invalid_vectors = [
        None,
        [],
        [1.0] * 7,
        [1.0] * 10**5,
        *([value, *[1.0] * 5] for value in (None, math.nan, -math.inf)),
    ]
    df = with_clashing_columns(
        make_embeddings_df(
            spark, matrix, [(None, vector) for vector in invalid_vectors]
        )
    )
    whitener = Whitener.fit(df)
    result = whitener.whiten(df.selectExpr("*", "'old' AS whitened")).collect()

    left, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    whitened = np.array([row.whitened for row in result[:400]])
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * left[0]), left * 20, atol=1e-5
    )
    np.testing.assert_allclose(
        whitener.explained, singular_values**2 / np.sum(singular_values**2), rtol=1e-8
    )
    assert [row.whitened for row in result[400:]] == [None] * len(
        invalid_vectors
    ) and preserves_clashing_columns(result)
    assert whitener.identity_error(df) < 1e-8


def test_identity_error_is_low_on_holdout_data_and_high_on_drifted_data(spark):
    whitener = Whitener.fit(make_embeddings_df(spark, make_correlated_matrix(2, 5000)))
    assert (
        whitener.identity_error(
            make_embeddings_df(spark, make_correlated_matrix(3, 5000))
        )
        < 0.1
    )
    assert (
        whitener.identity_error(
            make_embeddings_df(spark, 2 * make_correlated_matrix(3, 5000))
        )
        > 2
    )


@pytest.mark.parametrize(
    ("matrix", "n_components"),
    [
        ([], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0, 0, 1], [1, 2, 1], [2, 4, 1]], 1),
        ([[1, 0], [0, 1], [-1, 0], [0, -1]], 2),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, matrix, n_components):
    df = make_embeddings_df(spark, matrix)
    assert len(Whitener.fit(df).variances) == n_components
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(result) == len(matrix) * n_components and all(
        row.identity_error < 1e-12 for row in result
    )


def test_rejects_vectors_exceeding_broadcast_dimension_limit(spark):
    with pytest.raises(ValueError, match="dimensions"):
        Whitener.fit(make_embeddings_df(spark, np.ones((2, MAX_DIMENSIONS + 1))))


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    make_embeddings_df(spark, [[-1e9], [0], [1e9]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    deviations = dict(
        whitened_embeddings(spark, str(tmp_path))
        .select("vec_id", "deviation")
        .collect()
    )
    assert deviations == {0: None, 1: 0, 2: None}


def test_whitening_job_fits_on_deduplicated_vectors(spark, data_root, tmp_path):
    valid_rows = (
        read_corpus_table(spark, f"{data_root}/sf0.001", "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    valid_rows = [
        *map(tuple, valid_rows),
        *((10_000 + i, valid_rows[0].embedding) for i in range(300)),
    ]
    df = table(
        spark, [*valid_rows, (-1, None), (-2, [math.nan] * 64)], EMBEDDINGS_SCHEMA
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }

    quantized = np.floor(
        256 * np.array([vector for _, vector in sorted(valid_rows)])
    ).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(variances[:-5:-1])
    )
    assert (columns["n"] == len(distinct)).all() and (
        columns["component"] == [1, 2, 3, 4]
    ).all()
    assert (
        columns["deviation"].T
        == np.square(len(distinct) * quantized - distinct.sum(axis=0)).sum(axis=1)
    ).all()
    signs = np.sign(columns["whitened"][0] * expected[0])
    np.testing.assert_allclose(columns["whitened"] * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        columns["explained"][0], variances[:-5:-1] / variances.sum(), rtol=1e-12
    )
    assert columns["identity_error"].max() < 1e-12
