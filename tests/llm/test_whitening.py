"""Test whitening against a dense eigendecomposition. All vectors are synthetic."""

from math import floor, inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from adtally.llm.eigen import eigenpairs, pivoted_cholesky
from adtally.llm.plans import whitening_report
from adtally.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    mean_and_covariance,
    whiten,
)
from tests.llm.corpus import VECTORS_SCHEMA, table, add_extra_columns

DOUBLE_VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"
INVALID_VECTORS = [
    (9000, None),
    (9001, [1.0, None]),
    (9002, [nan, 1.0]),
    (9003, [-inf, 1.0]),
]


def run_whitening_report(spark, data_dir, rows):
    add_extra_columns(
        table(spark, VECTORS_SCHEMA, rows), "whitened", "n", "place"
    ).write.parquet(f"{data_dir}/embeddings.parquet")
    return (
        whitening_report(spark, str(data_dir)).orderBy("vec_id", "component").toPandas()
    )


@pytest.mark.parametrize(
    ("n_rows", "width"), [(200, 33), (200, 64), (7, 20), (40, 64), (3, 1)]
)
def test_eigenpairs_match_dense_solver_up_to_rank(n_rows, width):
    data = np.random.default_rng(0).normal(size=(n_rows, width))
    matrix, rank = data.T @ data, min(n_rows, width)
    eigenvalues, eigenvectors = eigenpairs(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:rank], rel=1e-11
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(rank)).max() < 1e-13
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-12 * eigenvalues[0]
    )


def test_eigenpairs_handle_high_dimensional_input_with_multiple_rotation_groups():
    data = np.random.default_rng(0).normal(size=(99, 800))
    eigenvalues, eigenvectors = eigenpairs(data.T @ data)
    assert eigenvalues == pytest.approx(np.linalg.svdvals(data) ** 2, rel=1e-11)
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(99)).max() < 1e-12


def test_cholesky_factor_is_triangular_in_pivot_order():
    matrix = np.array([[1.0, 1, 0], [1, 9, 3], [0, 3, 5]])
    factor = pivoted_cholesky(matrix)
    assert factor @ factor.T == pytest.approx(matrix)
    assert not np.triu(factor[[1, 2, 0]], 1).any()


def test_small_eigenvalues_retain_relative_accuracy():
    data = np.random.default_rng(1).normal(size=(50, 6))
    scales = 10.0 ** np.array([0, -15, 9, -6, 15, 3])
    eigenvalues, _ = eigenpairs(data.T @ data * np.outer(scales, scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(data.T @ data) * scales.prod() ** 2, rel=1e-12
    )


def test_repeated_eigenvalues_have_orthogonal_eigenvectors():
    eigenvalues, eigenvectors = eigenpairs(np.eye(5) + 1)
    assert eigenvalues == pytest.approx([6, 1, 1, 1, 1])
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(5)).max() < 1e-14


def test_covariance_is_numerically_stable_with_large_mean(spark):
    data = np.random.default_rng(2).integers(-64, 64, (300, 4)) / 64
    centre, covariance = mean_and_covariance(
        table(spark, DOUBLE_VECTORS_SCHEMA, enumerate((data + 2.0**44).tolist()))
    )
    assert centre.n == 300
    assert np.abs(covariance - np.cov(data.T, bias=True)).max() < 1e-13


def test_identity_error_is_near_zero_on_training_data_and_detects_drift(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(5000, 9)) @ rng.normal(size=(9, 9)) + 50
    vectors_df = table(
        spark, DOUBLE_VECTORS_SCHEMA, enumerate(data.tolist()), partitions=2
    )
    model = fit_whitening(vectors_df)
    assert model.explained.sum() == pytest.approx(1)
    assert identity_error(vectors_df, model) < 1e-10
    assert identity_error(
        table(spark, DOUBLE_VECTORS_SCHEMA, enumerate((2 * data).tolist())), model
    ) == pytest.approx(3)


def test_whiten_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0]),
        (None, [-1.0, 0.0]),
        *INVALID_VECTORS,
    ]
    vectors_df = add_extra_columns(
        table(spark, VECTORS_SCHEMA, rows), "whitened", "cell"
    )
    model = fit_whitening(vectors_df)
    result_df = whiten(
        vectors_df.union(
            add_extra_columns(
                table(spark, VECTORS_SCHEMA, [(3, [5, 7, 9]), (4, [])]), "a", "b"
            )
        ),
        model,
    )
    assert (
        result_df.columns == vectors_df.columns and result_df.count() == len(rows) + 2
    )
    assert dict(result_df.select("vec_id", "whitened").collect()) == {
        **{1: [1.0], 2: [-1.0], None: [-1.0], 3: [2.0], 4: [-0.5]},
        **{vec_id: None for vec_id, _ in INVALID_VECTORS},
    }


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTORS, [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]]
)
def test_vectors_without_variance_have_no_components(spark, tmp_path, rows):
    assert run_whitening_report(spark, tmp_path, rows).empty


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    report = run_whitening_report(
        spark, tmp_path, [(1, [-1e9]), (2, [0.0]), (3, [1e9])]
    )
    assert report.deviation.isna().tolist() == [True, False, True]
    assert report.whitened.tolist() == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])


def test_report_matches_dense_reference_fitted_on_deduplicated_vectors(
    spark, sample_dir, tmp_path
):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    rows = list(enumerate(embeddings + embeddings[:1] * 250))
    report = run_whitening_report(spark, tmp_path, rows + INVALID_VECTORS)

    quantized = np.array(
        [[floor(64 * value) + 1_000_000 for value in vector] for _, vector in rows]
    )
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top_indices = np.argsort(-eigenvalues)[:16]
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )
    whitened = report.whitened.to_numpy().reshape(len(rows), 16)
    assert (
        np.abs(whitened - expected * np.sign((whitened * expected).sum(axis=0))).max()
        < 1e-8
    )
    assert report.component.tolist() == [*range(1, 17)] * len(rows)
    assert set(report.n) == {len(distinct)}
    assert (
        report.deviation[::16].tolist()
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert report.explained[:16].tolist() == pytest.approx(
        eigenvalues[top_indices] / eigenvalues.sum(), rel=1e-10
    )
    assert report.identity_error.nunique() == 1 and report.identity_error[0] < 1e-12
