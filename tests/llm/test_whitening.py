import numpy as np
import pytest

from recorte.llm.spectral import leading_eigenvectors
from recorte.llm.whitening import fit, identity_error, usable_vectors


@pytest.mark.parametrize("dims", [1, 2, 3, 17, 40])
def test_eigenvectors_match_a_dense_solver(dims):
    rng = np.random.default_rng(dims)
    root = rng.standard_normal((3 * dims, dims)) * np.linspace(1, 3, dims)
    a = root.T @ root
    values, vectors = leading_eigenvectors(a, 8)
    known, directions = np.linalg.eigh(a)
    known, directions = known[::-1][:8], directions[:, ::-1][:, :8]
    assert np.allclose(values, known, rtol=1e-12)
    assert np.allclose(abs(np.einsum("ij,ij->j", vectors, directions)), 1, atol=1e-12)


@pytest.mark.parametrize("values", [[1, 2, 3], [1, 1, 1], [5, 5, 5, 1], [7, 0, 0], [0, 0], [-3, 2, 2, -3]])
def test_equal_and_evenly_spaced_eigenvalues(values):
    found, vectors = leading_eigenvectors(np.diag(np.array(values, float)), len(values))
    assert np.allclose(found, sorted(values, reverse=True)) and np.allclose(vectors.T @ vectors, np.eye(len(values)))


def test_whitened_vectors_have_unit_covariance_far_from_the_origin(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 1000 + 10**8).astype(int)
    frame = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(data)], "id long, vector array<long>, dims string")
    usable, dims = usable_vectors(frame, "vector")
    model = fit(usable, "vector", dims, count=4)
    assert model.sums.tolist() == data.sum(axis=0).tolist()
    white = model.apply(usable, "vector")
    assert identity_error(white, 4) < 1e-9 and white.first().dims == "kept"
    values, directions = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in white.orderBy("id").collect()])
    assert np.allclose(abs(got), abs(expected), atol=1e-7)


def test_odd_vectors_are_left_out_and_flat_tables_have_no_components(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [1.0]), (8, [1.0, 2.0])]
    usable, dims = usable_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), "vector")
    assert dims == 2 and sorted(r.id for r in usable.collect()) == [1, 8]
    assert fit(usable, "vector", dims) is None  # equal vectors have no variance
    none, dims = usable_vectors(usable.limit(0), "vector")
    assert dims == 0 and fit(none, "vector", dims) is None
