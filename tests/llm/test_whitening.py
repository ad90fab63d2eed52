import numpy as np
import pytest

from starkeep.llm import whitening
from starkeep.llm.whitening import Spectrum


@pytest.mark.parametrize("size, n", [(1, 4), (3, 2), (6, 60), (20, 300)])
def test_rank_one_updates_give_the_scatter_matrix(size, n):
    vectors = np.random.default_rng(size).integers(-90, 90, (n, size))
    if size == 6:  # equal eigenvalues, a constant entry, two equal entries and repeated vectors
        vectors[:, 1], vectors[:, 2], vectors[20:30] = vectors[:, 0], 7, vectors[3]
    whole, half, rest = (Spectrum.empty(size) for _ in range(3))
    for i, vector in enumerate(vectors):
        whole.add(vector)
        (half if i < n // 2 else rest).add(vector)
    half.merge(rest)
    centred = vectors - vectors.mean(0)
    expected = centred.T @ centred
    for found in (whole, half):
        assert found.n == n and (found.sums == vectors.sum(0)).all()
        assert np.allclose(found.basis * found.scatter @ found.basis.T, expected, atol=1e-9 * np.abs(expected).max())
        assert np.allclose(found.basis.T @ found.basis, np.eye(size), atol=1e-11)


def rows_of(spark, vectors):
    rows = [(i, v, i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id int, v array<float>, n int").repartition(5)


def test_whitened_vectors_are_uncorrelated(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VECTORS_A_TASK", 7)
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 3)
    rng = np.random.default_rng(5)
    clean = (rng.normal(size=(200, 5)) * [3, 1, 2, 0.5, 1.5]).round(3).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]
    found = whitening.whiten(rows_of(spark, clean + odd + [clean[0]] * 50), "id", "v", components=3).collect()
    assert sorted(r.id for r in found) == [*range(200), *range(205, 255)]
    whole = np.floor(np.array(clean, np.float32).astype(float) * 256).astype(int)
    distinct = np.unique(whole, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    by_id = {r.id: r for r in found}
    got = np.array([by_id[i].whitened for i in range(200)])
    expected = (whole - distinct.mean(0)) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(3), atol=1e-9)
    assert np.allclose(by_id[0].explained, values[:-4:-1] / values.sum()) and by_id[0].identity_error < 1e-9
    n, sums = len(distinct), distinct.sum(0)
    assert all(int(r.deviation) == ((n * whole[r.id if r.id < 200 else 0] - sums) ** 2).sum() and r.n == n for r in found)
    assert by_id[210].whitened == by_id[0].whitened


def test_vectors_that_vary_in_few_directions_have_few_components(spark):
    line = whitening.whiten(rows_of(spark, [[float(i), 2.0 * i, 5.0] for i in range(9)]), "id", "v", components=3).collect()
    assert len(line) == 9 and all(len(r.whitened) == 1 and r.explained == [pytest.approx(1)] for r in line)
    same = whitening.whiten(rows_of(spark, [[1.0, 2.0]] * 4), "id", "v", components=3).collect()
    assert [r.whitened for r in same] == [[]] * 4 and same[0].n == 1
    assert whitening.whiten(rows_of(spark, [None]), "id", "v", components=3).count() == 0
    assert whitening.whiten(rows_of(spark, [[1.0]]).limit(0), "id", "v", components=3).count() == 0
