"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from strata.llm.whitening import fit_whitening, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, cell int"


def _table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_equals_dense_decomposition_and_counts_repeated_vectors_once(spark):
    draw = np.random.default_rng(5)
    vectors = [[float(c) for c in row] for row in draw.standard_normal((300, 20)) @ np.diag(np.linspace(1, 0.2, 20))]
    odd = [None, [*vectors[0][:19], None], [float("nan")] * 20, [float("inf")] * 20, [0.5, -0.25], []]
    table = _table(spark, vectors + vectors[:1] * 100 + odd)
    fitted = fit_whitening(table, count=3)
    whole = {tuple(int(x) for x in np.floor(np.array(v, np.float32).astype(float) * 256)) for v in vectors} | {
        (128, -64, *[0] * 18), (0,) * 20}
    rows = np.array(sorted(whole))
    n, sums = len(rows), rows.sum(0)
    centred = rows - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert fitted.n == n and fitted.sums == tuple(sums)
    np.testing.assert_allclose(fitted.variances, values[::-1][:3], rtol=1e-12)
    np.testing.assert_allclose(np.abs(fitted.components.T @ directions[:, ::-1][:, :3]), np.eye(3), atol=1e-10)
    assert fitted.identity_error < 1e-10 and abs(fitted.trace - values.sum()) < 1e-6

    got = whiten(table, fitted).collect()
    assert len(got) == 402 and got[0]["cell"] == 1
    for row in got:
        x = np.zeros(20, int)
        x[:len(row["embedding"])] = np.floor(np.array(row["embedding"], np.float32).astype(float) * 256)
        assert row["deviation"] == int(((n * x - sums) ** 2).sum())
        np.testing.assert_allclose(row["whitened"], (x - sums / n) @ fitted.components / np.sqrt(fitted.variances), atol=1e-10)


def test_vectors_without_variance_and_empty_tables(spark):
    same = _table(spark, [[0.5, 0.25]] * 3)
    fitted = fit_whitening(same)
    assert (fitted.n, fitted.trace, fitted.identity_error) == (1, 0.0, None)
    assert [(r["whitened"], r["deviation"]) for r in whiten(same, fitted).collect()] == [([None, None], 0)] * 3

    line = _table(spark, [[1.0, 1.0], [2.0, 2.0], [4.0, 4.0]])
    fitted = fit_whitening(line)
    assert fitted.identity_error < 1e-12
    assert all(r["whitened"][0] is not None and r["whitened"][1] is None for r in whiten(line, fitted).collect())

    none = _table(spark, [None, []])
    fitted = fit_whitening(none)
    assert fitted.n == 0 and whiten(none, fitted).count() == 0


def test_entries_beyond_a_long_are_held_at_its_ends(spark):
    far = _table(spark, [[3e38, 0.0], [-3e38, 1.0], [1.0, 2.0]])
    fitted = fit_whitening(far, count=1)
    assert fitted.sums[0] == 2**63 - 1 - 2**63 + 256
    assert [r["deviation"] for r in whiten(far, fitted).where("vec_id < 2").collect()] == [None, None]


@pytest.mark.parametrize("spectrum", [np.linspace(1, 0.9, 80), np.r_[5, 5, 5, np.ones(77)], np.r_[3, 2, np.zeros(78)]])
def test_eigenpairs_of_close_equal_and_missing_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((80, 80)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, 80, 2)
    np.testing.assert_allclose(values, np.sort(spectrum)[::-1][:2], rtol=1e-10)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-10)
