import math

import numpy as np
import pytest

from vitrine.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def frame(spark, vectors, parts=4):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


def table_of(result):
    """Components by vector, and the columns that are equal in all rows."""
    rows = result.collect()
    k, ids = max(r.component for r in rows), sorted({r.vec_id for r in rows})
    white = np.full((len(ids), k), np.nan)
    for r in rows:
        white[ids.index(r.vec_id), r.component - 1] = r.whitened
    return ids, white, rows


def test_equals_an_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(1)
    mix = rng.normal(size=(40, 40)) * np.geomspace(100, 0.5, 40)
    vectors = (rng.normal(size=(600, 40)) @ mix).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 39, [None] + [1.0] * 39, [math.nan] + [1.0] * 39, [math.inf] + [1.0] * 39, vectors[3], vectors[3]]
    frame(spark, vectors + odd).write.parquet(str(tmp_path / "embeddings.parquet"))
    ids, white, rows = table_of(whitening.whitened_embeddings(spark, str(tmp_path)))
    assert ids == [*range(600), 606, 607] and len(rows) == 602 * 32 and not np.isnan(white).any()

    x = [[math.floor(64 * c) + 10**6 for c in v] for v in [*vectors, vectors[3], vectors[3]]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    exact = {i: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for i, v in zip(ids, x)}
    assert all(r.deviation == exact[r.vec_id] and r.n == n for r in rows)
    centred = np.array([[(n * a - s) / n for a, s in zip(v, sums)] for v in x])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions / np.sqrt(values))[:, ::-1][:, :32]
    signs = np.sign((want * white).sum(0))
    assert np.abs(want * signs - white).max() < 1e-7
    share = {r.component: r.explained for r in rows}
    assert np.allclose([share[i] for i in range(1, 33)], values[::-1][:32] / values.sum(), rtol=1e-9)
    error = np.abs(np.cov(white.T, bias=True) - np.eye(32)).max()
    assert {r.identity_error for r in rows} == {rows[0].identity_error} and rows[0].identity_error < 1e-9 and error < 1e-9


def test_components_that_squares_would_lose(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3)) * [2.0**40, 2.0**18, 2.0**2]
    turn = np.linalg.qr(rng.normal(size=(3, 3)))[0]
    docs = spark.createDataFrame([(i, v) for i, v in enumerate((x @ turn).tolist())], "vec_id long, embedding array<double>")
    model = whitening.fit(docs)
    exact = np.floor(x @ turn * 64)
    want = np.linalg.svd(exact - exact.mean(0), compute_uv=False) / np.sqrt(500)
    assert np.allclose(model.deviations, want, rtol=1e-3) and model.identity_error < 1e-4


@pytest.mark.parametrize(
    "vectors, with_variance",
    [
        ([[1.0, 2.0]], 0),
        ([[1.0, 2.0]] * 5, 0),
        ([[float(i), 2.0 * i, 3.0] for i in range(9)], 1),
        ([[0.0] * 6, [1.0] * 6, [0.0, 1.0] * 3], 2),
    ],
)
def test_components_without_variance_are_zero(spark, vectors, with_variance):
    _, white, rows = table_of(whitening.whiten(frame(spark, vectors)))
    assert white.shape == (len(vectors), len(vectors[0]))
    assert not white[:, with_variance:].any()
    assert np.allclose((white**2).mean(0)[:with_variance], 1)
    assert rows[0].identity_error < 1e-9


def test_huge_entries_and_solves(spark):
    _, white, rows = table_of(whitening.whiten(frame(spark, [[3e30, 1.0], [1e30, 5.0], [2e30, 9.0]])))
    assert np.isfinite(white).all()
    rng = np.random.default_rng(0)
    r, y = np.triu(rng.normal(size=(70, 70))) + 9 * np.eye(70), rng.normal(size=(5, 70))
    assert np.allclose(whitening.solve_right(y, r) @ r, y)


def test_tables_without_vectors(spark):
    assert whitening.whiten(frame(spark, [], 1)).count() == 0
    assert whitening.whiten(frame(spark, [None, []])).count() == 0
