"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is never formed.  Shifted CholeskyQR turns the centred rows into
``Q R``: a pass over the rows sums their Gram matrix, its Cholesky factor makes
them more nearly orthogonal by a triangular solve, and the next pass measures
how near.  The product of the factors is R, whose singular values and vectors
are those of the rows.  This keeps small components that squaring would lose.

Rows are never gathered: a task sends one small matrix, and these are added up
in a tree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import table

COMPONENTS = 32
#: Entries are rounded down to multiples of 1 / GRID, so that sums over the rows are exact in any order.
GRID = 64
#: Added to the first Gram matrix, as a share of its trace; far above the rounding of the sums.
SHIFT = 1e-10
#: Later ones are shifted only where rows have fewer dimensions than entries.
LEAST_SHIFT = 1e-15
#: How far the rows' Gram matrix may be from a projection.
ORTHOGONAL = 1e-11
MAX_PASSES = 12
#: Components of a smaller share of the largest deviation are rounding.
LEAST_DEVIATION = 1e-12
SUM_DEPTH = 4
BLOCK = 32


@dataclass
class Whitening:
    """What a fit learned; ``directions`` has a column per component."""

    width: int
    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def grid_vectors(column, grid: int, width: int | None = None):
    """Places and grid entries of the usable vectors of an Arrow list column, by their width.

    Null and empty vectors and those with null or non-finite entries are left out.
    """
    import pyarrow.compute as pc

    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(lengths)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    usable = (lengths > 0) & (bad[ends] == bad[ends - lengths])
    for size in np.unique(lengths[usable]) if width is None else [width]:
        rows = np.flatnonzero(usable & (lengths == size))
        steps = np.floor(values[(ends - lengths)[rows][:, None] + np.arange(size)] * grid)
        whole = np.abs(steps).max(initial=0) < 1 << 62
        yield int(size), rows, steps.astype(np.int64) if whole else np.frompyfunc(int, 1, 1)(steps)


def from_mean(x, n: int, sums):
    """``n * x - sums`` without rounding."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums.tolist()))
    kind = np.int64 if largest < 1 << 62 else object
    return x.astype(kind) * n - sums.astype(kind)


def solve_right(rows, r):
    """``x`` with ``x @ r == rows`` for an upper triangular ``r``."""
    x = np.array(rows, order="F")
    for a in range(0, len(r), BLOCK):
        b = min(a + BLOCK, len(r))
        x[:, a:b] -= x[:, :a] @ r[:a, a:b]
        for j in range(a, b):
            x[:, j] = (x[:, j] - x[:, a:j] @ r[a:j, j]) / r[j, j]
    return x


def _summed(vectors: DataFrame, part: Callable):
    """The sum over all tasks of the dict of arrays that ``part`` makes of a task's vector columns."""
    import pickle

    def one(batches):
        import pyarrow as pa

        data = pickle.dumps(part(batch.column(0) for batch in batches))
        yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["part"])

    def add(a, b):
        return {key: a[key] + b[key] if key in a and key in b else a.get(key, b.get(key)) for key in {**a, **b}}

    parts = vectors.mapInArrow(one, "part binary").rdd.map(lambda row: pickle.loads(row.part))
    return {} if parts.isEmpty() else parts.treeReduce(add, SUM_DEPTH)


def _triangle(gram, shift: float):
    """The upper Cholesky factor of ``gram``, shifted only as far as needed."""
    eye = np.eye(len(gram)) * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * eye).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, LEAST_SHIFT)


def fit(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS, grid: int = GRID) -> Whitening | None:
    """Learn the whitening of the usable vectors of ``rows``; None if there are none.

    Where widths differ, the most frequent one counts (the larger of two) and
    other vectors are left out.  Repeated rows count again.
    """
    vectors = rows.select(F.col(vector).cast("array<double>"))

    def totals(columns):
        found = {}
        for column in columns:
            for width, places, x in grid_vectors(column, grid):
                # Python integers: sums of any size are exact.
                now = np.array([len(places), *x.sum(0).tolist()], object)
                found[width] = found[width] + now if width in found else now
        return found

    widths = _summed(vectors, totals)
    if not widths:
        return None
    width = max(widths, key=lambda w: (widths[w][0], w))
    n, sums = int(widths[width][0]), widths[width][1:]

    def centred(column):
        for _, _, x in grid_vectors(column, grid, width):
            yield (from_mean(x, n, sums) / n).astype(np.float64)

    def gram_after(factors):
        def gram(columns):
            total = np.zeros((width, width))
            for column in columns:
                for y in centred(column):
                    for r in factors:
                        y = solve_right(y, r)
                    total += y.T @ y
            return {"gram": total}

        return _summed(vectors, gram)["gram"]

    gram, factors = gram_after([]), []
    product = np.eye(width)
    while np.trace(gram) > 0 and np.abs(gram @ gram - gram).max() > ORTHOGONAL:
        if len(factors) == MAX_PASSES:
            raise ArithmeticError("the rows did not become orthogonal")
        factors.append(_triangle(gram, 0.0 if factors else SHIFT))
        product = factors[-1] @ product
        gram = gram_after(factors)

    _, deviations, directions = np.linalg.svd(product / np.sqrt(n) if factors else np.zeros((width, width)))
    deviations[deviations < LEAST_DEVIATION * deviations[0]] = 0
    explained = deviations**2 / max((deviations**2).sum(), np.finfo(float).tiny)
    # Either sign would do; this one depends on no library.
    directions = directions.T * np.where(directions.max(1) >= -directions.min(1), 1, -1)
    model = Whitening(width, n, sums, directions[:, :components], deviations[:components], explained[:components])

    def moments(columns):
        k = len(model.deviations)
        total, squares = np.zeros(k), np.zeros((k, k))
        for column in columns:
            for y in centred(column):
                white = _projected(y, model)
                total += white.sum(0)
                squares += white.T @ white
        return {"sum": total, "squares": squares}

    found = _summed(vectors, moments)
    mean = found["sum"] / n
    away = found["squares"] / n - np.outer(mean, mean) - np.diag(model.deviations > 0)
    model.identity_error = float(np.abs(away).max())
    return model


def _projected(y, model: Whitening):
    """Whitened components of centred rows; one without variance is 0."""
    scale = np.divide(1, model.deviations, out=np.zeros(len(model.deviations)), where=model.deviations > 0)
    return y @ model.directions * scale


def whiten(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, grid: int = GRID
) -> DataFrame:
    """One row per usable vector and component: ``key``, ``component, n, deviation, whitened, explained, identity_error``.

    ``component`` counts from 1 by falling variance, ``explained`` is its share
    of all variance.  ``deviation`` is the exact sum of the squares of ``n``
    times a vector's distance from the mean, in grid steps (null beyond 38 digits).  A component without
    variance is 0 for all rows.  ``identity_error`` is the largest difference
    between the covariance of the components with variance and the identity.
    Unusable vectors (see ``fit``) have no rows; other columns are ignored.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, component int, n bigint, deviation decimal(38, 0), whitened double, explained double,"
        " identity_error double"
    )
    model = fit(rows, vector, components, grid)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    k = len(model.deviations)

    def project(batches):
        import pyarrow as pa

        for batch in batches:
            for _, places, x in grid_vectors(batch.column(1), grid, model.width):
                if not len(places):
                    continue
                apart = from_mean(x, model.n, model.sums)
                squares = apart.astype(np.float64) ** 2
                exact = apart if squares.sum(1).max() < 1 << 62 else apart.astype(object)
                squared = [d if d < 10**38 else None for d in (exact * exact).sum(1).tolist()]
                deviation = pa.array(squared, pa.decimal128(38, 0))
                white = _projected((apart / model.n).astype(np.float64), model)
                each = pa.array(np.repeat(np.arange(len(places)), k))
                columns = [
                    batch.column(0).take(pa.array(places)).take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(places))),
                    pa.array(np.full(len(each), model.n)),
                    deviation.take(each),
                    pa.array(white.ravel()),
                    pa.array(np.tile(model.explained, len(places))),
                    pa.array(np.full(len(each), model.identity_error)),
                ]
                names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.select(key, F.col(vector).cast("array<double>")).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every stored embedding."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))
