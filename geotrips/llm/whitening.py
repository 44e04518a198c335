"""Whitened embeddings: coordinates along the directions of largest variance, at variance one.

The covariance is never formed. A block of vectors is multiplied by it in passes over the
table: every task centres its rows, adds up its share of ``X'(XQ)``, and Spark sums the shares
by dimension, so the work and the result of a pass grow with the block, not with the square of
the dimensions. A Chebyshev polynomial of the covariance, one pass for each degree, damps the
part of the spectrum below the block and lifts the rest; QR and a Rayleigh-Ritz step then turn
the block into estimates of eigenvectors. This repeats until the residuals of the wanted ones
are at the level of rounding.

Entries are put on a grid of whole numbers first. Equal vectors are then equal exactly, each
counts once in the covariance, and sums over any number of rows are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrips.llm.common import stored

#: Grid steps in one unit of an entry, and the grid's number for zero.
STEPS, ZERO = 64, 1_000_000
#: Largest entry that has a place on the grid.
LARGEST = 2.0**40
COMPONENTS = 16
#: Vectors in the block for each component wanted.
BLOCK = 3
#: Residual of a certified eigenvector, as a share of the largest eigenvalue.
TOLERANCE = 2e-14
#: How much more a filter may lift the first direction than the last one wanted.
_LIFT = 1e8
_MOST_DEGREES, _MOST_ROUNDS = 24, 60


@dataclass
class Whitening:
    """``n`` fitted vectors, their mean as whole part and remainder of n, and unit directions with their variances."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sum)^2 over the dimensions; None where it exceeds 64 bits."""
        small = (self.n * _centred(points, self.whole, self.rest / self.n)) ** 2
        exact = self.n * (points - self.whole) - self.rest
        return [int(d) if s < 2.0**62 else None for d, s in zip((exact * exact).sum(axis=1), small.sum(axis=1), strict=True)]

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return _centred(points, self.whole, self.rest / self.n) @ self.directions / np.sqrt(self.variances)


def _centred(points: np.ndarray, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Points less their mean; whole numbers go first, so that no digits are lost."""
    return (points - whole) - rest


def on_grid(vector: Column) -> Column:
    """floor(STEPS * entry) + ZERO for each entry; null for a vector with a null, non-finite or huge entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ZERO))


def _points(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(fit: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Rows and exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _points(batch.column("point"), dims).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"dim": pa.array(range(dims), pa.int32()), "n": pa.array([len(batch)] * dims, pa.int64()), "sum": sums})

    parts = fit.mapInArrow(run, "dim int, n long, sum long").groupBy("dim")
    rows = parts.agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(20,0)")).alias("sum")).orderBy("dim").collect()
    return (rows[0].n, [int(r["sum"]) for r in rows]) if rows else (0, [0] * dims)


def _covariance_times(fit: DataFrame, n: int, whole: np.ndarray, rest: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times each vector of the block, and the covariance's trace, from one pass."""
    dims, width = block.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.zeros((dims, width + 1))
        for batch in batches:
            x = _centred(_points(batch.column("point"), dims), whole, rest / n)
            share[:, :width] += x.T @ (x @ block)
            share[:, width] += (x * x).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"dim": pa.array(range(dims), pa.int32()), "share": pa.array(list(share), pa.list_(pa.float64()))})

    shares = fit.mapInArrow(run, "dim int, share array<double>").select("dim", F.posexplode("share"))
    total = shares.groupBy("dim", "pos").agg(F.sum("col").alias("sum")).toArrow()
    product = np.zeros((dims, width + 1))
    product[total["dim"].to_numpy(), total["pos"].to_numpy()] = total["sum"].to_numpy() / n
    return product[:, :width], float(product[:, width].sum())


def _degree(first: float, last: float, edge: float) -> int:
    """Degree at which the filter lifts ``first`` at most ``_LIFT`` times as much as ``last``."""
    apart = np.arccosh(max(2 * first / edge - 1, 1)) - np.arccosh(max(2 * last / edge - 1, 1))
    return int(np.clip(np.log(_LIFT) / max(apart, 1e-9), 2, _MOST_DEGREES))


def fit_whitening(points: DataFrame, dims: int, components: int = COMPONENTS, seed: int = 5) -> Whitening:
    """Fit on a table of distinct ``point`` arrays of ``dims`` whole numbers.

    Directions without variance are left out, so there may be fewer than ``components``.
    """
    n, sums = _sums(points, dims)
    whole = np.array([s // max(n, 1) for s in sums], np.int64)
    rest = np.array([s % max(n, 1) for s in sums], np.int64)
    width, wanted = min(dims, BLOCK * components), min(dims, components)
    none = Whitening(n, whole, rest, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0)
    if n < 2 or dims == 0:
        return none

    def times(block: np.ndarray) -> tuple[np.ndarray, float]:
        return _covariance_times(points, n, whole, rest, block)

    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, width)))[0]
    best = np.inf
    for _ in range(_MOST_ROUNDS):
        product, total = times(block)
        if total == 0:
            return none
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        kept = int((values[:wanted] > 1e-12 * values[0]).sum())
        residual = np.linalg.norm(product - block * values, axis=0)[:kept].max() / values[0]
        if residual <= TOLERANCE or (residual <= 100 * TOLERANCE and residual > best / 2):
            break
        best = min(best, residual)
        # The filter maps [0, edge] to [-1, 1], where the polynomial stays small.
        edge = max(values[-1], 1e-6 * values[0])
        half = edge / 2
        scale = first_scale = half / (values[0] - half)
        before, block = block, (product - half * block) * (first_scale / half)
        for _ in range(_degree(values[0], values[kept - 1], edge) - 1):
            next_scale = 1 / (2 / first_scale - scale)
            lifted = (times(block)[0] - half * block) * (2 * next_scale / half) - scale * next_scale * before
            before, block, scale = block, lifted, next_scale
        block = np.linalg.qr(block)[0]
    else:
        raise RuntimeError(f"eigenvectors not certified: residual {residual:.1e} of the largest eigenvalue")
    directions = block[:, :kept]
    product, total = times(directions)
    variances = (directions * product).sum(axis=0)
    covariance = directions.T @ product / np.sqrt(np.outer(variances, variances))
    return Whitening(n, whole, rest, directions, variances, total, float(np.abs(covariance - np.eye(kept)).max()))


def whiten_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per row and component: key, component, n, deviation, whitened, explained and identity_error.

    ``component`` counts from 1 by falling variance. ``n`` is the number of distinct vectors on
    the grid, ``deviation`` the exact sum of (n * x - sum)^2, null where it exceeds 64 bits.
    ``explained`` is the component's share of all variance, ``identity_error`` the largest entry
    by which the whitened covariance misses the identity.

    Left out are vectors that are null or empty or hold null, non-finite or huge entries (beyond
    ``LARGEST``), and those whose length differs from that of most distinct vectors. Repeated rows give rows each.
    A table whose vectors don't vary has no components and gives no rows.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), on_grid(F.col(vector)).alias("point")).where(F.size("point") > 0)
    fit = stored(rows.select("point").distinct(), "grid-vectors")
    lengths = fit.groupBy(F.size("point").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = lengths.dims if lengths else 0
    model = fit_whitening(fit.where(F.size("point") == dims), dims, components)
    count = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _points(batch.column("point"), dims)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), count))),
                "whitened": model.whiten(x).ravel(),
                "explained": np.tile(model.variances / model.total, len(x)) if count else np.zeros(0),
            })

    whitened = rows.where(F.size("point") == dims).mapInArrow(run, "key long, component int, deviation long, whitened double, explained double")
    return whitened.select(
        F.col("key").alias(key), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(model.identity_error).alias("identity_error"),
    )
