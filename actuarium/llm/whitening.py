"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have uncorrelated components of variance 1. The covariance itself would
square the condition of the data, so the centred rows are factored instead, Y = Q R. A
pass over the data gives the small matrix of inner products, its Cholesky factor
straightens the rows by a triangular solve, and the next pass starts from these; the
first factor is shifted so that it exists for any data. The factors multiply to R, whose
singular values and vectors are the scales and directions sought.

Only matrices of the vectors' length leave the executors, summed on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuarium.session import ensure_checkpoint_dir

SCALE, OFFSET = 64, 1_000_000
PASSES = 8           # two or three do unless the data is nearly degenerate
PRECISION = np.finfo(float).eps


@dataclass
class Whitening:
    """What turns whole-number vectors into whitened ones.

    ``n`` vectors with sums ``total`` were fitted. Columns of ``directions`` are the unit
    eigenvectors of their covariance, by falling ``variances``; ``trace`` is the sum of
    all variances.
    """

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.total) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def whole_numbers(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """(vec_id, x): floor(scale * component) + offset of each complete, finite vector.

    Vectors of another length than most, and empty ones, are left out too.
    """
    numbers = F.transform("embedding", lambda c: c.cast("double"))
    whole = F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("c")).where(F.col("c").isNotNull() & whole)
            .where(F.size("c") > 0).select("vec_id", F.transform("c", lambda c: F.floor(c * scale) + offset).alias("x")))
    usual = rows.groupBy(F.size("x").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).scalar()
    return rows.where(F.size("x") == usual)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over blocks of the vectors x; None without rows.

    Every partition sends one array, and these are added up in a tree.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch["x"]))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str]), pa.array([list(total.shape)])],
                                             names=["total", "type", "shape"])

    parts = rows.select("x").mapInArrow(add, "total binary, type string, shape array<long>").rdd.map(
        lambda r: np.frombuffer(r["total"], r["type"]).reshape(r["shape"]))
    return parts.treeAggregate(None, _plus, _plus)


def _plus(one: np.ndarray | None, other: np.ndarray | None) -> np.ndarray | None:
    return other if one is None else one if other is None else one + other


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor of a matrix of inner products of n rows, shifted where asked or needed."""
    d = len(gram)
    shift = 11 * (n * d + d * (d + 1)) * PRECISION * np.linalg.norm(gram, 2) if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(d)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, d * PRECISION * np.linalg.norm(gram, 2), np.finfo(float).tiny)


def fit(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Learn a whitening from stored whole-number vectors x; None without rows.

    Directions in which the vectors do not vary are no components, so there can be fewer
    than asked for.
    """
    sums = _summed(rows, lambda x: np.r_[len(x), x.sum(0)])
    if sums is None:
        return None
    n, total = int(sums[0]), sums[1:]
    model = Whitening(n, total, np.eye(len(total)), np.ones(len(total)), 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        y = model.centred(x).T
        for factor in factors:
            y = np.linalg.solve(factor.T, y)
        return y @ y.T

    for _ in range(PASSES):
        inner = _summed(rows, gram)
        if not factors:
            model.trace = float(np.trace(inner)) / n
            if not model.trace:
                break
        # Rows are straight once the products are those of a projection; the shift is undone by then.
        elif len(factors) > 1 and np.abs(inner @ inner - inner).max() < 1e-12 * len(total):
            break
        factors.append(_factor(inner, n, shifted=not factors))
    r = np.eye(len(total)) * bool(factors)
    for factor in factors:
        r = factor @ r
    _, scales, directions = np.linalg.svd(r / np.sqrt(n))
    varied = scales > len(total) * 1e-9 * max(scales.max(), PRECISION)
    keep = min(components, int(varied.sum()))
    directions = directions[:keep].T
    signs = np.sign(directions[np.abs(directions).argmax(0), np.arange(keep)])
    model.directions, model.variances = directions * signs, scales[:keep] ** 2
    return model


def _squares(x: np.ndarray, model: Whitening) -> pa.Array:
    """Exact sums of (n x - total)^2; null beyond 64 bits."""
    apart = x * model.n - model.total
    fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 - 2.0 ** 12 * x.shape[1]
    return pa.array((np.where(fits[:, None], apart, 0) ** 2).sum(1), pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the leading components, scaled to variance 1.

    ``vectors`` has vec_id and embedding. Components are fitted on the distinct vectors,
    so that copies do not pull at them. One row per vector and component (from 1, by falling
    variance): vec_id, component, n (distinct vectors), deviation (n^2 times the squared
    distance from their mean, exact; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance of the
    whitened distinct vectors is from the identity at most, the same in every row).

    Vectors that are null, empty, of another length than most, or that hold null or
    non-finite entries are left out. Repeated rows are all returned. If the vectors do not vary, or there
    are none, the result is empty. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = whole_numbers(vectors)
    distinct = rows.select("x").distinct().checkpoint()
    model = fit(distinct, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    spread = _summed(distinct, lambda x: model.apply(x).T @ model.apply(x)) / model.n
    error, keep = float(np.abs(spread - np.eye(len(spread))).max()), len(model.variances)
    explained = model.variances / model.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := batch.num_rows:
                x, each = _matrix(batch["x"]), np.repeat(np.arange(n), keep)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, keep + 1, dtype=np.int32), n)),
                     pa.array(np.full(n * keep, model.n)), _squares(x, model).take(pa.array(each)), pa.array(model.apply(x).ravel()),
                     pa.array(np.tile(explained, n)), pa.array(np.full(n * keep, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
