"""Whitening of embeddings by shifted Cholesky QR.

A whitening turns vectors so that their components are uncorrelated and have variance one.  It
follows from the QR factors of the centred vectors, taken as the rows of a tall matrix A.  A pass
over the vectors gives only the small matrix A'A, whose Cholesky factor R1 makes A / R1 nearly
orthogonal.  Squaring loses half of all digits, so the first pass adds a small shift that keeps the
factor real, and further passes repeat the step on A / R1 and then on A / R1 / R2, each row being
put through the triangular systems.  With R = R3 R2 R1, A = QR to full precision, and the singular
value decomposition of R has the components of A.

What passes through the driver has the size of R, which depends on the length of the vectors only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .scratch import Scratch

COMPONENTS = 32
PASSES = 3
# Rows that are summed in one piece; partial sums are then added up by Spark.
PIECE = 4096
# Components whose spread is below this share of the largest count as constant.
LEAST_SPREAD = 1e-11

_WHITENED = "id bigint, component int, deviation bigint, whitened double, explained double"


def _matrices(batches: Iterator[pa.RecordBatch], width: int, column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        for low in range(0, batch.num_rows, PIECE):
            part = batch.column(column).slice(low, PIECE)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), width)


def _sums(width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for x in _matrices(batches, width):
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)],
                                         names=["place", "value"])
    return add


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less the mean; whole numbers are subtracted before anything is rounded."""
    return (x * n - sums) / n


def gram(vectors: DataFrame, n: int, sums: np.ndarray, turn: Callable[[np.ndarray], np.ndarray],
         width: int) -> np.ndarray:
    """Q'Q for Q, the centred vectors after ``turn``, which makes rows of length ``width``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for x in _matrices(batches, len(sums)):
            q = turn(centred(x, n, sums))
            total += q.T @ q
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width, dtype=np.int32)),
                                          pa.array(total.ravel())], names=["place", "value"])

    cells = vectors.select("vector").mapInArrow(products, "place int, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toPandas().sort_values("place")
    return cells["value"].to_numpy().reshape(width, width)


def shifted_cholesky_qr(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The factor R of the centred vectors."""
    width, factors = len(sums), []
    for _ in range(PASSES):
        product = gram(vectors, n, sums, lambda x, done=tuple(factors): _divided(x, done), width)
        shift = 11 * width * (PIECE + width + 1) * np.finfo(float).eps / 2 * np.trace(product)
        # Later passes need no shift unless some direction has no spread at all.
        shift = shift if not factors else min(shift, 1e-15)
        factors.append(_factor(product, shift))
    return reduce(lambda r, factor: factor @ r, factors)


def _divided(rows: np.ndarray, factors: tuple[np.ndarray, ...]) -> np.ndarray:
    """Rows divided by each triangular factor in turn."""
    return reduce(lambda columns, factor: np.linalg.solve(factor.T, columns), factors, rows.T).T


def _factor(product: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular R with R'R = product + shift, the shift grown until R is real."""
    while True:
        try:
            return np.linalg.cholesky(product + shift * np.eye(len(product))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).tiny)


def _whitened(n: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray):
    width, count = scaled.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x in enumerate(_matrices([batch], width, 1)):
                apart = x * n - sums
                exact = apart if width * float(np.abs(apart).max()) ** 2 < 2 ** 62 else apart.astype(object)
                squares = (exact ** 2).sum(axis=1).tolist()
                deviation = pa.array([s if s < 2 ** 63 else None for s in squares], pa.int64())
                repeat = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i * PIECE, len(x)).take(repeat),
                     pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), deviation.take(repeat),
                     pa.array((apart / n @ scaled).ravel(), from_pandas=True), pa.array(np.tile(explained, len(x)))],
                    names=["id", "component", "deviation", "whitened", "explained"])
    return rows


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id",
           vector_column: str = "vector") -> DataFrame:
    """The whitened components of every vector of whole numbers, a row for each.

    Columns: ``id``, ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation``
    (sum of ``(n * x - sum of x) ** 2``, exact, or NULL beyond a bigint), ``whitened``,
    ``explained`` (share of all variance) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity at most).

    NULL vectors, vectors with a NULL entry and those of another length than most take no part
    (of two lengths equally frequent, the greater counts).  Repeated rows count as often as they
    occur.  A component without variance has a NULL ``whitened``.  No vectors give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast(
        "array<bigint>").alias("vector")).where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    stored = Scratch(spark, "whitening").keep("vectors", whole)
    widths = stored.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    most = widths.first()
    width, n = (most["width"], most["count"]) if most else (1, 0)
    stored = stored.where(F.size("vector") == width)
    sums = np.zeros(width, np.int64)
    if n:
        totals = stored.select("vector").mapInArrow(_sums(width), "place int, value bigint").groupBy(
            "place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
        sums = totals["value"].to_numpy(np.int64)

    factor = shifted_cholesky_qr(stored, n, sums) if n else np.zeros((width, width))
    _, spread, axes = np.linalg.svd(factor)
    axes *= np.sign(axes[np.arange(width), np.abs(axes).argmax(axis=1)])[:, None]
    explained = (spread ** 2 / max(float((spread ** 2).sum()), 1e-300))[:components]
    spread = np.where(spread > LEAST_SPREAD * spread[0], spread, np.nan)[:components]
    scaled = axes[:components].T * np.sqrt(n) / spread
    varied, error = scaled[:, np.isfinite(spread)], None
    if varied.size:
        count = varied.shape[1]
        covariance = gram(stored, n, sums, lambda x: x @ varied, count) / n
        error = float(np.abs(covariance - np.eye(count)).max())
    return stored.mapInArrow(_whitened(n, sums, scaled, explained), _WHITENED).select(
        "id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"))
