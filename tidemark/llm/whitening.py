"""Whiten embeddings: principal components by contour integration (FEAST).

Spark sums the vectors and then the products of their centred entries; both
sums are whole numbers, so the covariance is exact until its last division.
Counting positive pivots of the shifted covariance tells how many eigenvalues
lie above any value.  With such counts the top of the spectrum is cut into
intervals of a few eigenvalues each.  One task an interval integrates the
resolvent of the covariance along a circle around it: solving shifted systems
at complex points of the circle gives a filter that keeps the interval's
eigenvectors.  Filtering a small set of vectors and solving the problem within
their span (Rayleigh-Ritz) is repeated until the components are exact.  The
counts tell how many there must be, so none can be missed.

The covariance has as many rows as vectors have entries and is held by the
driver and by every task of the solver; vectors stay with the executors.

Defined results: see ``whole_vectors`` for vectors that take no part; repeated
rows count as often as they occur; directions without variance have no
component, so few or equal vectors give fewer rows; ``deviation`` is null where
it exceeds 64 bits; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus, send_code
from tidemark.llm.vectors import whole_vectors

send_code(__name__)

COMPONENTS = 32
PER_INTERVAL = 8
CONTOUR_POINTS = 8
# Relative to the largest eigenvalue: what counts as no variance, and as solved.
NOTHING = 1e-12
EXACT = 1e-14
MOST_ROUNDS = 200
VECTORS_AT_ONCE = 4096

_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), VECTORS_AT_ONCE):
            part = batch.slice(at, VECTORS_AT_ONCE)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _products(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all vectors of the products of each two of the ``size`` values that ``of`` gives."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), np.int64 if kind == "long" else np.float64)
        for _, x in _matrices(batches):
            y = of(x)
            # Whole numbers are multiplied as floating point where that is exact.
            if kind == "long" and len(y) * float(np.abs(y).max(initial=0)) ** 2 < 2**53:
                total += (y.T.astype(np.float64) @ y.astype(np.float64)).astype(np.int64)
            else:
                total += y.T @ y
        cells = np.flatnonzero(np.triu(np.ones((size, size), bool)))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    summed = (vectors.select("x").mapInArrow(work, f"cell long, total {kind}")
              .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    out = np.zeros(size * size, summed["total"].to_numpy().dtype)
    out[summed["cell"].to_numpy(np.int64)] = summed["total"]
    out = out.reshape(size, size)
    return out + np.triu(out, 1).T


def eigenvalues_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``value``: its positive pivots once shifted.

    Pivots are the largest entries left, single or in pairs, which keeps the elimination stable.
    """
    a = matrix - value * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        r = int(diagonal.argmax())
        others = np.abs(a - np.diag(a.diagonal()))
        p, q = np.unravel_index(others.argmax(), a.shape)
        if diagonal[r] >= 0.64 * others[p, q]:
            pivots = [r]
            positive += a[r, r] > 0
            if not a[r, r]:
                return positive
        else:  # a pair of entries off the diagonal has one eigenvalue of either sign
            pivots = [p, q]
            positive += 1
        rest = np.delete(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
    return int(positive)


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(from, to, eigenvalues within) from the top down until there are ``wanted``; none has many unless they are equal."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if not top:
        return []
    bottom, near = NOTHING * top, 1e-10 * top
    todo = [(bottom, 1.01 * top, eigenvalues_above(matrix, bottom), 0)]  # with counts above either end
    found = []
    while todo and sum(n for *_, n in found) < wanted:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if above_low - above_high <= PER_INTERVAL or high - low < 100 * near:
            found.append((low, high, above_low - above_high))
            continue
        for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):  # not through an eigenvalue
            middle = low + share * (high - low)
            above = eigenvalues_above(matrix, middle)
            if eigenvalues_above(matrix, middle - near) == eigenvalues_above(matrix, middle + near):
                break
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    one = np.eye(size)
    turns = np.exp(1j * np.pi * (np.arange(CONTOUR_POINTS) + 0.5) / CONTOUR_POINTS)
    keep_inside = sum((radius * t * np.linalg.solve((centre + radius * t) * one - matrix, one)).real
                      for t in turns) / CONTOUR_POINTS
    basis = np.random.default_rng(1).standard_normal((size, min(size, 2 * count + 8)))
    for _ in range(MOST_ROUNDS):
        basis, _ = np.linalg.qr(keep_inside @ basis)
        small = basis.T @ matrix @ basis
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        basis = basis @ vectors
        inside = np.flatnonzero((values > low) & (values <= high))
        errors = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if len(inside) == count and errors <= EXACT * size * np.abs(matrix).max():
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{len(inside)} of {count} eigenvalues found between {low} and {high}, error {errors}")


def principal_components(spark: SparkSession, covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors as rows; one Spark task an interval."""
    parts = intervals(covariance, wanted)
    if not parts:
        return np.zeros(0), np.zeros((0, len(covariance)))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low, high, count in frame.itertuples(index=False):
                values, vectors = eigenpairs_within(covariance, low, high, count)
                yield pd.DataFrame({"value": values, "vector": list(vectors.T)})

    tasks = spark.createDataFrame(parts, "low double, high double, n int").repartitionByRange(len(parts), "low")
    found = tasks.mapInPandas(solve, "value double, vector array<double>").orderBy(F.desc("value")).limit(wanted).toPandas()
    return found["value"].to_numpy(), np.stack(found["vector"])


def whiten(vectors: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, the components numbered by falling variance.

    ``vectors`` comes from ``whole_vectors``.  Columns: vec_id, component, n
    (vectors there are), deviation (sum over entries of (n * x - S) squared,
    with S the entry's sum over all vectors), whitened, explained (the
    component's share of the variance) and identity_error (how far the
    covariance of the whitened values, measured over all rows, is from the identity).
    """
    spark = vectors.sparkSession
    n, size = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not size:
        return spark.createDataFrame([], _SCHEMA)
    sums = np.array([int(s) for s in vectors.agg(*[F.sum(F.col("x")[i]) for i in range(size)]).first()], object)
    middle = np.array([int(s) // n for s in sums], np.int64)
    rest = sums - middle.astype(object) * n  # 0 .. n - 1: what the whole-number middle leaves of the mean
    shift = np.array([int(r) / n for r in rest])
    scatter = _products(vectors, lambda x: x - middle, size, "long").astype(object)
    covariance = ((scatter * n - np.outer(rest, rest)) / (n * n)).astype(np.float64)
    values, components = principal_components(spark, covariance, min(wanted, size))
    if not len(values):
        return spark.createDataFrame([], _SCHEMA)
    scaled = (components / np.sqrt(values)[:, None]).T
    explained = values / np.trace(covariance)

    def white(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - shift) @ scaled

    identity = _products(vectors, white, len(values), "double") / n
    error = float(np.abs(identity - np.eye(len(values))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            furthest = n * (float(np.abs(x - middle).max(initial=0)) + 1)
            whole = np.int64 if size * furthest**2 < 2**63 else object
            away = (x - middle).astype(whole) * n - rest.astype(whole)
            squares = [int(s) if s < 2**63 else None for s in (away * away).sum(axis=1)]
            k = len(values)
            ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k)))
            deviation = pa.array(squares, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(k * len(x), n, np.int64)), deviation, pa.array(white(x).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(k * len(x), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "x").mapInArrow(rows, _SCHEMA)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings on their first 32 principal components, each with variance 1."""
    return whiten(whole_vectors(read_corpus(spark, tables_dir, "embeddings")))
