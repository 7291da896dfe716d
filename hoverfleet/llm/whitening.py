"""Whitening of embeddings: their principal components, scaled to unit variance and unrelated to each other.

The covariance is summed where the vectors lie. It is a small matrix, so its eigenvectors are found on
one machine, by spectral divide and conquer: the polar factor of the matrix less a shift tells
the eigenvectors above the shift from those below, and both parts are divided further. The components are
then sent to all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.tables import read_table
from hoverfleet.session import materialize

#: Entries are counted in steps of 1 / SCALE, from OFFSET up.
SCALE, OFFSET = 64, 1_000_000
#: Entries from here on have no exact whole number as a double.
LARGEST = 2.0**52 / SCALE
#: Directions with less than this share of the largest variance are taken to have none.
FLAT = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR."""
    n = len(a)
    x, low = a / np.linalg.norm(a), np.finfo(float).eps / n
    while abs(low - 1) > 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        after = min(1.0, low * (weight + b * square) / (1 + c * square))
        if after == low:
            break
        low = after
    return x


def divide(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """A basis whose first vectors span the eigenvectors of ``a`` above a shift near its mean eigenvalue, and how many these are.

    None if all eigenvalues are equal, as far as numbers of this size can tell.
    """
    n, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(n))
    if spread <= 4 * n * np.finfo(float).eps * np.linalg.norm(a):
        return None
    mixed, best = np.random.default_rng(0).standard_normal((n, n)), None
    # A shift that meets an eigenvalue divides badly, so others close by are tried.
    for step in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        above = (np.eye(n) + polar_factor(a - (middle + step * spread / n) * np.eye(n))) / 2
        rank = round(float(np.trace(above)))
        if 0 < rank < n:
            basis, _ = np.linalg.qr(np.hstack([above @ mixed[:, :rank], mixed[:, rank:] - above @ mixed[:, rank:]]))
            left = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
            if best is None or left < best[0]:
                best = left, basis, rank
            if left <= 8 * n * np.finfo(float).eps * np.linalg.norm(a):
                break
    return best and best[1:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    vectors, open_parts = np.eye(len(a)), [(0, len(a))]
    while open_parts:
        begin, end = open_parts.pop()
        own = vectors[:, begin:end]
        part = own.T @ a @ own
        found = divide((part + part.T) / 2) if end - begin > 1 else None
        if found:
            vectors[:, begin:end] = own @ found[0]
            open_parts += [(begin, begin + found[1]), (begin + found[1], end)]
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def whole_sums(vectors: DataFrame) -> list[int]:
    """The exact sum of each entry of ``x``."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Halves of the numbers are summed apart, so that no sum leaves 64 bits.
        high = low = 0
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                high, low = high + (x >> 26).sum(axis=0), low + (x & (1 << 26) - 1).sum(axis=0)
        if isinstance(high, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(high), dtype=np.int32)), pa.array(high), pa.array(low)], names=["at", "high", "low"])

    parts = vectors.select("x").mapInArrow(add, "at int, high long, low long").groupBy("at").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return [(r["high"] << 26) + r["low"] for r in parts.orderBy("at").collect()]


def covariance(vectors: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean outer product of what ``centred`` makes of each ``x``. A partition returns one matrix."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = centred(matrix(batch.column(0)))
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in cells.orderBy("cell").collect()]) / n
    return values.reshape(isqrt(len(values)), -1)


def squared_length(away: np.ndarray, n: int, rest: np.ndarray) -> pa.Array:
    """The sum of (n * away - rest)^2 for each row, exactly; null where it needs more than 64 bits."""
    reach = n * (float(np.abs(away).max(initial=0)) + 1)
    if reach**2 * away.shape[1] < 2.0**62:
        return pa.array(((n * away - rest) ** 2).sum(axis=1))
    sums = ((n * away.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return pa.array([s if s < 1 << 63 else None for s in sums], pa.int64())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Each vector's first whitened ``components``: ``key``, component, n, deviation, whitened, explained, identity_error.

    Entries count as x = floor(64 * entry) + 1000000. Mean and covariance are those of the ``n`` different
    vectors. ``deviation`` is n squared times the squared distance from the mean; it is null if it does
    not fit a long. ``explained`` is the component's share of all variance. ``identity_error`` says how far the
    covariance of the whitened vectors is from the identity.

    Vectors that are null, empty, or hold a null, a number that isn't finite or one of 2^46 or more take no part,
    nor do those of another length than most (if two lengths are as frequent, the longer counts). Rows that
    repeat a key each have their own result. Directions without variance are no components, so
    equal vectors, a single one or an empty table give an empty result. Other columns take no part.
    """
    spark = vectors.sparkSession
    number = lambda x: x.cast("double")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < LARGEST))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(number(x) * SCALE) + OFFSET).alias("x"))
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == width["width"])
    fitted = materialize(spark, rows.select("x").distinct(), "different-vectors")
    n, sums = fitted.count(), whole_sums(fitted)
    # The mean as a whole number and a rest, so that differences from it keep all their digits.
    base, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    spread = covariance(fitted, n, lambda x: (x - base) - rest / n)
    values, axes = eigenvectors(spread)
    count = min(components, int((values > FLAT * values[0]).sum())) if values[0] > 0 else 0
    if not count:
        return spark.createDataFrame([], schema)
    scaled, explained = axes[:, :count] / np.sqrt(values[:count]), values[:count] / np.trace(spread)
    error = float(np.abs(covariance(fitted, n, lambda x: ((x - base) - rest / n) @ scaled) - np.eye(count)).max())
    shared = spark.sparkContext.broadcast((base, rest, scaled, explained))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, rest, scaled, explained = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            away = matrix(batch.column(1)) - base
            row, numbers = pa.array(np.repeat(np.arange(len(away)), count)), np.tile(np.arange(count), len(away))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(row), pa.array((numbers + 1).astype(np.int32)), pa.array(np.full(len(numbers), n)),
                squared_length(away, n, rest).take(row), pa.array(((away - rest / n) @ scaled).ravel()),
                pa.array(explained[numbers]), pa.array(np.full(len(numbers), error)),
            ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
