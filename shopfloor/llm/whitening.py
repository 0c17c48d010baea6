"""Whitening of embedding vectors: components without correlation, each of variance one.

Entries are put on a grid of whole numbers, so every sum below is exact and no order
of rows or tasks changes a result. Covariances come by polarisation: tasks add up the
squares of each centred dimension and of each sum of two dimensions, and

    2 cov(a, b) = var(a + b) - var(a) - var(b)

gives all of the matrix, whose eigenvectors are the components. What reaches the
driver is that matrix, whose size depends on the number of dimensions only.

The components are fitted to the distinct vectors, so copies carry no weight, however
many there are; all usable rows are then projected, repeated ones each. A vector is
usable if it isn't null and every entry is a number below 2^32 in size. If lengths
differ, the most frequent one counts (the longer of two) and other vectors are left out.
Vectors without any spread in a component's direction have null there. A table without
usable vectors gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.documents import map_batches
from shopfloor.sources.sinks import stage_table

LARGEST_ENTRY = 2.0 ** 32
#: Rows whose sums are taken at once.
BLOCK_ROWS = 4096
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Each usable row of ``vectors`` (``vec_id``, ``embedding``) in its first ``components``.

    ``steps`` is how many grid steps one unit has. Returns ``vec_id``; ``component``, from
    1 by falling variance; ``n``, the number of distinct vectors; ``deviation``, the sum
    over dimensions of (n x - sum of x)^2, null beyond a bigint; ``whitened``;
    ``explained``, the component's share of all variance; and ``identity_error``, how far
    the covariance of the whitened distinct vectors is from the identity at most.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LARGEST_ENTRY)))
    grid = usable.select("vec_id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))
    distinct = stage_table(grid.select("x").distinct(), "distinct-vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    fit = distinct.where(F.size("x") == sizes["size"])
    model = Whitening.fit(fit, sizes["count"], sizes["size"], components)
    error = model.identity_error(fit)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            x, k = _matrix(batch), len(model.explained)
            whitened = model.project(x)
            yield {"vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                   "component": np.tile(np.arange(1, k + 1), len(x)), "n": np.full(len(x) * k, model.n),
                   "deviation": [d for d in model.deviations(x) for _ in range(k)],
                   "whitened": pa.array(whitened.ravel(), mask=np.isnan(whitened).ravel()),
                   "explained": model.explained * len(x), "identity_error": [error] * (len(x) * k)}

    return map_batches(grid.where(F.size("x") == sizes["size"]), RESULT, rows)


class Whitening:
    """Sums over the distinct vectors, and the components that follow from them.

    ``base`` is each dimension's mean rounded down and ``rest`` what its sum has beyond
    ``n`` times that, so entries less ``base`` are small and centred but for ``rest / n``.
    """

    def __init__(self, n: int, sums: list[int], squares: dict[tuple[int, int], int], components: int):
        self.n, size = n, len(sums)
        self.base, self.rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
        rest = self.rest.tolist()
        # n^2 times the variance of each dimension (a, a) and of each sum of two (a, b)
        spread = {(a, b): n * found - (rest[a] + (rest[b] if a != b else 0)) ** 2 for (a, b), found in squares.items()}
        covariance = np.zeros((size, size))
        for (a, b), found in spread.items():
            twice = 2 * found if a == b else found - spread[a, a] - spread[b, b]
            covariance[a, b] = covariance[b, a] = twice / (2 * n * n)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), range(vectors.shape[1])] < 0, -1.0, 1.0)
        total = float(np.trace(covariance))
        flat = values <= total * size * np.finfo(float).eps
        self.explained = [None if total == 0 else float(max(v, 0.0)) / total for v in values]
        self.directions = vectors / np.sqrt(np.where(flat, np.nan, values))

    @classmethod
    def fit(cls, fit: DataFrame, n: int, size: int, components: int) -> Whitening:
        """From the distinct vectors, ``n`` of them with ``size`` entries."""
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            total = np.zeros(size, object)
            for batch in batches:
                total += _matrix(batch).sum(axis=0)
            yield {"a": range(size), "b": range(size), "total": map(str, total)}

        totals = _added(fit, sums)
        ordered = [totals[a, a] for a in range(size)]
        base = np.array([s // n for s in ordered])

        def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            total = np.zeros((size, size), object)
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    u = _exact((_matrix(batch.slice(start, BLOCK_ROWS)) - base).T)
                    for a in range(size):
                        pairs = u[a:] + u[a]
                        pairs[0] = u[a]
                        total[a, a:] += (pairs * pairs).sum(axis=1)
            a, b = np.triu_indices(size)
            yield {"a": a, "b": b, "total": map(str, total[a, b])}

        return cls(n, ordered, _added(fit, squares), components)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Vectors in the components, NaN where a component has no variance."""
        return ((x - self.base) - self.rest / self.n) @ self.directions

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n x - sum)^2 of each vector, exactly, by whole numbers of any size."""
        n, rest = self.n, self.rest.tolist()
        u = _exact(x - self.base)
        squares = (u * u).sum(axis=1).tolist()
        crossed = (u.astype(object) if n * np.abs(u).max(initial=0) * u.shape[1] >= 2 ** 63 else u) @ self.rest
        constant = sum(r * r for r in rest)
        found = (n * n * s - 2 * n * c + constant for s, c in zip(squares, crossed.tolist()))
        return [d if d < 2 ** 63 else None for d in found]

    def identity_error(self, fit: DataFrame) -> float | None:
        """Largest entry of the whitened vectors' covariance less the identity."""
        k = self.directions.shape[1]

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            total = np.zeros((k, k))
            for batch in batches:
                w = self.project(_matrix(batch))
                total += w.T @ w
            a, b = np.indices((k, k)).reshape(2, -1)
            yield {"a": a, "b": b, "total": total[a, b]}

        found = map_batches(fit, "a long, b long, total double", products).groupBy("a", "b").agg(F.sum("total").alias("t"))
        errors = [abs(x["t"] / self.n - (x["a"] == x["b"])) for x in found.collect() if not np.isnan(x["t"])]
        return max(errors, default=None)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def _exact(u: np.ndarray) -> np.ndarray:
    """``u``, as Python's whole numbers if squares of sums of two could add up beyond 64 bits."""
    return u if 4 * int(np.abs(u).max(initial=0)) ** 2 * max(u.shape) < 2 ** 63 else u.astype(object)


def _added(fit: DataFrame, partial) -> dict[tuple[int, int], int]:
    """Totals of the sums that each task has, by their two dimensions."""
    rows = map_batches(fit, "a long, b long, total string", partial)
    totals = rows.groupBy("a", "b").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("t"))
    return {(x["a"], x["b"]): int(x["t"]) for x in totals.collect()}


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table in its first four components."""
    return whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
