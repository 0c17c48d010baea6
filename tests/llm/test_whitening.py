import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string, n int, component string"


def table(spark, vectors):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "a", 1, "b") for i, v in vectors], SCHEMA)


def test_agrees_with_plain_covariances(spark):
    draw = np.random.default_rng(5)
    spread = draw.normal(size=(6, 6))
    vectors = [(i, v) for i, v in enumerate((draw.normal(size=(300, 6)) @ spread - 3).tolist())]
    vectors += [(1000 + i, vectors[7][1]) for i in range(500)]  # copies carry no weight
    found = whitening.whiten(table(spark, vectors), components=4).collect()
    assert len(found) == 4 * len(vectors)

    grid = {i: [math.floor(256 * c) for c in v] for i, v in vectors}
    fit = np.array(sorted({tuple(x) for x in grid.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for row in found:
        x, k = np.array(grid[row.vec_id]), -row.component
        assert row.n == n
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        wanted = (x - sums / n) @ directions[:, k] / math.sqrt(values[k])
        assert abs(row.whitened) == pytest.approx(abs(wanted), abs=1e-9)
        assert row.explained == pytest.approx(values[k] / values.sum())
        assert row.identity_error < 1e-9
    by_component = {k: {r.vec_id: r.whitened for r in found if r.component == k} for k in (1, 2, 3, 4)}
    for k, own in by_component.items():
        signs = {np.sign(own[i] * ((np.array(grid[i]) - sums / n) @ directions[:, -k])) for i in own if abs(own[i]) > 1e-6}
        assert len(signs) == 1


def test_covariances_are_exact_far_from_zero(spark):
    """Large entries with a small spread, where sums of plain squares lose all digits."""
    vectors = [(i, [4e9 + i % 3 / 256, -4e9 + i % 5 / 256]) for i in range(15)]
    rows = whitening.whiten(table(spark, vectors)).collect()
    spread = [Fraction(2, 3), Fraction(2)]  # variances of 0..2 and 0..4, which are independent here
    assert {r.component: r.explained for r in rows} == pytest.approx({1: float(spread[1] / sum(spread)), 2: float(spread[0] / sum(spread))})
    assert max(r.identity_error for r in rows) < 1e-9


def test_odd_vectors(spark):
    vectors = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (None, [3.0, 3.0]), (3, None), (4, [1.0, None]),
               (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (9, [-0.0, 1e300])]
    found = whitening.whiten(table(spark, vectors))
    assert sorted((r.vec_id or 0, r.component) for r in found.collect()) == [
        (0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]


def test_vectors_without_spread(spark):
    alike = whitening.whiten(table(spark, [(i, [1.0, 2.0]) for i in range(5)])).collect()
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alike} == {(1, 0, None, None, None)}
    line = whitening.whiten(table(spark, [(i, [float(i), 2.0]) for i in range(5)]))
    assert line.where("component = 2").where(F.col("whitened").isNotNull()).count() == 0
    assert {round(r.explained, 9) for r in line.collect()} == {0.0, 1.0}


def test_no_vectors(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0
