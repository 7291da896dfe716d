import math
import random

import numpy as np
import pytest

from hoverfleet.llm.whitening import eigenvectors, whiten, whitened_embeddings


@pytest.mark.parametrize("values", [[5.0], [1, 1, 1], [3, 2, 2, 2, 0], [1e9, 1e3, 1, 1e-3], range(1, 60), [0, 0], [4, -4, 0, 4]])
def test_eigenvectors(values):
    q, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))
    a = q * np.array(values, float) @ q.T
    found, axes = eigenvectors((a + a.T) / 2)
    size = max(map(abs, values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * size, rtol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ axes, axes * found, atol=1e-12 * size, rtol=0)


def check(rows, found):
    """Compares a result with numpy's own eigenvectors and Python's whole numbers."""
    good = [(k, [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for k, v in rows]
    fit = sorted({tuple(x) for _, x in good})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    away = np.array([[n * c - s for c, s in zip(x, sums)] for x in fit]) / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    count = min(16, int((values > 1e-12 * values[0]).sum()))
    assert len(found) == count * len(good)
    own = {}
    for r in found:
        own.setdefault(r["vec_id"], {})[r["component"]] = r
    signs = None
    for k, x in good:
        exact = [n * c - s for c, s in zip(x, sums)]
        want = np.array(exact) / n @ axes[:, :count] / np.sqrt(values[:count])
        got = np.array([own[k][c + 1]["whitened"] for c in range(count)])
        signs = np.sign(want * got) if signs is None else signs
        assert np.allclose(got * signs, want, atol=1e-6)
        for c, r in own[k].items():
            assert (r["n"], r["deviation"]) == (n, sum(e * e for e in exact))
            assert math.isclose(r["explained"], values[c - 1] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9


def test_odd_vectors_and_a_frequent_one(spark):
    draw = random.Random(2)
    rows = [(k, [draw.gauss(0, s) for s in (9, 5, 3, 1)]) for k in range(200)]
    rows += [(k, [1.0, 2.0, 3.0, 4.0]) for k in range(200, 400)]
    odd = [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0]), (403, [math.nan] * 4), (404, [math.inf] * 4), (405, [1.0]), (406, [3e38] * 4)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id long, embedding array<float>, n double")
    check(rows, whiten(df).collect())
    assert whiten(df.limit(0)).count() == 0
    assert whiten(df.where("vec_id between 200 and 399")).count() == 0


def test_given_embeddings(spark, sf001):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    rows = [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    check(rows, whitened_embeddings(spark, sf001).collect())
