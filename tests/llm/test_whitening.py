"""Whitened embeddings against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.whitening import fit, is_finite, quantised, strongest_components, whiten, whitened_embeddings


@pytest.mark.parametrize("width, rank, wanted", [(1, 1, 4), (5, 5, 4), (64, 3, 4), (64, 64, 4), (64, 64, 20)])
def test_components_equal_a_dense_solver(width, rank, wanted):
    rng = np.random.default_rng(width + rank)
    x = rng.standard_normal((500, rank)) @ rng.standard_normal((rank, width))
    covariance = np.cov(x.T, bias=True).reshape(width, width)
    values, vectors = strongest_components(covariance, wanted)
    count = min(wanted, rank)
    expected, basis = np.linalg.eigh(covariance)
    assert np.allclose(values, expected[::-1][:count], rtol=1e-10)
    assert np.allclose(np.abs((vectors * basis[:, ::-1][:, :count]).sum(axis=0)), 1, atol=1e-12)


def test_equal_eigenvalues_give_orthogonal_components():
    values, vectors = strongest_components(np.diag([5.0, 2, 2, 2, 1]), 3)
    assert np.allclose(values, [5, 2, 2]) and np.allclose(vectors.T @ vectors, np.eye(3))


def test_embeddings_are_whitened(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    x = {r.vec_id: np.floor(256 * np.array(r.embedding, float)) for r in rows}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = whitened_embeddings(spark, sf01).collect()
    assert len(found) == 4 * len(x)
    signs = {}
    for r in found:
        own = (x[r.vec_id] - mean) @ basis[:, -r.component] / np.sqrt(values[-r.component])
        assert r.n == n and abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-10
        assert r.deviation == sum(int(v) ** 2 for v in n * x[r.vec_id] - distinct.sum(axis=0))
        assert signs.setdefault(r.component, np.sign(own * r.whitened)) * own == pytest.approx(r.whitened, abs=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, float("nan")]), (3, [float("inf"), 0.0]), (4, [None, 0.0]), (5, None), (6, [3.0, 2.0])]
    df = spark.createDataFrame(rows, "component int, v array<double>")
    good = df.where(is_finite(F.col("v"))).select("component", quantised(F.col("v")).alias("x"))
    assert [r.x for r in good.collect()] == [[256, 512], [256, 512], [768, 512]]
    model = fit(good, "x", 4)
    assert (model.n, model.sums, len(model.values)) == (2, [1024, 1024], 1)
    named = good.withColumnRenamed("component", "id")
    assert sorted((r.id, r.component, r.deviation, r.whitened) for r in whiten(named, ["id"], "x", model).collect()) == [
        (1, 1, 512 ** 2, -1.0), (1, 1, 512 ** 2, -1.0), (6, 1, 512 ** 2, 1.0)]
    assert whiten(named, ["id"], "x", fit(good.limit(0), "x", 4)).count() == 0
    assert whiten(named, ["id"], "x", fit(good.limit(1), "x", 4)).count() == 0


def test_large_entries_stay_exact(spark):
    big = 3_000_000_000
    df = spark.createDataFrame([(1, [big, 0]), (2, [-big, 1])], "id int, x array<bigint>")
    model = fit(df, "x", 1)
    assert model.values[0] == pytest.approx(float(big) ** 2 + 0.25)
    assert {r.deviation for r in whiten(df, ["id"], "x", model).collect()} == {None}
