"""Spectrum slicing against a full eigenvalue solver, and whitened vectors against their definition."""

import numpy as np
import pytest

from ratehouse.llm.whitening import eigenvalues_above, leading_components, quantised, whiten_vectors


def symmetric(rng, values):
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    a = q @ np.diag(values) @ q.T
    return (a + a.T) / 2


def test_counts_equal_the_solver():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 64, 150):
        values = rng.standard_normal(size)
        a = symmetric(rng, values)
        for shift in rng.standard_normal(12):
            assert eigenvalues_above(a, shift) == (values > shift).sum()
    swap = np.array([[0.0, 1.0], [1.0, 0.0]])
    assert [eigenvalues_above(swap, s) for s in (-2, 0, 2)] == [2, 1, 0]


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.repeat([7.0, 3.0, 1.0], 5), np.r_[1e6, 1.0, 1 - 1e-9, 1e-3, np.zeros(6)], np.zeros(4), np.r_[np.ones(90), 2.0, 3.0]])
def test_components_equal_the_solver(values):
    a = symmetric(np.random.default_rng(2), values)
    got, vectors = leading_components(a, 16)
    want = np.sort(values[values > 1e-9])[::-1][:16]
    # Building the matrix already rounds to the scale of its greatest eigenvalue.
    assert got == pytest.approx(want, rel=1e-9, abs=1e-15 * len(values) * values.max(initial=0))
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max(initial=0) < 1e-12
    assert np.abs(a @ vectors - vectors * got).max(initial=0) <= 1e-12 * values.max(initial=0) * len(values)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) * 50).astype(np.int64) + 10**6
    rows = [(k, v.tolist(), 1) for k, v in enumerate(x)] + [(1000, x[0].tolist(), 1), (1001, None, 1), (1002, [1, None, 2, 3, 4, 5], 1), (1003, [1, 2], 1), (None, x[1].tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, n int").repartition(7)
    got = whiten_vectors(df, components=4).toPandas()
    assert len(got) == 402 * 4 and set(got["n"]) == {400}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    table = got[got["vec_id"] < 1000].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for k in range(4):
        want = (x - x.mean(axis=0)) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(table[:, k] - want).max(), np.abs(table[:, k] + want).max()) < 1e-8
        assert got["explained"][got["component"] == k + 1].to_numpy() == pytest.approx(values[-1 - k] / values.sum(), rel=1e-10)
    assert np.abs(np.cov(table.T, bias=True) - np.eye(4)).max() < 1e-9 and got["identity_error"].max() < 1e-9
    exact = ((400 * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert {r.vec_id: r.deviation for r in got.itertuples() if r.vec_id < 1000} == dict(enumerate(exact))


def test_odd_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [1e300, 0.0]), (6, [])],
                               "vec_id long, vector array<double>")
    whole = df.select("vec_id", quantised(df["vector"], 64).alias("vector"))
    assert [r["vector"] for r in whole.orderBy("vec_id").collect()] == [[32, -1], None, None, None, None, []]
    assert whiten_vectors(whole).count() == 0
    assert whiten_vectors(whole.limit(0)).columns[0] == "vec_id"
