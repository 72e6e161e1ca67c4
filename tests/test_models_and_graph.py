"""Long conversion chains, models on made-up returns, strict JSON and both table layouts."""

import datetime as dt
import math
import os

import numpy as np

from ratehouse.operators.comovement import rate_correlation
from ratehouse.operators.graph import conversion_paths
from ratehouse.operators.models import rate_anomaly_model, return_factors
from ratehouse.plans import queries

DAY = dt.date(2020, 1, 1)


def test_path_of_seventy_conversions(spark):
    rows = [("loaded", DAY, f"C{k}", f"C{k + 1}", 1.0) for k in range(70)]
    quotes = spark.createDataFrame(rows, "status string, date date, requested_base string, currency_code string, rate double")
    got = {r.currency_code: r.hops for r in conversion_paths(quotes, DAY, "C0").collect()}
    assert got == {f"C{k}": k for k in range(71)}


def test_first_factor_matches_eigenvector(returns):
    pdf = returns.where("currency_id < 9").toPandas().pivot(index="date", columns="currency_id", values="log_return")
    values, vectors = np.linalg.eigh(np.corrcoef(pdf.to_numpy().T))
    want = vectors[:, -1] * np.sign(vectors[np.abs(vectors[:, -1]).argmax(), -1])
    rows = [r for r in return_factors(returns).collect() if r.factor == 1]
    got = {r.currency_id: r.loading for r in rows}
    assert got[9] == 0 and all(abs(abs(got[c]) - abs(want[c])) < 0.02 for c in range(6))
    assert got[0] * got[2] < 0 < got[0] * got[3] and math.isclose(rows[0].explained, values[-1] / 6, abs_tol=0.02)


def test_correlation_in_several_blocks(returns, monkeypatch):
    monkeypatch.setattr("ratehouse.operators.comovement.BLOCK_CURRENCIES", 2)
    pdf = returns.where("currency_id < 9").toPandas().pivot(index="date", columns="currency_id", values="log_return")
    want, got = np.corrcoef(pdf.to_numpy().T), rate_correlation(returns).collect()
    assert len(got) == 15
    assert all(r.common == 400 and abs(r.correlation - want[r.currency_a, r.currency_b]) < 1e-9 for r in got)


def test_new_currency_is_scored(returns):
    got = rate_anomaly_model(returns, train_days=100).where("currency_id = 9").collect()
    assert len(got) == 1 and got[0].anomalous and got[0].train_points == 0
