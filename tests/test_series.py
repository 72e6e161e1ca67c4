"""Series and co-movement operators against brute-force pandas on made-up returns."""

import datetime as dt

import numpy as np
import pandas as pd

from ratehouse.operators import comovement, series


def _returns(spark, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    base = dt.date(2020, 1, 1)
    for cid in (1, 2, 3, 4):
        for d in range(60):
            if rng.random() < 0.8:
                rows.append((cid, f"C{cid}", base + dt.timedelta(days=d), float(rng.normal(0, 0.01 * cid))))
    rows.append((5, "C5", base, 0.01))
    return spark.createDataFrame(rows, "currency_id long, currency_code string, date date, log_return double"), \
        pd.DataFrame(rows, columns=["currency_id", "currency_code", "date", "log_return"])


def test_correlation_equals_brute_force(spark):
    sdf, pdf = _returns(spark)
    got = {(r.currency_a, r.currency_b): (r.common, r.correlation)
           for r in comovement.rate_correlation(sdf, min_common=10).collect()}
    wide = pdf.pivot(index="date", columns="currency_id", values="log_return")
    want = {}
    for a in wide.columns:
        for b in wide.columns:
            if a < b:
                both = wide[[a, b]].dropna()
                if len(both) >= 10 and both[a].var() > 0 and both[b].var() > 0:
                    want[(a, b)] = (len(both), both[a].corr(both[b]))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] - want[k][1]) < 1e-9


def test_rolling_volatility_equals_pandas(spark):
    sdf, pdf = _returns(spark)
    got = {(r.currency_id, r.date): (r.n, r.volatility)
           for r in series.rolling_volatility(sdf, window=30).collect()}
    for cid, grp in pdf.sort_values("date").groupby("currency_id"):
        roll = grp["log_return"].rolling(30, min_periods=1)
        for (d, n, sd) in zip(grp["date"], roll.count(), roll.std()):
            g = got[(cid, d)]
            assert g[0] == n
            if n < 2:
                assert g[1] is None
            else:
                assert abs(g[1] - sd) < 1e-12


def test_top_movers_rank_by_absolute_return(spark):
    sdf, pdf = _returns(spark)
    got = series.top_daily_movers(sdf, k=2).collect()
    for day, grp in pdf.groupby("date"):
        want = grp.assign(a=grp.log_return.abs()).sort_values(["a", "currency_id"],
                                                              ascending=[False, True]).head(2)
        mine = sorted([r for r in got if r.date == day], key=lambda r: r.rank)
        assert [r.currency_id for r in mine] == list(want.currency_id)
