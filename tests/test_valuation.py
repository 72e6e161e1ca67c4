"""Valued balances and value at risk against plain Python over the same small rows."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from ratehouse import schemas
from ratehouse.operators.valuation import monthly_revaluation, rates_by_currency, value_at_risk

START = dt.date(2020, 1, 1)
CODES = {1: "USD", 2: "EUR", 3: "GBP", 4: "JPY", 5: None, 6: "EUR"}


def day(k):
    return START + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up rates: the base from day 50 on, JPY late, GBP with long gaps, a code without currency."""
    rng = random.Random(5)
    quoted = [(day(k), code, 1.0 if code == "USD" else round(rng.uniform(0.5, 2), 3)) for k in range(200)
              for code, first, share in (("USD", 50, 0.5), ("EUR", 0, 0.7), ("GBP", 0, 0.03), ("JPY", 120, 0.5), ("XXX", 0, 0.2))
              if k >= first and rng.random() < share]
    consolidated = spark.createDataFrame(quoted, "date date, currency_code string, rate double")
    dim_currency = spark.createDataFrame([(i, None, code, *[None] * 7) for i, code in CODES.items()], schemas.DIM_CURRENCY)
    return quoted, consolidated, dim_currency


def rate_on(quoted, currency, when):
    if CODES.get(currency) == "USD":
        return 1.0
    known = [(d, rate) for d, code, rate in quoted if code == CODES.get(currency) and d <= when]
    return max(known)[1] if known else None


def close(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_monthly_revaluation(spark, tables):
    quoted, consolidated, dim_currency = tables
    rng = random.Random(6)
    amounts = [(rng.choice([1, 2, 3, 4, 5, 6]), day(rng.randrange(20, 260)), round(rng.uniform(-50, 100), 2)) for _ in range(80)]
    odd = [(None, day(3), 5.0), (2, None, 5.0), (2, day(1), None), (2, day(1), math.nan), (2, day(1), math.inf)]
    want = {}
    for currency in {c for c, *_ in amounts}:
        own = [(d, a) for c, d, a in amounts if c == currency]
        months = {d.replace(day=1) for d, _ in own} | {d.replace(day=1) for d, code, _ in quoted if code == CODES[currency] and code}
        opening = 0.0
        for month in sorted(m for m in months if m >= min(own)[0].replace(day=1)):
            end = (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
            balance, rate = sum(a for d, a in own if d <= end), rate_on(quoted, currency, end)
            worth = [(a, rate_on(quoted, currency, d)) for d, a in own if d.replace(day=1) == month]
            added = None if any(r is None for _, r in worth) else sum(a / r for a, r in worth)
            closing = balance / rate if rate else None
            gain = None if None in (opening, added, closing) else round(closing - opening - added, 2)
            want[currency, month] = (balance, opening, added, gain, closing)
            opening = closing
    frame = spark.createDataFrame(amounts + odd, "currency_id long, day date, amount double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in
           monthly_revaluation(frame, rates_by_currency(consolidated, dim_currency), dim_currency).collect()}
    assert got.keys() == want.keys()
    assert all(close(x, y) for key in want for x, y in zip(got[key], want[key]))
    assert all(row[3] == 0 for (currency, _), row in got.items() if currency == 1)


@pytest.mark.parametrize("horizon,level", [(10, 0.99), (3, 0.5), (40, 0.9)])
def test_value_at_risk(spark, tables, horizon, level):
    quoted, consolidated, dim_currency = tables
    rng = random.Random(7)
    holdings = [(rng.choice([None, 1, 2]), rng.choice([1, 2, 3, 4, 5, 6, None]), rng.uniform(-100, 300)) for _ in range(60)]
    holdings += [(3, 1, 10.0), (4, 5, 10.0), (1, 2, math.nan), (1, 2, None)]
    portfolios = defaultdict(list)
    for portfolio, currency, amount in holdings:
        rate = rate_on(quoted, currency, day(999)) if currency else None
        if rate and amount is not None and math.isfinite(amount):
            portfolios[portfolio].append((currency, amount / rate))
    dates = sorted({d for d, *_ in quoted})

    def loss(held, when):
        total = 0.0
        for currency, value in held:
            before = rate_on(quoted, currency, when - dt.timedelta(days=horizon))
            total += value - (value * before / rate_on(quoted, currency, when) if before else value)
        return total

    frame = spark.createDataFrame(holdings, "portfolio int, currency_id long, amount double")
    rates = rates_by_currency(consolidated, dim_currency)
    got = {r.portfolio: r for r in value_at_risk(frame, rates, consolidated, dim_currency, horizon, level).collect()}
    assert got.keys() == portfolios.keys()
    for portfolio, held in portfolios.items():
        losses = sorted(loss(held, when) for when in dates)
        want = next(x for k, x in enumerate(losses, 1) if k / len(losses) >= level)
        assert close(got[portfolio].value, sum(v for _, v in held)) and got[portfolio].scenarios == len(dates)
        assert close(got[portfolio].value_at_risk, want)


def test_value_at_risk_without_scenarios(spark, tables):
    _, consolidated, dim_currency = tables
    none = consolidated.limit(0)
    frame = spark.createDataFrame([(1, 1, 5.0), (2, 2, 5.0)], "portfolio int, currency_id long, amount double")
    got = value_at_risk(frame, rates_by_currency(none, dim_currency), none, dim_currency).collect()
    assert [tuple(r) for r in got] == [(1, 5.0, 0, None)]
