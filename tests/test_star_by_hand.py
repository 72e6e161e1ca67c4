"""Star-schema reports, series and samples over a few stored facts, worked by hand (all rows are made up)."""

import datetime as dt
import math

import pytest

from ratehouse.operators import analytics, approx, models, series
from ratehouse.operators.integrity import fact_grain_violations
from tests.test_repair_and_conversion import currencies, dates, facts

D = dt.date.fromisoformat
DAYS = ["2020-01-01", "2020-01-02", "2020-01-04", "2020-01-05", "2020-01-06"]


@pytest.fixture(scope="module")
def star(spark):
    """Facts, dates and currencies; the last day has no rate, and one fact is stored twice."""
    rows = [(1, 1, 2, 0.5), (2, 1, 3, 0.25), (3, 1, 1, 1.0), (4, 2, 2, 0.0), (5, 2, 3, 0.75), (6, 3, 2, None), (7, 3, 3, 2.0),
            (8, 4, 2, 2.0), (8, 4, 2, 2.0), (9, 4, 3, 4.0), (10, 4, 3, 8.0), (11, 4, 4, -1.0), (12, 5, 3, None), (13, None, 3, 9.0)]
    return (facts(spark, *rows).cache(), dates(spark, *enumerate(DAYS, 1)),
            currencies(spark, (1, "USD"), (2, "EUR"), (3, "GBP"), (4, "JPY")))


def rows_of(df):
    return sorted((tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.collect()), key=str)


def test_rates_in_another_base(star):
    got = rows_of(analytics.rebased_rates(*star))
    day = lambda k: [r[1:] for r in got if r[0] == DAYS[k]]
    assert day(0) == [("EUR", 1.0), ("GBP", 0.5), ("USD", 2.0)]
    assert str(day(1)) == "[('EUR', nan), ('GBP', inf)]"
    assert day(2) == [("EUR", None), ("GBP", None)]
    # The fact stored twice pairs with every fact of its day twice.
    assert len(day(3)) == 2 * 5 and day(3).count(("GBP", 2.0)) == 2 and not day(4)


def test_pairs_of_the_last_valued_day(star):
    assert rows_of(analytics.cross_rate_matrix(*star)) == [("EUR", "GBP", 4.0), ("GBP", "EUR", 0.25)]
    first = {(r.from_code, r.to_code): r.rate for r in analytics.cross_rate_matrix(*star, day=D(DAYS[0])).collect()}
    assert len(first) == 6 and first["GBP", "EUR"] == 2 and first["USD", "GBP"] == 0.25


def test_major_rates_side_by_side(star):
    assert rows_of(analytics.wide_rate_table(*star)) == [
        (DAYS[0], 0.5, 0.25, None, None, None), (DAYS[1], 0.0, 0.75, None, None, None), (DAYS[2], None, 2.0, None, None, None),
        (DAYS[3], 2.0, 8.0, -1.0, None, None), (DAYS[4], None, None, None, None, None)]


def test_last_rate_fills_gaps(star):
    assert rows_of(analytics.rate_history_filled(*star)) == [
        ("2020-01-01", 0.5, "2020-01-01", False), ("2020-01-02", 0.0, "2020-01-02", False), ("2020-01-03", 0.0, "2020-01-02", True),
        ("2020-01-04", 0.0, "2020-01-02", True), ("2020-01-05", 2.0, "2020-01-05", False), ("2020-01-06", 2.0, "2020-01-05", True)]


def test_more_than_one_fact_a_day(star):
    assert rows_of(fact_grain_violations(star[0])) == [(4, 3, 2)]


def test_returns_bridge_days_without_a_rate(star):
    got = [(*r[:4], round(r[4], 12)) for r in rows_of(series.daily_log_returns(*star))]
    logs = [round(math.log(x), 12) for x in (4, 3, 2 / 0.75, 4)]
    assert got == [(2, "EUR", DAYS[3], DAYS[0], logs[0]), (3, "GBP", DAYS[1], DAYS[0], logs[1]),
                   (3, "GBP", DAYS[2], DAYS[1], logs[2]), (3, "GBP", DAYS[3], DAYS[2], logs[3])]


def days(n):
    return [str(D("2020-01-01") + dt.timedelta(days=k)) for k in range(n)]


def test_runs_of_equal_rates(spark):
    rates = [1.0, 1.0, None, 1.0, 2.0, 2.0, 0.0, 0.0, 0.0, 1.0]
    stored = facts(spark, *[(k, k, 1, r) for k, r in enumerate(rates)])
    assert rows_of(series.stale_rates(stored, dates(spark, *enumerate(days(10))), min_points=3)) == [
        (1, "2020-01-01", "2020-01-04", 3, 1.0), (1, "2020-01-07", "2020-01-09", 3, 0.0)]


def test_outlier_is_judged_by_earlier_returns(spark):
    values = [0.01, -0.01] * 20 + [0.5, 0.01]
    moves = spark.createDataFrame([(1, "X", D(d), v) for d, v in zip(days(42), values)],
                                  "currency_id long, currency_code string, date date, log_return double")
    [found] = series.rate_outliers(moves).collect()
    spread = math.sqrt(30 * 0.01 ** 2 / 29)
    assert str(found.date) == days(41)[-1] and math.isclose(found.prior_volatility, spread)
    assert math.isclose(found.score, 0.5 / spread)


def test_forecast_follows_steady_growth(spark):
    stored = facts(spark, *[(k, k, 1, 2.0 ** k) for k in range(5)], (9, 4, 2, 3.0))
    got = {r.currency_code: r for r in models.rate_forecast(
        stored, dates(spark, *enumerate(days(5))), currencies(spark, (1, "UP"), (2, "NEW"))).collect()}
    assert all(math.isclose(got["UP"][c], 32) for c in ("forecast_rate", "lower", "upper")) and got["UP"].points == 5
    assert (got["NEW"].forecast_rate, str(got["NEW"].forecast_date)) == (3, "2020-01-06")


def test_currencies_that_move_alike_share_a_cluster(spark, returns):
    names = currencies(spark, *[(k, f"X{k}") for k in range(6)])
    cluster = {r.currency_id: r.cluster for r in models.currency_clusters(returns, names).collect()}
    assert len(cluster) == 7 and cluster[0] == cluster[1] == cluster[3] != cluster[2]
    assert cluster[4] not in (cluster[0], cluster[2]) and cluster[5] not in (cluster[0], cluster[2])


def test_quantiles_and_samples(spark):
    n = 20_000
    stored = facts(spark, (-1, 1, 1, None)).unionByName(spark.range(1, n + 1).selectExpr(
        "id as fact_id", "1L as date_id", "1L + id % 2 as currency_id", "double(id * 7919 % 20011) as rate", "'USD' as base_currency", "0L as timestamp"))
    names = currencies(spark, (1, "A"), (2, "B"))
    rates = {c: sorted(k * 7919 % 20011 for k in range(1, n + 1) if k % 2 == c) for c in (0, 1)}
    for r in approx.approx_rate_quantiles(stored, names).collect():
        own = rates["AB".index(r.currency_code)]
        assert r.n == len(own)
        for q in (1, 25, 50, 75, 99):
            assert abs(own.index(r[f"p{q:02}"]) + 1 - math.ceil(q / 100 * r.n)) <= r.n / 100
    drawn = rows_of(approx.sampled_rate_audit(stored, names, fraction=0.1))
    assert drawn == rows_of(approx.sampled_rate_audit(stored.repartition(5), names, fraction=0.1))
    for code in "AB":
        assert abs(sum(r[2] == code for r in drawn) - 1000) < 4 * 30
    copies = facts(spark, *[(1, 1, 1, 1.0)] * 1000)
    assert abs(approx.sampled_rate_audit(copies, names, fraction=0.5).count() - 500) < 4 * 16
