"""Published tables, bitmaps of ids and stored sketches over a few rows (all rows are made up)."""

import datetime as dt

import pytest

from ratehouse.operators import overlap
from ratehouse.operators.integrity import integrity_violations
from ratehouse.plans.published import monthly_cross_rates, publish_tables
from tests.test_repair_and_conversion import currencies, dates, facts


def test_joins_by_day_move_no_facts(spark):
    rows = [(k, k % 50 + 1, k % 3 + 1, 1.0 + k) for k in range(300)] + [(k, None, 1, 1.0) for k in range(300, 400)]
    days = dates(spark, *((k + 1, str(dt.date(2020, 1, 1) + dt.timedelta(days=k))) for k in range(50)))
    name = publish_tables(facts(spark, *rows), days, currencies(spark, (1, "EUR"), (2, "GBP"), (3, "XXX")), buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = spark.sql(f"SELECT a.date_id, a.rate / b.rate FROM {name}.fact_exchange_rate a JOIN {name}.fact_exchange_rate b "
                          "ON a.date_id = b.date_id WHERE a.currency_id = 1 AND b.currency_id = 2")
        assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
        assert pairs.count() == sum(a[1] == b[1] for a in rows[:300] for b in rows[:300] if (a[2], b[2]) == (1, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert spark.table(f"{name}.fact_exchange_rate").count() == 400
    assert {r.currency_code for r in monthly_cross_rates(spark, name).collect()} == {"EUR", "GBP"}


def test_cross_rates_of_a_month(spark):
    rows = [(1, 1, 1, 2.0), (2, 1, 2, 4.0), (2, 1, 2, 4.0), (3, 2, 1, 2.0), (4, 2, 2, 8.0), (5, 3, 1, 0.0), (6, 3, 2, 1.0), (7, 4, 1, 1.0)]
    days = dates(spark, (1, "2020-01-01"), (2, "2020-01-31"), (3, "2020-02-01"), (4, "2020-02-02"))
    name = publish_tables(facts(spark, *rows), days, currencies(spark, (1, "EUR"), (2, "GBP")))
    assert sorted(tuple(r)[1:] for r in monthly_cross_rates(spark, name).collect()) == [
        ("EUR", "GBP", 2, 2.0, 3.0, 4.0), ("GBP", "EUR", 2, 0.25, 0.375, 0.5)]


@pytest.mark.parametrize("ids,wrong", [
    ([], 0), ([None, None], 2), ([1, 2, 3], 0), ([1, 1, 1, None, 40_000, 40_000], 4), ([-5, -5, 0, 32_768, 32_769], 1),
    ([-2**63, 2**63 - 1, 7, 7, None], 2), ([*range(1, 70_000), 5, 32_768, 69_999, 69_999], 4)])
def test_repeated_ids(spark, ids, wrong):
    fact = facts(spark, *((i, 1, 1, 1.0) for i in ids)) if ids else facts(spark, (1, 1, 1, 1.0)).limit(0)
    found = integrity_violations(currencies(spark, (1, "EUR")), dates(spark, (1, "2020-01-01")), fact)
    assert found.where("table_name = 'fact_exchange_rate' and rule = 'primary_key'").first().violations == wrong


def test_overlap_of_bases(spark):
    day = dt.date(2020, 1, 1)
    codes = [f"C{k}" for k in range(200)]
    quoted = {("USD", day + dt.timedelta(days=d), c) for d in range(0, 300) for c in codes[:150]}
    quoted |= {("EUR", day + dt.timedelta(days=d), c) for d in range(100, 366) for c in codes[50:]}
    quoted |= {("GBP", dt.date(2021, 5, d), "C1") for d in (1, 2)} | {("GBP", None, "C1"), ("GBP", day, None)}
    quotes = spark.createDataFrame(sorted(quoted, key=str), "requested_base string, date date, currency_code string")
    rows = {(r.base, r.year): r for r in overlap.yearly_overlap(overlap.quote_sketches(quotes)).collect()}
    assert set(rows) == {("EUR", 2020), ("GBP", 2021)}
    assert tuple(rows["GBP", 2021])[2:] == (1, 1, 2, 2)
    euro, own = rows["EUR", 2020], {q[1:] for q in quoted if q[0] == "EUR"}
    known = {q[1:] for q in quoted if q[0] == "USD"}
    assert (euro.codes, euro.new_codes) == (150, 50)
    error = 0.03 * len(own | known)
    assert abs(euro.quotes - len(own)) < error and abs(euro.new_quotes - len(own - known)) < error
