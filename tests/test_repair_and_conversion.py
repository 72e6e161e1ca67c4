"""Repair of a broken warehouse, rates combined over bases, and converted amounts, worked by hand."""

import datetime as dt

from ratehouse import schemas
from ratehouse.operators.conversion import convert_amounts, stored_rates
from ratehouse.operators.integrity import fact_grain_violations, integrity_violations
from ratehouse.operators.landing import consolidated_rates, judged_snapshots
from ratehouse.operators.repair import QUARANTINE, repair_warehouse
from ratehouse.sources.warehouse import Warehouse

D = dt.date.fromisoformat
TABLES = ("dim_currency", "dim_date", "fact_exchange_rate")


def dates(spark, *rows):
    return spark.createDataFrame([(i, D(d), int(d[:4]), int(d[5:7]), int(d[8:])) for i, d in rows], schemas.DIM_DATE)


def currencies(spark, *rows):
    return spark.createDataFrame([(i, None, code, *[None] * 7) for i, code in rows], schemas.DIM_CURRENCY)


def facts(spark, *rows):
    return spark.createDataFrame([(*r, "USD", 0) for r in rows], schemas.FACT_EXCHANGE_RATE)


def test_repaired_warehouse_meets_every_rule(spark):
    broken = Warehouse.empty(spark, "broken")
    broken.append("dim_date", dates(spark, (1, "2020-01-01"), (2, "2020-01-02"), (3, "2020-01-01")))
    broken.append("dim_currency", currencies(spark, (1, "USD"), (2, "EUR"), (3, "EUR"), (4, None), (5, None), (6, "eur")))
    rows = [(10, 1, 1, 1.0), (10, 1, 1, 1.0), (11, 3, 1, 2.0), (12, 2, 3, None), (13, 9, 1, 1.0), (14, None, 9, 1.0),
            (15, 3, 9, 1.0), (16, 2, 2, 0.0), (17, 3, 4, 1.0), (18, 1, 5, 1.0), (19, 1, 6, 1.0)]
    broken.append("fact_exchange_rate", facts(spark, *rows))
    fixed = Warehouse.empty(spark, "fixed")
    got = {r.fact_id: (r.date_id, r.currency_id, r.outcome) for r in repair_warehouse(broken, fixed).collect()}
    assert got == {10: (1, 1, "kept"), 11: (1, 1, "superseded"), 12: (2, 2, "kept"), 13: (9, 1, "bad_date"),
                   14: (None, 9, "bad_date"), 15: (3, 9, "bad_currency"), 16: (2, 2, "superseded"),
                   17: (1, 4, "kept"), 18: (1, 5, "kept"), 19: (1, 6, "kept")}
    assert broken.table("fact_exchange_rate").count() == len(rows)
    assert {r.fact_id for r in spark.read.parquet(fixed.path(QUARANTINE)).collect()} == {11, 13, 14, 15, 16}
    tables = [fixed.table(t) for t in TABLES]
    assert all(r.violations == 0 for r in integrity_violations(*tables).collect())
    assert fact_grain_violations(tables[2]).isEmpty()
    again = Warehouse.empty(spark, "fixed-again")
    repair_warehouse(fixed, again)
    for name in TABLES:
        assert {tuple(r) for r in again.table(name).collect()} == {tuple(r) for r in fixed.table(name).collect()}


def test_rates_of_all_bases_give_one_rate(spark):
    bodies = [("USD", '{"EUR":0.5,"XXX":0,"USD":1.5}'), ("GBP", '{"USD":2,"EUR":1.5,"JPY":null}'), ("EUR", '{"GBP":0.25}')]
    day = D("2020-01-01")
    landed = spark.createDataFrame([(k, day, base, dt.datetime(2020, 1, 2), 200, f'{{"rates":{rates}}}', None)
                                    for k, (base, rates) in enumerate(bodies)] * 2, schemas.RATE_FETCHES)
    judged = judged_snapshots(landed, currencies(spark, (1, "USD")))
    got = {r.currency_code: (r.rate, r.sources, r.low, r.high) for r in consolidated_rates(judged).collect()}
    assert got == {"USD": (1.0, 2, 1.0, 1.0), "EUR": (0.625, 2, 0.5, 0.75), "GBP": (0.5, 1, 0.5, 0.5)}


def test_amounts_take_the_last_rate_known(spark):
    rates = facts(spark, (1, 1, 2, 2.0), (2, 1, 2, 4.0), (3, 2, 2, 0.0), (4, 2, 2, None), (5, 3, 2, 8.0), (6, 1, 1, 3.0))
    calendar = dates(spark, (1, "2020-01-05"), (2, "2020-01-07"), (3, "2020-01-09"))
    cases = [(2, "2020-01-04", (None, None, None)),
             (2, "2020-01-05", ("2020-01-05", 4.0, 2.0)),
             (2, "2020-01-08", ("2020-01-05", 4.0, 2.0)),
             (2, "9999-12-31", ("2020-01-09", 8.0, 1.0)),
             (1, "2020-01-01", ("2020-01-01", 1.0, 8.0)),
             (7, "2020-01-08", (None, None, None)),
             (None, "2020-01-08", (None, None, None)),
             (1, None, (None, None, None))]
    amounts = spark.createDataFrame([(k, currency, D(day) if day else None, 8.0) for k, (currency, day, _) in enumerate(cases)],
                                    "id int, currency_id long, day date, amount double")
    rows = convert_amounts(amounts, stored_rates(rates, calendar), currencies(spark, (1, "USD"), (2, "EUR"))).orderBy("id").collect()
    assert [(str(r.rate_date) if r.rate_date else None, r.rate, r.converted) for r in rows] == [want for *_, want in cases]
