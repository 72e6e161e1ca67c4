"""Totals kept by loads equal a scan of all facts, after several loads, repeats and late dates."""

import datetime as dt

from ratehouse import schemas
from ratehouse.plans.loads import LoadParams, run_load
from ratehouse.plans.totals import refresh_totals, scheduled_totals
from ratehouse.sources.warehouse import Warehouse
from tests import golden


def scanned(warehouse):
    dates = {r["date_id"]: r["date"] for r in warehouse.table("dim_date").collect()}
    out = {}
    for f in {r["fact_id"]: r for r in warehouse.table("fact_exchange_rate").collect()}.values():
        out.setdefault(f["currency_id"], []).append(f)
    rows = {}
    for currency, facts in out.items():
        rates = [f["rate"] for f in facts if f["rate"] is not None]
        last = max(((dates[f["date_id"]], f["fact_id"], f["rate"]) for f in facts if f["rate"] is not None and f["date_id"] in dates), default=None)
        rows[currency] = (len(facts), min(rates, default=None), max(rates, default=None), last)
    return rows


def kept(totals):
    return {r["currency_id"]: (r["facts"], r["low"], r["high"], tuple(r["last"]) if r["last"] else None) for r in totals.collect()}


def seeded(spark):
    """Facts with repeats, nulls and date ids that later loads will give out."""
    warehouse = Warehouse.empty(spark)
    warehouse.append("dim_date", spark.createDataFrame([(1, dt.date(2024, 2, 20), 2024, 2, 20)], schemas.DIM_DATE))
    facts = [(1, 1, 2, 5.0), (1, 1, 2, 5.0), (2, 1, 3, None), (3, 2, 2, 9.0), (4, 3, 4, 0.0), (5, None, 2, 0.5), (6, 99, 7, 1.0), (7, 3, 4, 2.0)]
    warehouse.append("fact_exchange_rate", spark.createDataFrame([(f, d, c, r, "USD", 0) for f, d, c, r in facts], schemas.FACT_EXCHANGE_RATE))
    return warehouse


def test_totals_follow_loads(spark):
    warehouse = seeded(spark)
    assert kept(refresh_totals(warehouse)) == scanned(warehouse)
    landed, catalogs = golden.landed(spark), golden.catalogs(spark)
    first = LoadParams(golden.D("2024-02-29"), golden.RUN_TS, initial_date=golden.INITIAL)
    run_load(warehouse, landed, first, catalogs)
    assert kept(refresh_totals(warehouse)) == scanned(warehouse)
    # The next run stops half-way; the one after finishes it.
    last = LoadParams(golden.AS_OF, golden.RUN_TS, initial_date=golden.INITIAL)
    run_load(warehouse, landed, last, stop_after="dim_date")
    assert kept(refresh_totals(warehouse)) == scanned(warehouse)
    for _ in range(2):
        run_load(warehouse, landed, last)
        assert kept(refresh_totals(warehouse)) == scanned(warehouse)


def test_totals_of_scheduled_runs(spark):
    requests = [(k, golden.D(day), golden.RUN_TS + k, "USD", golden.INITIAL, "resume", False) for k, day in ((1, "2024-02-28"), (2, "2024-03-05"), (3, "2024-03-05"))]
    warehouse = seeded(spark)
    got = scheduled_totals(warehouse, spark.createDataFrame(requests, schemas.LOAD_REQUESTS), golden.landed(spark), golden.catalogs(spark)).collect()
    assert {r["request_id"] for r in got} == {1, 2}
    want = scanned(warehouse)
    assert {r["currency_id"]: (r["facts"], r["low"], r["high"]) for r in got if r["request_id"] == 2} == {
        c: want[c][:3] for c in {r["currency_id"] for r in got if r["request_id"] == 2}}
    assert all((r["last_date"], r["last_rate"]) == (want[r["currency_id"]][3][0], want[r["currency_id"]][3][2]) for r in got if r["request_id"] == 2)
