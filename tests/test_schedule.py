"""Requested runs over the hand-worked week: outcomes per day, a schedule, fetching and completion."""

import datetime as dt
import json

from ratehouse import schemas
from ratehouse.operators.catalog import catalog_records
from ratehouse.plans.loads import LoadParams, complete_stored_days, run_load, run_schedule
from ratehouse.sources.warehouse import Warehouse
from tests import golden

D = golden.D


def clock(day):
    return int(dt.datetime.combine(D(day), dt.time(12), dt.timezone.utc).timestamp())


def requests(spark, *rows):
    return spark.createDataFrame([(i, D(as_of), clock(as_of), "USD", golden.INITIAL, mode, refresh)
                                  for i, as_of, mode, refresh in rows], schemas.LOAD_REQUESTS)


def stored(spark):
    """Currencies of the week and no dates or facts."""
    dim = catalog_records(golden.catalogs(spark)).select(*schemas.DIM_CURRENCY.fieldNames())
    return (dim, spark.createDataFrame([], schemas.DIM_DATE), spark.createDataFrame([], schemas.FACT_EXCHANGE_RATE))


def test_schedule_continues_and_sees_only_what_had_landed(spark):
    warehouse = Warehouse.empty(spark, "schedule")
    # The snapshot of 29 February lands on 1 March, after the first run.
    runs = requests(spark, (8, "2024-02-29", "resume", False), (5, "2024-03-05", "resume", False),
                    (6, "2024-03-05", "gaps", True), (4, "2024-03-05", "odd", False))
    added = run_schedule(warehouse, runs, golden.landed(spark), golden.catalogs(spark)).collect()
    assert sorted((r.fact_id, r.request_id) for r in added) == [(k, 8 if k <= 6 else 5) for k in range(1, 17)]
    assert warehouse.table("fact_exchange_rate").count() == 16


def test_refreshed_catalog_completes_stored_days_once(spark):
    warehouse = Warehouse.empty(spark, "completion")
    warehouse.append("dim_currency", stored(spark)[0].where("short_code in ('USD', 'EUR')"))
    run_load(warehouse, golden.landed(spark), LoadParams(golden.AS_OF, golden.RUN_TS, "USD", golden.INITIAL))
    before = {tuple(r) for r in warehouse.table("fact_exchange_rate").collect()}
    given = (golden.landed(spark), golden.catalogs(spark), golden.RUN_TS)
    added = complete_stored_days(warehouse, *given).orderBy("fact_id").collect()
    codes = {k + 1: c for k, c in enumerate(golden.CODES)}
    assert [(r.fact_id, r.date_id, codes[r.currency_id]) for r in added] == [
        (6, 1, "GBP"), (7, 1, "JPY"), (8, 1, "CHF"), (9, 1, "CAD"), (10, 2, "GBP"), (11, 2, "JPY"),
        (12, 2, "CHF"), (13, 2, "CAD"), (14, 3, "GBP"), (15, 3, "JPY"), (16, 3, "CHF")]
    assert complete_stored_days(warehouse, *given).count() == 0
    assert {tuple(r) for r in warehouse.table("fact_exchange_rate").collect()} == before | {tuple(r) for r in added}


def broadcast_days(df):
    """Whether the plan sends the days of all requests to every executor, other than grouped by day."""
    depth = None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(line) - len(line.lstrip(" :+-*()0123456789"))
        depth = at if "BroadcastExchange" in line else depth if depth is not None and at > depth else None
        if depth is not None and "Aggregate" in line:
            depth = None
        if depth is not None and "sequence(" in line:
            return True
    return False


def test_many_runs_are_staged_once_and_finished_after_a_stop(spark):
    runs = requests(spark, *[(k, "2024-02-29" if k < 9 else "2024-03-05", "resume", False) for k in range(1, 21)])
    given = (runs, golden.landed(spark), golden.catalogs(spark))
    warehouse = Warehouse.empty(spark, "stopped-schedule")
    added = run_schedule(warehouse, *given, stop_after="dim_date").count()
    assert run_schedule(warehouse, *given).count() == 0
    assert warehouse.table("fact_exchange_rate").count() == added == 16
    # Two marks for each of the two schedules, however many runs they hold.
    assert spark.read.parquet(warehouse.path("load_runs")).count() == 4


def test_catalogs_of_a_schedule_are_merged_together(spark, monkeypatch):
    # Made-up catalogs: the second repeats a code, the third renames a currency and adds one.
    made = [[(1, "USD"), (2, "EUR"), (None, "ZZX")], [(1, "USD"), (3, "USD")], [(2, "GBP"), (4, "CHF"), (None, "ZZY")]]
    rows = [(k, dt.datetime(2024, 3, k, 6), 200, json.dumps({"response": [{"id": i, "short_code": c} for i, c in records]}))
            for k, records in enumerate(made, start=1)]
    runs = requests(spark, *[(k, f"2024-03-0{k}", "resume", True) for k in range(1, 5)])
    warehouse, written, replace = Warehouse.empty(spark, "catalogs-in-turn"), [], Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", lambda self, name, *given: written.append(name) or replace(self, name, *given))
    added = run_schedule(warehouse, runs, golden.landed(spark), spark.createDataFrame(rows, schemas.CATALOG_FETCHES)).collect()
    assert written == ["dim_currency"]
    assert {(r.currency_id, r.short_code) for r in warehouse.table("dim_currency").collect()} == {
        (1, "USD"), (2, "GBP"), (4, "CHF"), (None, "ZZX"), (None, "ZZY")}
    assert {(r.catalogs, r.unparseable, r.taken_fetch_id) for r in warehouse.table("catalog_loads").collect()} == {(1, 0, 1), (2, 0, 2), (3, 0, 3)}
    # Every run meets the dimension of its own time: id 4 is unknown before the third.
    assert added and all(r.request_id >= 3 for r in added if r.currency_id == 4)
