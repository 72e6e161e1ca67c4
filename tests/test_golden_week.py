"""The hand-worked week: statuses, keys, order and the five analytic queries."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratehouse.operators import analytics
from ratehouse.operators.landing import judged_snapshots
from ratehouse.plans.loads import (EmptyCatalogError, LoadParams, complete_stopped_runs,
                                   run_load)
from ratehouse.sources.warehouse import Warehouse
from tests import golden


@pytest.fixture()
def loaded(spark):
    wh = Warehouse.empty(spark, "golden")
    params = LoadParams(golden.AS_OF, golden.RUN_TS, "USD", golden.INITIAL, "resume")
    result = run_load(wh, golden.landed(spark), params, catalogs=golden.catalogs(spark))
    return wh, result


def test_statuses(spark):
    dim = golden.catalogs(spark)
    from ratehouse.operators.catalog import catalog_records
    judged = judged_snapshots(golden.landed(spark), catalog_records(dim))
    got = {r.snapshot_id: r.status for r in judged.collect()}
    assert got == golden.EXPECTED_STATUS


def test_catalog_conformed(spark, loaded):
    wh, _ = loaded
    dim = wh.table("dim_currency").orderBy("currency_id").collect()
    assert [r.short_code for r in dim] == golden.CODES
    assert all(r.subunit is None for r in dim)
    assert "unit_name" not in wh.table("dim_currency").columns


def test_keys_and_order(spark, loaded):
    wh, result = loaded
    dates = [(r.date_id, str(r.date)) for r in wh.table("dim_date").orderBy("date_id").collect()]
    assert dates == [(1, "2024-02-27"), (2, "2024-02-29"), (3, "2024-03-04")]
    dim = {r.currency_id: r.short_code for r in wh.table("dim_currency").collect()}
    facts = wh.table("fact_exchange_rate").orderBy("fact_id").collect()
    assert [f.fact_id for f in facts] == list(range(1, 17))
    by_day = {}
    for f in facts:
        by_day.setdefault(f.date_id, []).append(dim[f.currency_id])
    assert by_day[1] == ["USD", "EUR", "GBP", "JPY", "CHF", "CAD"]
    assert by_day[2] == ["GBP", "EUR", "JPY", "USD", "CHF", "CAD"]
    assert by_day[3] == ["EUR", "GBP", "JPY", "CHF"]
    stamps = {f.date_id: f.timestamp for f in facts}
    assert stamps == {1: 1708992000, 2: golden.RUN_TS, 3: golden.RUN_TS}
    assert [r for r in facts if r.date_id == 2 and dim[r.currency_id] == "CHF"][0].rate is None
    assert sorted(r.currency_code for r in result.unmatched.collect()) == ["XXX", "eur"]


def test_analytic_queries(spark, loaded):
    wh, _ = loaded
    fact, dd, dc = (wh.table("fact_exchange_rate"), wh.table("dim_date"), wh.table("dim_currency"))
    counts = {r.table_name: r.total_rows for r in analytics.table_counts(dc, dd, fact).collect()}
    assert counts == {"dim_currency": 7, "dim_date": 3, "fact_exchange_rate": 16}
    latest = [(r.currency_code, r.rate) for r in analytics.latest_rates(fact, dd, dc).collect()]
    assert latest == [("JPY", 152), ("EUR", 1.0), ("CHF", 0.9375), ("GBP", 0)]
    assert [r.rate for r in analytics.rate_history(fact, dd, dc, "EUR").collect()] == [0.75, 1.25, 1.0]
    ratios = [r.exchange_rate_ratio for r in analytics.cross_rate(fact, dd, dc, "EUR", "GBP").collect()]
    assert ratios[:2] == [1.5, 2.0] and math.isinf(ratios[2]) and ratios[2] > 0
    top = [(r.currency_code, r.rate_variance) for r in analytics.top_rate_ranges(fact, dc, 5).collect()]
    assert top == [("JPY", 4.0), ("GBP", 0.625), ("EUR", 0.5), ("CAD", 0.125), ("CHF", 0.0625)]


def test_second_run_changes_nothing(spark, loaded):
    wh, _ = loaded
    params = LoadParams(golden.AS_OF, golden.RUN_TS, "USD", golden.INITIAL, "resume")
    again = run_load(wh, golden.landed(spark), params)
    assert again.new_facts.count() == 0 and again.new_dates.count() == 0
    assert wh.table("fact_exchange_rate").count() == 16


def test_gap_mode_pending_days(spark, loaded):
    from ratehouse.plans.loads import missing_days
    wh, _ = loaded
    days = missing_days(spark, wh.table("dim_date"), wh.table("fact_exchange_rate"),
                        golden.INITIAL, golden.AS_OF.replace(day=4))
    assert sorted(str(r.date) for r in days.collect()) == ["2024-02-28", "2024-03-01",
                                                          "2024-03-02", "2024-03-03"]


def contents(wh):
    """Everything a load writes, without run ids."""
    return {name: sorted((tuple(r) for r in wh.table(name).drop("run_id").collect()), key=str)
            for name in ("dim_date", "fact_exchange_rate", "load_status", "unmatched_codes")}


TWO_DAYS = [LoadParams(day, golden.RUN_TS, "USD", golden.INITIAL, "resume") for day in (golden.D("2024-03-01"), golden.AS_OF)]


@pytest.fixture(scope="module")
def uninterrupted(spark):
    wh = Warehouse.empty(spark, "whole")
    for params in TWO_DAYS:
        run_load(wh, golden.landed(spark), params, catalogs=golden.catalogs(spark))
    return contents(wh)


@pytest.mark.parametrize("stop", ["staged", "dim_date", "fact_exchange_rate", "load_status", "unmatched_codes"])
def test_ordinary_load_finishes_a_stopped_one(spark, uninterrupted, stop):
    """A load stopped at any step, then the next day's load, equals two uninterrupted loads."""
    wh = Warehouse.empty(spark, "stopped")
    run_load(wh, golden.landed(spark), TWO_DAYS[0], catalogs=golden.catalogs(spark), stop_after=stop)
    run_load(wh, golden.landed(spark), TWO_DAYS[1])
    assert contents(wh) == uninterrupted
    assert complete_stopped_runs(wh) == []


def test_every_pending_day_has_an_outcome(spark, loaded):
    wh, _ = loaded
    rows = wh.table("load_status").collect()
    days = {golden.INITIAL + dt.timedelta(days=k) for k in range((golden.AS_OF - golden.INITIAL).days)}
    assert {r.requested_date for r in rows} == days
    landed = {r.requested_date for r in golden.landed(spark).where("requested_base = 'USD'").collect()}
    assert {r.requested_date for r in rows if r.status == "not_landed"} == days - landed


def test_facts_of_another_folder_are_read_in_place(spark, loaded):
    source, _ = loaded
    over = Warehouse.copy_of(spark, source.root, "over")
    assert over.table("fact_exchange_rate").count() == 16
    assert spark.read.parquet(over.path("fact_exchange_rate")).count() == 0


def test_empty_catalog_refused(spark):
    wh = Warehouse.empty(spark, "golden-empty")
    params = LoadParams(golden.AS_OF, golden.RUN_TS, "USD", golden.INITIAL, "resume")
    with pytest.raises(EmptyCatalogError):
        run_load(wh, golden.landed(spark), params)
    assert wh.table("dim_date").count() == 0


def test_any_chronological_split_gives_the_same_tables(spark, loaded):
    wh_full, _ = loaded
    wh = Warehouse.empty(spark, "golden-split")
    first = LoadParams(golden.D("2024-03-01"), golden.RUN_TS, "USD", golden.INITIAL, "resume")
    run_load(wh, golden.landed(spark), first, catalogs=golden.catalogs(spark))
    second = LoadParams(golden.AS_OF, golden.RUN_TS, "USD", golden.INITIAL, "resume")
    run_load(wh, golden.landed(spark), second)
    cols = ["fact_id", "date_id", "currency_id", "rate"]
    a = sorted(tuple(r) for r in wh.table("fact_exchange_rate").select(*cols).collect())
    b = sorted(tuple(r) for r in wh_full.table("fact_exchange_rate").select(*cols).collect())
    assert a == b
    assert wh.table("fact_exchange_rate").where(F.col("fact_id").isNull()).count() == 0
