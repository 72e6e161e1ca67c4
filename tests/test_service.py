"""Calls of the rate service: retries, answers stored once, and loads from them."""

import datetime as dt
import os
import tempfile

import pytest

from ratehouse.plans.loads import LoadParams, load_from_service, run_load
from ratehouse.session import new_work_path
from ratehouse.sources.service import call_service, replaying, with_recordings
from ratehouse.sources.warehouse import Warehouse
from tests import golden

DAYS = [("USD", dt.date(2024, 1, k)) for k in range(1, 8)] + [("EUR", dt.date(2024, 1, 1))]


def counting_service(folder, answer):
    """A made-up service that leaves one line a call in ``folder``, also when tasks of other processes call."""

    def ask(call, n):
        with open(os.path.join(folder, "calls"), "a") as log:
            log.write(f"{call['base']} {call['date']} {n}\n")
        return answer(call, n)

    return ask


def calls_of(folder):
    with open(os.path.join(folder, "calls")) as log:
        return sorted(log.read().splitlines())


def test_failed_calls_are_repeated_and_answers_stored_once(spark):
    def answer(call, n):
        if n == 1:
            raise ConnectionError("https://made-up.test/?key=made-up")
        return {"http_status": 503} if n == 2 else {"http_status": 200, "body": f"{call['base']} {call['date']}", "answer_id": 7}

    folder, store = tempfile.mkdtemp(prefix="service-"), new_work_path(spark, "answers")
    ask = counting_service(folder, answer)
    days = spark.createDataFrame([*DAYS, DAYS[0]], "base string, date date").selectExpr("*", "'old' as error")
    got = call_service(days.where("base = 'USD'"), ask, store, at_once=3, pause=0.001, wave=3)
    assert sorted((r["base"], r["date"], r["body"], r["error"], r["calls"]) for r in got.collect()) == sorted(
        (b, d, f"{b} {d}", None, 3) for b, d in [*DAYS, DAYS[0]] if b == "USD")
    got.count()
    assert calls_of(folder) == sorted(f"{b} {d} {n}" for b, d in DAYS for n in (1, 2, 3) if b == "USD")
    # Only the day that has no answer yet is asked for.
    assert call_service(days, ask, store, pause=0).count() == len(DAYS) + 1
    assert len(calls_of(folder)) == 3 * len(DAYS)
    assert call_service(days.limit(0), ask, store).count() == 0


def test_a_failure_is_kept_without_its_message(spark):
    def ask(call, n):
        if call["date"].day == 2:
            return {"http_status": 404, "body": "not found"}
        raise ValueError("made-up key")

    df = spark.createDataFrame(DAYS[:2], "base string, date date")
    got = call_service(df, ask, new_work_path(spark, "answers"), tries=2, pause=0).orderBy("date").collect()
    assert [(r["http_status"], r["body"], r["error"], r["calls"]) for r in got] == [(None, None, "ValueError", 2), (404, None, "status 404", 2)]


def test_calls_keep_to_a_rate(spark):
    began = dt.datetime.now()
    df = spark.createDataFrame(DAYS[:6], "base string, date date")
    call_service(df, lambda call, n: {"http_status": 200, "body": "{}"}, new_work_path(spark, "answers"), at_once=1, per_second=5)
    assert (dt.datetime.now() - began).total_seconds() > 6 / 5


@pytest.mark.parametrize("with_catalog", [True, False])
def test_load_from_service_equals_a_load_of_landed_snapshots(spark, with_catalog):
    params = LoadParams(golden.AS_OF, golden.RUN_TS, initial_date=golden.INITIAL)
    catalogs = golden.catalogs(spark) if with_catalog else golden.catalogs(spark).limit(0)
    recorded = []
    for n, (snapshot, day, body) in enumerate(golden.WEEK):
        recorded += [(100 + n, "USD", golden.D(day), 500, None, "made-up failure")] * (n % 2)
        recorded += [(200 + snapshot, "USD", golden.D(day), 200 if body else None, body, None), (300 + n, "USD", golden.D(day), 200, "{}", None)][:2 if body else 1]
    responses = spark.createDataFrame(recorded, "response_id long, base string, date date, http_status int, body string, error string")
    store, warehouse = new_work_path(spark, "answers"), Warehouse.empty(spark)
    facts = load_from_service(warehouse, lambda days: call_service(with_recordings(days, responses), replaying(), store, tries=None, pause=0),
                              params, catalogs).collect()
    assert spark.sql("SELECT count(*) FROM fact_exchange_rate JOIN dim_date USING (date_id) JOIN dim_currency USING (currency_id)").first()[0] == len(facts)
    if not with_catalog:
        assert facts == [] and not warehouse.exists("service_days")
        return
    other = Warehouse.empty(spark)
    want = run_load(other, golden.landed(spark), params, catalogs).new_facts.collect()
    assert sorted(tuple(r)[1:] for r in facts) == sorted(tuple(r) for r in want) and want
    days = {r["date"].isoformat(): (r["status"], r["calls"]) for r in warehouse.table("service_days").collect()}
    assert days == {day: ("fetch_error" if not body else golden.EXPECTED_STATUS[s], 1 + n % 2 + (not body))
                    for n, (s, day, body) in enumerate(golden.WEEK)}
    date_of = {r["date_id"]: r["date"].isoformat() for r in warehouse.table("dim_date").collect()}
    assert {(r["response_id"], date_of[r["date_id"]]) for r in facts} == {
        (200 + s, day) for s, day, _ in golden.WEEK if golden.EXPECTED_STATUS[s] == "loaded"}
