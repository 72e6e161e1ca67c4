"""Reports, graphs, loads and streams over a few landed snapshots, worked by hand (all rows are made up)."""

import datetime as dt
import json
import math

import pytest

from ratehouse import schemas
from ratehouse.operators import catalog, graph, landing
from ratehouse.operators.approx import approx_distinct_codes, approx_latency_percentiles
from ratehouse.operators.snapshots import parse_snapshots, snapshot_quotes
from ratehouse.plans.loads import LoadParams, run_load, run_multi_base_load
from ratehouse.session import new_work_path
from ratehouse.sources.warehouse import Warehouse
from tests import golden
from tests.test_repair_and_conversion import currencies, dates, facts

D = dt.date.fromisoformat
ONE, TWO = "2020-01-01", "2020-01-02"

# (base, day asked for, rates, hours from that day's midnight to arrival), by snapshot id from 1.
SNAPSHOTS = [
    ("USD", ONE, '{"EUR":0.5,"GBP":0.25,"JPY":100,"CHF":null}', 30),
    ("USD", ONE, '{"EUR":0.5,"GBP":0.2,"JPY":null,"CHF":null}', 31),
    ("EUR", ONE, '{"USD":2.2,"GBP":0.5,"JPY":220,"xyz":7}', 24),
    ("GBP", ONE, '{"JPY":440}', 168),
    ("USD", TWO, '{"EUR":0.5,"USD":1,"XYZ":null}', 169),
    ("EUR", TWO, '{"USD":2}', 20),
    ("USD", "2020-01-03", "[]", 400),
]


def landed(spark):
    rows = [(k, D(day), base, dt.datetime.fromisoformat(day) + dt.timedelta(hours=hours), 200, f'{{"rates":{rates}}}', None)
            for k, (base, day, rates, hours) in enumerate(SNAPSHOTS, 1)]
    return spark.createDataFrame(rows + rows[:3], schemas.RATE_FETCHES)


def dimension(spark):
    return currencies(spark, *enumerate(("USD", "EUR", "GBP", "JPY", "CHF"), 1))


@pytest.fixture(scope="module")
def quotes(spark):
    return snapshot_quotes(landing.judged_snapshots(landed(spark), dimension(spark)), 0).cache()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_disagreeing_refetches(quotes):
    assert rows_of(landing.refetch_conflicts(quotes)) == [
        ("USD", D(ONE), "GBP", 2, 0.2, 0.25), ("USD", D(ONE), "JPY", 2, 100.0, 100.0)]


def test_bases_against_the_reference_base(quotes):
    got = {(str(r.date), r.base, r.currency_code): (r.rate, r.implied, round(r.deviation, 12))
           for r in landing.cross_base_consistency(quotes).collect()}
    assert got == {(ONE, "EUR", "GBP"): (0.5, 0.5, 0), (ONE, "EUR", "JPY"): (220, 200, 0.1),
                   (ONE, "GBP", "JPY"): (440, 400, 0.1), (TWO, "EUR", "USD"): (2, 2, 0)}


def test_stored_facts_against_snapshots(spark, quotes):
    stored = facts(spark, (1, 1, 2, 0.5), (2, 1, 3, 0.25 * (1 + 1e-7)), (3, 1, 4, 90.0), (4, 1, 4, 99.0), (4, 1, 4, 99.0),
                   (5, 1, 5, 0.0), (6, 2, 2, None), (7, 2, 3, 1.0))
    diff = landing.warehouse_landing_diff(stored, dates(spark, (1, ONE), (2, TWO)), dimension(spark), quotes)
    assert rows_of(diff) == [(D(ONE), "CHF", 0.0, None), (D(ONE), "JPY", 99.0, 100.0), (D(TWO), "EUR", None, 0.5)]


def test_fetch_delays(spark):
    assert rows_of(landing.fetch_latency(landed(spark))) == [
        ("EUR", 2020, 2, 20.0, 24.0, 20.0, 0), ("GBP", 2020, 1, 168.0, 168.0, 168.0, 1),
        ("USD", 2020, 4, 30.0, 400.0, 31.0, 2)]
    assert {r.requested_base: (r.requests, r.p50, r.p99) for r in approx_latency_percentiles(landed(spark)).collect()} == {
        "EUR": (2, 20.0, 24.0), "GBP": (1, 168.0, 168.0), "USD": (4, 31.0, 400.0)}


def test_distinct_codes(quotes):
    month = D("2020-01-01")
    assert rows_of(approx_distinct_codes(quotes)) == [("EUR", month, 4), ("GBP", month, 1), ("USD", month, 6)]


def test_best_of_the_shortest_conversions(quotes):
    got = {r.currency_code: (r.hops, round(r.rate, 9)) for r in graph.conversion_paths(quotes, D(ONE)).collect()}
    assert got == {"USD": (0, 1), "EUR": (1, 0.5), "GBP": (1, 0.25), "JPY": (1, 100), "xyz": (2, 3.5)}


def test_round_trips_that_gain(quotes):
    """On the first day a euro costs 2 dollars and sells for 2.2; four conversions do that twice."""
    got = {str(r.date): r.best_return for r in graph.arbitrage_cycles(quotes).collect()}
    assert set(got) == {ONE} and abs(got[ONE] - 1.21) < 1e-9


def test_changes_between_catalogs(spark):
    def document(*records):
        return json.dumps({"response": [{"id": i, "name": name, "short_code": code} for i, name, code in records]})
    bodies = [document((1, "One", "A"), (2, "Two", "B"), (3, "Three", "C")), '{"response": []}',
              document((1, "One", "A"), (2, "Old", "B"), (2, "Two again", "B"), (4, "Four", "D")), document((4, "Four", "D"))]
    # Ids run against the order of arrival.
    rows = [(9 - k, dt.datetime(2020, 1, 1 + k), 200, body) for k, body in enumerate(bodies)]
    changes = catalog.catalog_changes(spark.createDataFrame(rows, schemas.CATALOG_FETCHES))
    assert rows_of(changes) == [(6, 1, "removed", "A"), (6, 2, "removed", "B"),
                                (7, 2, "changed", "B"), (7, 3, "removed", "C"), (7, 4, "added", "D")]


def test_facts_of_every_base(spark):
    got = run_multi_base_load(spark, landed(spark), dimension(spark), new_work_path(spark, "bases"), D(TWO), 5)
    assert {(r.base, r.currency_code, r.currency_id, r.rate, r.timestamp) for r in got.collect()} == {
        ("USD", "EUR", 2, 0.5, 5), ("USD", "GBP", 3, 0.25, 5), ("USD", "JPY", 4, 100, 5), ("USD", "CHF", 5, None, 5),
        ("EUR", "USD", 1, 2.2, 5), ("EUR", "GBP", 3, 0.5, 5), ("EUR", "JPY", 4, 220, 5), ("GBP", "JPY", 4, 440, 5)}
    none = run_multi_base_load(spark, landed(spark), dimension(spark), new_work_path(spark, "bases"), D("2019-01-01"), 5)
    assert none.count() == 0 and none.columns == got.columns


def test_gap_load_reuses_dates_without_facts(spark):
    """The week's first day has a fact, its third only a date, stored twice; both ids stay."""
    warehouse = Warehouse.empty(spark, "gaps")
    warehouse.append("dim_currency", currencies(spark, *enumerate(golden.CODES, 1)))
    warehouse.append("dim_date", dates(spark, (3, "2024-02-27"), (8, "2024-02-29"), (5, "2024-02-29")))
    warehouse.append("fact_exchange_rate", facts(spark, (40, 3, 1, 1.0)))
    result = run_load(warehouse, golden.landed(spark), LoadParams(golden.AS_OF, golden.RUN_TS, "USD", golden.INITIAL, "gaps"))
    assert [(r.date_id, str(r.date)) for r in result.new_dates.collect()] == [(9, "2024-03-04")]
    assert [(r.fact_id, r.date_id, golden.CODES[r.currency_id - 1]) for r in result.new_facts.orderBy("fact_id").collect()] == [
        (41, 5, "GBP"), (42, 5, "EUR"), (43, 5, "JPY"), (44, 5, "USD"), (45, 5, "CHF"), (46, 5, "CAD"),
        (47, 9, "EUR"), (48, 9, "GBP"), (49, 9, "JPY"), (50, 9, "CHF")]


def test_only_bodies_with_other_values_than_numbers_are_parsed_for_types(spark):
    # Made-up bodies: the first is all numbers, each other one holds something that is none.
    bodies = ['{"rates": {"A": 1, "B": 2.5, "A": 4, "C": -0.0}}', '{"rates": {"A": 1, "B": "2.5", "C": null, "D": "NaN", "E": true}}',
              '{"rates": {"A": 1}, "rates": {"A": "x"}}', '{"rates": {"A": [1], "B": 1e5}}', '{"rates": {"A": 1e999}}']
    rows = spark.createDataFrame([(k, None, "USD", None, 200, body, None) for k, body in enumerate(bodies)], schemas.RATE_FETCHES)
    parsed = parse_snapshots(rows)
    assert [[(e.currency_code, e.kind, e.rate) for e in r.rates] for r in parsed.orderBy("snapshot_id").collect()] == [
        [("A", "number", 1.0), ("B", "number", 2.5), ("A", "number", 4.0), ("C", "number", 0.0)],
        [("A", "number", 1.0), ("B", "text", 2.5), ("C", "null", None), ("D", "bad", None), ("E", "bad", None)],
        [("A", "bad", None)], [("A", "bad", None), ("B", "number", 1e5)], [("A", "number", math.inf)]]
    # Most bodies are read as plain numbers.
    assert "MapType(StringType,DoubleType,true)" in parsed._jdf.queryExecution().analyzed().toString()
