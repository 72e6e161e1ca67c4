"""Catalog conforming, validation, upsert and added columns."""

import datetime as dt
import json

import pytest

from ratehouse import schemas
from ratehouse.operators import catalog
from ratehouse.sources.warehouse import Warehouse


def _catalogs(spark, records_by_fetch):
    # Made-up catalog documents for the tests.
    rows = [(fid, dt.datetime(2020, 1, fid), 200, body if isinstance(body, str) else json.dumps(body))
            for fid, body in records_by_fetch]
    return spark.createDataFrame(rows, schemas.CATALOG_FETCHES)


def _dim(spark):
    return spark.createDataFrame(
        [(1, "One", "AAA", "1", 2, 100, "$", True, ".", ","),
         (2, "Two", "BBB", "2", 2, None, None, False, ",", ".")], schemas.DIM_CURRENCY)


def test_upsert_replaces_and_adds(spark):
    incoming = catalog.catalog_records(_catalogs(spark, [(1, {"response": [
        {"id": 2, "name": " Two renamed", "short_code": "BBB"},
        {"id": 3, "name": "Three", "short_code": "CCC", "countries": ["X"]}]})]))
    merged = {r.currency_id: r for r in catalog.catalog_upsert(_dim(spark), incoming).collect()}
    assert sorted(merged) == [1, 2, 3]
    assert merged[2].name == " Two renamed" and merged[2].precision is None
    assert merged[1].name == "One"


def test_repeated_short_code_fails_before_writing(spark):
    incoming = catalog.catalog_records(_catalogs(spark, [(1, {"response": [
        {"id": 5, "short_code": "DDD"}, {"id": 6, "short_code": "DDD"}]})]))
    with pytest.raises(catalog.CatalogError):
        catalog.catalog_upsert(_dim(spark), incoming)


def test_validation_rules(spark):
    cats = _catalogs(spark, [(1, '{"response": [{"id": 1'), (2, {"error": "made-up 401"}),
                             (3, {"response": [{"id": 7, "short_code": "X"}, {"id": 7, "short_code": "x"}]})])
    got = sorted((r.fetch_id, r.rule, r.value, r["count"]) for r in catalog.catalog_validation(cats).collect())
    assert got == [(1, "bad_json", None, 1), (2, "no_records", None, 1), (3, "repeated_id", "7", 2)]


def test_add_columns_once_case_insensitive(spark):
    cats = _catalogs(spark, [(1, {"response": [{"id": 1, "Unit_Name": "u", "NAME": "n"}]})])
    out = catalog.catalog_add_columns(_dim(spark), cats)
    assert out.columns[-1] == "unit_name" and "NAME" not in out.columns
    assert out.where("unit_name IS NOT NULL").count() == 0


def test_only_whole_objects_are_catalogs(spark):
    good = json.dumps({"response": [{"id": 1, "short_code": "AAA"}]})
    bodies = [good, good + " x", good + good, "[" + good + "]", good[:-1], None, "", " " + good + "\n", '{"response": {}}', "{}"]
    rows = [(k + 1, dt.datetime(2020, 1, k + 1), 200, b) for k, b in enumerate(bodies)]
    catalogs = spark.createDataFrame(rows, schemas.CATALOG_FETCHES)
    assert sorted(r["fetch_id"] for r in catalog.catalog_records(catalogs).collect()) == [1, 8]
    found = {r["fetch_id"]: r["rule"] for r in catalog.catalog_validation(catalogs).collect()}
    assert found == {k: "bad_json" for k in (2, 3, 4, 5, 6, 7)} | {9: "no_records", 10: "no_records"}
    # A damaged newest catalog never replaces the dimension, and the load says how many did not parse.
    warehouse = Warehouse.empty(spark)
    assert catalog.catalog_load_into(warehouse, catalogs.where("fetch_id < 8"))
    assert [r["currency_id"] for r in warehouse.table("dim_currency").collect()] == [1]
    assert [tuple(r)[1:] for r in warehouse.table("catalog_loads").collect()] == [(7, 6, 1)]
    assert not catalog.catalog_load_into(warehouse, catalogs.where("fetch_id between 2 and 4"), refresh=True)
    assert sorted(tuple(r)[1:] for r in warehouse.table("catalog_loads").collect())[0] == (3, 3, None)
