"""Declared schemas of the landed inputs, parsed documents and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One currency record inside a catalog document's ``response`` list.
CATALOG_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("short_code", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("precision", T.IntegerType()),
    T.StructField("subunit", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("symbol_first", T.BooleanType()),
    T.StructField("decimal_mark", T.StringType()),
    T.StructField("thousands_separator", T.StringType()),
])

CATALOG_DOCUMENT = T.StructType([
    T.StructField("response", T.ArrayType(CATALOG_RECORD)),
])

# Top level of a rate snapshot.  ``rates`` keeps every value as a variant so a
# value's JSON type (number, quoted text, null, other) stays visible, and the
# map keeps repeated keys in document order.
SNAPSHOT_ENVELOPE = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("rates", T.MapType(T.StringType(), T.VariantType())),
])

DIM_CURRENCY = T.StructType([
    T.StructField("currency_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("short_code", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("precision", T.IntegerType()),
    T.StructField("subunit", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("symbol_first", T.BooleanType()),
    T.StructField("decimal_mark", T.StringType()),
    T.StructField("thousands_separator", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

FACT_EXCHANGE_RATE = T.StructType([
    T.StructField("fact_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

RATE_FETCHES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("requested_base", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

CATALOG_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOAD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("run_ts", T.LongType()),
    T.StructField("base", T.StringType()),
    T.StructField("initial_date", T.DateType()),
    T.StructField("mode", T.StringType()),
    T.StructField("refresh_catalog", T.BooleanType()),
])

LOAD_STATUS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("requested_base", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

UNMATCHED_CODES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("quotes", T.LongType()),
    T.StructField("first_date", T.DateType()),
])

CATALOG_LOADS = T.StructType([
    T.StructField("read_at", T.TimestampType()),
    T.StructField("catalogs", T.LongType()),
    T.StructField("unparseable", T.LongType()),
    T.StructField("taken_fetch_id", T.LongType()),
])

# What became of every day that a run asked the rate service for.
SERVICE_DAYS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("calls", T.IntegerType()),
])

# Currency records with the days on which each applies.
CURRENCY_HISTORY = T.StructType([
    *DIM_CURRENCY.fields,
    T.StructField("fetch_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

WAREHOUSE_TABLES = {
    "dim_currency": DIM_CURRENCY,
    "dim_date": DIM_DATE,
    "fact_exchange_rate": FACT_EXCHANGE_RATE,
}

LANDED_TABLES = {
    "rate_fetches": RATE_FETCHES,
    "catalog_fetches": CATALOG_FETCHES,
    "load_requests": LOAD_REQUESTS,
}

# Start of history when a request names no start day.
DEFAULT_INITIAL_DATE = "1996-01-01"
# Base currency a warehouse holds when none is named.
DEFAULT_BASE = "USD"
