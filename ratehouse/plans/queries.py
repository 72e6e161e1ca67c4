"""One entry point per query: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder of Parquet tables (``<name>.parquet``): the landed
``rate_fetches``, ``catalog_fetches`` and ``load_requests`` and the warehouse
``dim_currency``, ``dim_date`` and ``fact_exchange_rate``.  Each function reads
what it needs and runs the library operator with its default parameters; the
operators themselves take DataFrames and parameters, for use over any
warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators import analytics, integrity
from ratehouse.plans import published
from ratehouse.session import staged
from ratehouse.sources.tables import read_table, table_path


def _star(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "fact_exchange_rate"),
            read_table(spark, tables_dir, "dim_date"),
            read_table(spark, tables_dir, "dim_currency"))


def _dims(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "dim_currency"),
            read_table(spark, tables_dir, "dim_date"),
            read_table(spark, tables_dir, "fact_exchange_rate"))


# ---- star-schema analytics ------------------------------------------------

def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_rates(*_star(spark, tables_dir))


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rate_history(*_star(spark, tables_dir), code="EUR")


def cross_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_rate(*_star(spark, tables_dir), code_1="EUR", code_2="GBP")


def top_rate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, dim_currency = _star(spark, tables_dir)
    return analytics.top_rate_ranges(fact, dim_currency, k=5)


def latest_rate_per_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_rate_per_currency(*_star(spark, tables_dir))


def rebased_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rebased_rates(*_star(spark, tables_dir), new_base="EUR")


def cross_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_rate_matrix(*_star(spark, tables_dir))


def wide_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.wide_rate_table(*_star(spark, tables_dir))


def monthly_cross_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates between the major currencies by month, from tables published to Spark's catalog."""
    return published.monthly_cross_rates(spark, published.publish_tables(*_star(spark, tables_dir)))


def month_end_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.month_end_rates(*_star(spark, tables_dir))


def monthly_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_rate_summary(*_star(spark, tables_dir))


def yearly_rate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.yearly_rate_ranges(*_star(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.table_counts(*_dims(spark, tables_dir))


def max_loaded_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, dim_date, fact = _dims(spark, tables_dir)
    return analytics.max_loaded_date(dim_date, fact)


def daily_quote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, dim_date, _ = _star(spark, tables_dir)
    return analytics.daily_quote_counts(fact, dim_date)


def currency_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.currency_coverage(*_star(spark, tables_dir))


def date_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.date_coverage_gaps(read_table(spark, tables_dir, "dim_date"))


def rate_history_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rate_history_filled(*_star(spark, tables_dir), code="EUR")


# ---- integrity --------------------------------------------------------------

def integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.integrity_violations(*_dims(spark, tables_dir))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.primary_key_violations(*_dims(spark, tables_dir))


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim_currency, dim_date, _ = _dims(spark, tables_dir)
    return integrity.unique_violations(dim_currency, dim_date)


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.orphan_keys(*_dims(spark, tables_dir))


def fact_grain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.fact_grain_violations(read_table(spark, tables_dir, "fact_exchange_rate"))


# ---- landed snapshots --------------------------------------------------------

import datetime as _dt

from pyspark.sql import functions as _F

from ratehouse.operators import catalog as _catalog
from ratehouse.operators import landing as _landing
from ratehouse.operators.snapshots import snapshot_quotes as _snapshot_quotes
from ratehouse.plans import loads as _loads
from ratehouse.sources.warehouse import Warehouse as _Warehouse


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "rate_fetches")


def _judged_against_warehouse(spark, tables_dir):
    return _landing.judged_snapshots(_landed(spark, tables_dir),
                                     read_table(spark, tables_dir, "dim_currency"),
                                     read_table(spark, tables_dir, "dim_date"))


def _judged_empty_warehouse(spark, tables_dir, order=None):
    return _landing.judged_snapshots(_landed(spark, tables_dir),
                                     read_table(spark, tables_dir, "dim_currency"), None, order)


def _run_clock(spark, tables_dir) -> int:
    return _loads.default_params(spark, _landed(spark, tables_dir)).run_ts


def landed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing.landed_dedup(_landed(spark, tables_dir))


def snapshot_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _judged_against_warehouse(spark, tables_dir).select(
        "snapshot_id", "requested_date", "requested_base", "effective_date", "status")


def snapshot_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged_against_warehouse(spark, tables_dir)
    return _snapshot_quotes(judged, _run_clock(spark, tables_dir)).select(
        "snapshot_id", "pos", "currency_code", "rate", "base_currency", "date", "timestamp")


def load_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing.load_status_report(snapshot_status(spark, tables_dir))


def fetch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing.fetch_latency(_landed(spark, tables_dir))


def refetch_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged_against_warehouse(spark, tables_dir)
    return _landing.refetch_conflicts(_snapshot_quotes(judged, 0))


def weekend_date_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing.weekend_date_shifts(_judged_against_warehouse(spark, tables_dir))


def base_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing.base_coverage(_judged_empty_warehouse(spark, tables_dir))


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged_against_warehouse(spark, tables_dir)
    return _landing.unmatched_codes(_snapshot_quotes(judged, 0),
                                    read_table(spark, tables_dir, "dim_currency"), base="USD")


def unmatched_code_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged_empty_warehouse(spark, tables_dir)
    return _landing.unmatched_code_trend(_snapshot_quotes(judged, 0),
                                         read_table(spark, tables_dir, "dim_currency"))


def _quotes_by_day(spark, tables_dir):
    """Quotes that an empty warehouse would load, dealt out by day."""
    from ratehouse.operators.snapshots import loaded_by_day, parse_snapshots
    return _snapshot_quotes(loaded_by_day(parse_snapshots(_landed(spark, tables_dir)),
                                          read_table(spark, tables_dir, "dim_currency")), 0)


def cross_base_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing.cross_base_consistency(_quotes_by_day(spark, tables_dir), ref="USD")


def warehouse_landing_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged_empty_warehouse(spark, tables_dir)
    fact, dim_date, dim_currency = _star(spark, tables_dir)
    return _landing.warehouse_landing_diff(fact, dim_date, dim_currency,
                                           _snapshot_quotes(judged, 0), base="USD")


# ---- catalogs ----------------------------------------------------------------

def _catalogs(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog_fetches")


def catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog.catalog_records(_catalogs(spark, tables_dir))


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog.catalog_validation(_catalogs(spark, tables_dir))


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog.catalog_changes(_catalogs(spark, tables_dir))


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _Warehouse.copy_of(spark, tables_dir, "catalog-upsert", tables=("dim_currency",))
    incoming = _catalog.newest_usable_records(_catalogs(spark, tables_dir))
    merged = _catalog.catalog_upsert(warehouse.table("dim_currency"), incoming)
    warehouse.replace("dim_currency", merged)
    return warehouse.table("dim_currency")


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _Warehouse.copy_of(spark, tables_dir, "catalog-load", tables=("dim_currency",))
    _catalog.catalog_load_into(warehouse, _catalogs(spark, tables_dir), refresh=False)
    return warehouse.table("dim_currency")


def catalog_add_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _Warehouse.copy_of(spark, tables_dir, "catalog-columns", tables=("dim_currency",))
    _catalog.catalog_add_columns_into(warehouse, _catalogs(spark, tables_dir))
    return warehouse.table("dim_currency")


# ---- load planning and loads -----------------------------------------------------

def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "load_requests")


def date_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = _landed(spark, tables_dir)
    fact, dim_date, dim_currency = _star(spark, tables_dir)
    plan = _loads.plan_load(spark, landed, dim_currency, dim_date, fact,
                            _loads.default_params(spark, landed, "resume"))
    return plan.new_dates


def _load_into_copy(spark, tables_dir, mode, seed_tables, label):
    landed = _landed(spark, tables_dir)
    warehouse = _Warehouse.copy_of(spark, tables_dir, label, tables=seed_tables)
    result = _loads.run_load(warehouse, landed, _loads.default_params(spark, landed, mode))
    return result.new_facts


def warehouse_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_into_copy(spark, tables_dir, "backfill", ("dim_currency",), "backfill")


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_into_copy(spark, tables_dir, "resume",
                           ("dim_currency", "dim_date", "fact_exchange_rate"), "incremental")


def gap_fill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_into_copy(spark, tables_dir, "gaps",
                           ("dim_currency", "dim_date", "fact_exchange_rate"), "gap-fill")


def load_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = _landed(spark, tables_dir)
    warehouse = _Warehouse.copy_of(spark, tables_dir, "restart",
                                   tables=("dim_currency", "dim_date", "fact_exchange_rate"))
    _loads.run_load(warehouse, landed, _loads.default_params(spark, landed, "resume"),
                    stop_after="dim_date")
    before = warehouse.table("fact_exchange_rate").agg(_F.max("fact_id")).first()[0] or 0
    _loads.run_load(warehouse, landed, _loads.default_params(spark, landed, "resume"))
    return warehouse.table("fact_exchange_rate").where(_F.col("fact_id") > before)


def service_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the warehouse up from the rate service, which recorded responses play call by call."""
    import datetime as dt

    from ratehouse.session import new_work_path
    from ratehouse.sources.service import call_service, replaying, with_recordings
    responses, base = read_table(spark, tables_dir, "recorded_responses"), "USD"
    last = responses.where(_F.col("base") == base).agg(_F.max("date")).first()[0]
    as_of = (last or dt.date(1996, 1, 1)) + dt.timedelta(days=1)
    params = _loads.LoadParams(as_of, int(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc).timestamp()), base)
    store = new_work_path(spark, "service-answers")
    return _loads.load_from_service(
        _Warehouse.copy_of(spark, tables_dir, "service-load"),
        lambda days: call_service(with_recordings(days, responses), replaying(), store, tries=None, pause=0),
        params, _catalogs(spark, tables_dir))


def scheduled_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _Warehouse.copy_of(spark, tables_dir, "scheduled")
    return _loads.run_schedule(warehouse, _requests(spark, tables_dir), _landed(spark, tables_dir),
                               _catalogs(spark, tables_dir), base="USD")


def load_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per currency after every scheduled load that adds facts of it."""
    from ratehouse.plans.totals import scheduled_totals
    return scheduled_totals(_Warehouse.copy_of(spark, tables_dir, "totals"), _requests(spark, tables_dir),
                            _landed(spark, tables_dir), _catalogs(spark, tables_dir), base="USD")


def stored_day_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _Warehouse.copy_of(spark, tables_dir, "completion")
    return _loads.complete_stored_days(warehouse, _landed(spark, tables_dir), _catalogs(spark, tables_dir),
                                       run_ts=_run_clock(spark, tables_dir), base="USD")


def warehouse_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.operators.repair import repair_warehouse
    return repair_warehouse(_Warehouse(spark, tables_dir), _Warehouse.empty(spark, "repaired"))


def consolidated_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing.consolidated_rates(_judged_empty_warehouse(spark, tables_dir), ref="USD")


# ---- streams -------------------------------------------------------------------------


# ---- series, co-movement and models ------------------------------------------------

from ratehouse.operators import approx as _approx
from ratehouse.operators import comovement as _comovement
from ratehouse.operators import graph as _graph
from ratehouse.operators import models as _models
from ratehouse.operators import overlap as _overlap
from ratehouse.operators import series as _series


def _returns(spark, tables_dir):
    return _series.daily_log_returns(*_star(spark, tables_dir))


def daily_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns(spark, tables_dir)


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series.rolling_volatility(_returns(spark, tables_dir))


def top_daily_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series.top_daily_movers(_returns(spark, tables_dir), k=3)


def stale_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, dim_date, _ = _star(spark, tables_dir)
    return _series.stale_rates(fact, dim_date, min_points=5)


def rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series.rate_outliers(_returns(spark, tables_dir), z=6.0)


def rate_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _comovement.rate_correlation(_returns(spark, tables_dir), min_common=30)


def rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models.rate_forecast(*_star(spark, tables_dir))


def rate_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models.rate_anomaly_model(_returns(spark, tables_dir))


def return_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models.return_factors(_returns(spark, tables_dir), k=3)


def currency_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, dim_date, dim_currency = _star(spark, tables_dir)
    return _models.currency_clusters(_series.daily_log_returns(fact, dim_date, dim_currency),
                                     dim_currency)


# ---- approximations and sampling ---------------------------------------------------

def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, dim_currency = _star(spark, tables_dir)
    return _approx.approx_rate_quantiles(fact, dim_currency)


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged_against_warehouse(spark, tables_dir)
    return _approx.approx_distinct_codes(_snapshot_quotes(judged, 0))


def base_quote_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each base's snapshots quote in a year that those of the US dollar don't."""
    judged = _judged_against_warehouse(spark, tables_dir)
    return _overlap.yearly_overlap(staged(_overlap.quote_sketches(_snapshot_quotes(judged, 0)), "quote-sketches"))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _approx.approx_latency_percentiles(_landed(spark, tables_dir))


def sampled_rate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, dim_currency = _star(spark, tables_dir)
    return _approx.sampled_rate_audit(fact, dim_currency, fraction=0.01, seed=42)


# ---- conversion graphs --------------------------------------------------------------

def _busiest_day(quotes: DataFrame):
    """The effective day with the most loaded bases (ties: latest day)."""
    row = (quotes.where(_F.col("status") == "loaded")
           .groupBy("date").agg(_F.countDistinct("requested_base").alias("bases"))
           .orderBy(_F.desc("bases"), _F.desc("date")).first())
    return row.date if row else None


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _snapshot_quotes(_judged_empty_warehouse(spark, tables_dir), 0).cache()
    return _graph.conversion_paths(quotes, _busiest_day(quotes), start="USD")


def arbitrage_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph.arbitrage_cycles(_quotes_by_day(spark, tables_dir), start="USD", max_hops=4, threshold=1e-6)


def multi_base_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.session import new_work_path
    landed = _landed(spark, tables_dir)
    params = _loads.default_params(spark, landed)
    return _loads.run_multi_base_load(spark, landed, read_table(spark, tables_dir, "dim_currency"),
                                      new_work_path(spark, "multi-base"), params.as_of, params.run_ts)
