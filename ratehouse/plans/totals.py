"""Totals per currency that are kept current by loads, so that reports need not scan all facts.

Fact ids only grow, so the totals remember the greatest one they cover and every
refresh reads the facts beyond it.  A run that was stopped or repeated is therefore
never counted twice, and facts of a run that was finished later are not missed.
Every refresh writes a new version beside the warehouse and then names it in
``totals_log``; a version that was not named does not count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.functions.joins import broadcast_if_small
from ratehouse.plans.loads import complete_stopped_runs, load_schedule
from ratehouse.session import staged
from ratehouse.sources.warehouse import Warehouse

LAST = "struct<date: date, fact_id: bigint, rate: double>"
TOTALS = f"currency_id bigint, facts bigint, low double, high double, last {LAST}"
# Facts whose date is not stored yet: the newest rate of a currency for each date id.
WAITING = "currency_id bigint, date_id bigint, fact_id bigint, rate double"


def _newest_version(warehouse: Warehouse) -> int | None:
    if not warehouse.exists("totals_log"):
        return None
    return warehouse.spark.read.parquet(warehouse.path("totals_log")).agg(F.max("version")).first()[0]


def _read(warehouse: Warehouse, name: str, version: int | None, schema: str) -> DataFrame:
    if version is None:
        return warehouse.spark.createDataFrame([], schema)
    return warehouse.spark.read.schema(schema).parquet(f"{warehouse.root}/totals/{version}/{name}")


def refresh_totals(warehouse: Warehouse) -> DataFrame:
    """Bring the totals up to date and return them: one row per currency id.

    ``facts`` counts distinct fact ids, ``low`` and ``high`` are the least and
    greatest rate, and ``last`` is the newest dated rate (of several on a day, that of
    the greatest fact id).  Rates that are null only count as facts.
    """
    spark, before = warehouse.spark, _newest_version(warehouse)
    facts = warehouse.table("fact_exchange_rate")
    greatest = facts.agg(F.max("fact_id")).first()[0] or 0
    fresh = facts.where(F.col("fact_id") > before) if before is not None else facts
    fresh = fresh.select("fact_id", "date_id", "currency_id", "rate").dropDuplicates(["fact_id"])
    dates = broadcast_if_small(warehouse.table("dim_date").select("date_id", "date"))
    own = staged(fresh.join(dates, "date_id", "left").groupBy("currency_id", F.when(F.col("date").isNull(), F.col("date_id")).alias("date_id")).agg(
        F.count("*").alias("facts"), F.min("rate").alias("low"), F.max("rate").alias("high"),
        F.max(F.when(F.col("rate").isNotNull(), F.struct("date", "fact_id", "rate"))).alias("last")), "fresh-totals")
    waiting = _read(warehouse, "waiting", before, WAITING).unionByName(
        own.where("date_id is not null and last is not null").select("currency_id", "date_id", "last.fact_id", "last.rate"))
    arrived = waiting.join(dates, "date_id").select(
        "currency_id", F.lit(0).cast("long").alias("facts"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"), F.struct("date", "fact_id", "rate").alias("last"))
    parts = [_read(warehouse, "currencies", before, TOTALS), arrived,
             own.select("currency_id", "facts", "low", "high", F.when(F.col("last.date").isNotNull(), F.col("last")).alias("last"))]
    totals = reduce(DataFrame.unionByName, parts).groupBy("currency_id").agg(
        F.sum("facts").alias("facts"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("last").alias("last"))
    if before == greatest:
        return totals
    folder = f"{warehouse.root}/totals/{greatest}"
    totals.write.mode("overwrite").parquet(f"{folder}/currencies")
    waiting.join(dates, "date_id", "left_anti").select("currency_id", "date_id", "fact_id", "rate").write.mode("overwrite").parquet(f"{folder}/waiting")
    spark.createDataFrame([(greatest,)], "version long").write.mode("append").parquet(warehouse.path("totals_log"))
    return _read(warehouse, "currencies", greatest, TOTALS)


def scheduled_totals(warehouse: Warehouse, requests: DataFrame, landed: DataFrame, catalogs: DataFrame,
                     base: str = schemas.DEFAULT_BASE) -> DataFrame:
    """Run the requested loads and return the totals after each, for the currencies to which it added facts.

    The stored totals before the first run are carried on through the facts of each run;
    a rate counts as the last one from the run on that stores its date.
    """
    complete_stopped_runs(warehouse.create_if_absent())
    before = refresh_totals(warehouse)
    waiting = _read(warehouse, "waiting", _newest_version(warehouse), WAITING).withColumn("run", F.lit(-1))
    given = broadcast_if_small(staged(warehouse.table("dim_date").select("date_id", "date", F.lit(-1).alias("dated")), "given-dates"))
    result = load_schedule(warehouse, requests, landed, catalogs, base)
    dates = given.unionByName(result.new_dates.select("date_id", "date", F.col("run").alias("dated")))
    rated = result.new_facts.where("rate is not null").select("currency_id", "date_id", "fact_id", "rate", "run").unionByName(waiting)
    last = (rated.join(broadcast_if_small(dates), "date_id").groupBy("currency_id", F.greatest("run", "dated").alias("run"))
            .agg(F.max(F.struct("date", "fact_id", "rate")).alias("last")))
    added = result.new_facts.groupBy("currency_id", "run", "request_id").agg(
        F.count("*").alias("facts"), F.min("rate").alias("low"), F.max("rate").alias("high"))
    so_far = Window.partitionBy("currency_id").orderBy("run")
    totals = (before.withColumn("run", F.lit(-1)).unionByName(added, allowMissingColumns=True).unionByName(last, allowMissingColumns=True)
              .select("currency_id", "run", "request_id", F.sum("facts").over(so_far).alias("facts"), F.min("low").over(so_far).alias("low"),
                      F.max("high").over(so_far).alias("high"), F.max("last").over(so_far).alias("last")))
    refresh_totals(warehouse)
    return totals.where("request_id is not null").select(
        "request_id", "currency_id", "facts", "low", "high", F.col("last.date").alias("last_date"), F.col("last.rate").alias("last_rate"))
