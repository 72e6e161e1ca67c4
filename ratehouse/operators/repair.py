"""Repair a stored warehouse so that it meets its declared keys and one-rate-per-day grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.sources.warehouse import Warehouse

QUARANTINE = "quarantined_facts"


def _merged(dimension: DataFrame, key: str, unique: str) -> DataFrame:
    """One row per key with ``survivor``, the smallest key that holds the same ``unique`` value.

    Rows without a key are dropped, rows without a value stay as they are.  Of
    several rows with one key, the smallest stays.
    """
    others = [c for c in dimension.columns if c != key]
    rows = (dimension.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(F.struct(unique, *[c for c in others if c != unique])).alias("row"))
            .select(key, *[F.col("row")[c].alias(c) for c in others]))
    same = Window.partitionBy(unique, F.when(F.col(unique).isNull(), F.col(key)))
    return rows.withColumn("survivor", F.min(key).over(same)).select(*dimension.columns, "survivor")


def judge_facts(fact: DataFrame, dates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Give each fact_id its outcome: ``bad_date``, ``bad_currency``, ``superseded`` or ``kept``.

    Facts without a fault get the surviving keys of merged dimension rows.  The
    first fact of a repeated (date, currency) is found by an aggregation and joined
    back, so a pair with very many facts never becomes one group in memory.
    """
    columns = [c for c in fact.columns if c != "fact_id"]
    date_keys = broadcast_if_small(dates.select("date_id", F.col("survivor").alias("day")))
    currency_keys = broadcast_if_small(currencies.select("currency_id", F.col("survivor").alias("currency")))
    distinct = fact.groupBy("fact_id").agg(F.min(F.struct(*columns)).alias("row")).select("fact_id", "row.*")
    keyed = distinct.join(date_keys, "date_id", "left").join(currency_keys, "currency_id", "left")
    firsts = (keyed.where(F.col("day").isNotNull() & F.col("currency").isNotNull())
              .groupBy("day", "currency").agg(F.min("fact_id").alias("first_id"), F.count(F.lit(1)).alias("facts"))
              .where("facts > 1").drop("facts"))
    outcome = (F.when(F.col("day").isNull(), "bad_date").when(F.col("currency").isNull(), "bad_currency")
               .when(F.col("fact_id") > F.col("first_id"), "superseded").otherwise("kept"))
    sound = F.col("day").isNotNull() & F.col("currency").isNotNull()
    return (keyed.join(firsts, ["day", "currency"], "left")
            .withColumns({"outcome": outcome,
                          "date_id": F.when(sound, F.col("day")).otherwise(F.col("date_id")),
                          "currency_id": F.when(sound, F.col("currency")).otherwise(F.col("currency_id"))})
            .select(*fact.columns, "outcome"))


def repair_warehouse(source: Warehouse, target: Warehouse) -> DataFrame:
    """Write the repaired tables of ``source`` into the new, empty warehouse ``target``.

    Facts that cannot stay go to the target's ``quarantined_facts`` with their
    outcome.  The source is only read, so it stays whole until its owner switches
    to the complete target.  Returns every fact with its outcome.
    """
    dates = _merged(source.table("dim_date"), "date_id", "date")
    currencies = _merged(source.table("dim_currency"), "currency_id", "short_code")
    target.append("dim_date", dates.where("date_id = survivor"))
    target.append("dim_currency", currencies.where("currency_id = survivor"))
    judged_path = target.path("judged_facts")
    judge_facts(source.table("fact_exchange_rate"), dates, currencies).write.parquet(judged_path)
    judged = target.spark.read.parquet(judged_path)
    judged.where("outcome != 'kept'").write.parquet(target.path(QUARANTINE))
    target.append("fact_exchange_rate", judged.where("outcome = 'kept'"))
    return judged
