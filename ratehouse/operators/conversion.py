"""Convert amounts in many currencies at the last rate known on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small


def base_currencies(dim_currency: DataFrame, base: str) -> DataFrame:
    """The ids of the base currency, marked ``is_base``, to be joined to rows of all currencies."""
    return broadcast_if_small(dim_currency.where(F.col("short_code") == base).select("currency_id").distinct()
                              .withColumn("is_base", F.lit(True)))


def stored_rates(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Usable stored rates as (currency_id, rate_date, rate), one a day.

    Usable rates are positive and finite; of several on one day the greatest fact_id counts.
    """
    return (fact.where((F.col("rate") > 0) & (F.col("rate") < float("inf")))
            .join(broadcast_if_small(dim_date.select("date_id", "date")), "date_id")
            .groupBy("currency_id", F.col("date").alias("rate_date"))
            .agg(F.max_by("rate", "fact_id").alias("rate")))


def rates_on(days: DataFrame, rates: DataFrame, dim_currency: DataFrame, base: str = "USD") -> DataFrame:
    """The last rate known on each distinct (currency_id, day) of ``days``: adds ``rate_date`` and ``rate``.

    ``rates`` has one row per currency_id and rate_date.  Rates and asked days are sorted together, so no
    rate is copied to days that nobody asks for, and a currency's window holds at most one row
    per day however many amounts it has.  The base has rate 1 on any day; a day without a
    currency or an earlier rate gives no row.
    """
    marks = (rates.select("currency_id", F.col("rate_date").alias("day"), F.struct("rate_date", "rate").alias("quoted"),
                          F.lit(False).alias("asked"))
             .unionByName(days.select("currency_id", "day", F.lit(True).alias("asked")), allowMissingColumns=True)
             .where("currency_id is not null and day is not null")
             .groupBy("currency_id", "day").agg(F.max("quoted").alias("quoted"), F.max("asked").alias("asked")))
    known = F.last("quoted", ignorenulls=True).over(Window.partitionBy("currency_id").orderBy("day"))
    own = F.when(F.col("is_base"), F.struct(F.col("day").alias("rate_date"), F.lit(1.0).alias("rate")))
    return (marks.withColumn("known", known).where("asked")
            .join(base_currencies(dim_currency, base), "currency_id", "left")
            .withColumn("known", F.coalesce(own, "known")).where(F.col("known").isNotNull())
            .select("currency_id", "day", "known.rate_date", "known.rate"))


def convert_amounts(amounts: DataFrame, rates: DataFrame, dim_currency: DataFrame, base: str = "USD") -> DataFrame:
    """Add ``rate_date``, ``rate`` (units per base) and ``converted`` to rows of (currency_id, day, amount).

    Rows without a currency, a day or an earlier rate stay, with nulls.
    """
    return (amounts.join(rates_on(amounts, rates, dim_currency, base), ["currency_id", "day"], "left")
            .withColumn("converted", F.col("amount") / F.col("rate")))
