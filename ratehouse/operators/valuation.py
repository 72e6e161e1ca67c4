"""What amounts in foreign currencies are worth, and how much exchange rates move them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.columns import month_start
from ratehouse.functions.joins import broadcast_if_small
from ratehouse.operators.conversion import base_currencies, rates_on


def rates_by_currency(consolidated: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Consolidated rates as (currency_id, rate_date, rate), for every currency with exactly the quoted code."""
    codes = broadcast_if_small(dim_currency.select("currency_id", F.col("short_code").alias("currency_code")).distinct())
    return (consolidated.join(codes, "currency_code")
            .select("currency_id", F.col("date").alias("rate_date"), "rate"))


def _finite(amount: str):
    return F.abs(F.col(amount)) < float("inf")


def monthly_revaluation(amounts: DataFrame, rates: DataFrame, dim_currency: DataFrame, base: str = "USD") -> DataFrame:
    """The balance of each currency at every month's end, and what exchange rates did to its value.

    ``amounts`` (currency_id, day, amount) add up to balances; rows without a currency, a day or a
    finite amount don't count.  A currency has a row for each month with an amount or a rate, from its
    first amount on.  ``gain`` is the change in value that new amounts, taken at the rate of their
    own day, don't explain; the base never gains.  Values that need a missing rate are null.

    Amounts are summed per currency and day before they meet a rate.
    """
    daily = (amounts.where(_finite("amount") & F.col("currency_id").isNotNull() & F.col("day").isNotNull())
             .groupBy("currency_id", "day").agg(F.sum("amount").alias("amount")))
    quoted = rates.select("currency_id", month_start(F.col("rate_date")).alias("month")).distinct()
    of_currency = Window.partitionBy("currency_id").orderBy("month")
    months = (daily.select("currency_id", "day", month_start(F.col("day")).alias("month"), "amount")
              .unionByName(quoted, allowMissingColumns=True))
    ends = months.select("currency_id", F.last_day("month").alias("day")).distinct()
    known = rates_on(daily.select("currency_id", "day").unionByName(ends), rates, dim_currency, base)
    added = F.when(F.count("amount") == F.count("worth"), F.coalesce(F.sum("worth"), F.lit(0.0)))
    by_month = (months.join(known.select("currency_id", "day", "rate"), ["currency_id", "day"], "left")
                .withColumn("worth", F.col("amount") / F.col("rate"))
                .groupBy("currency_id", "month").agg(F.sum("amount").alias("amount"), added.alias("added"))
                .withColumn("balance", F.sum("amount").over(of_currency)).where(F.col("balance").isNotNull()))
    closing = known.select("currency_id", F.col("day").alias("end"), F.col("rate").alias("closing_rate"))
    return (by_month.withColumn("end", F.last_day("month")).join(closing, ["currency_id", "end"], "left")
            .join(base_currencies(dim_currency, base), "currency_id", "left")
            .withColumn("closing", F.col("balance") / F.col("closing_rate"))
            .withColumn("opening", F.when(F.row_number().over(of_currency) == 1, 0.0).otherwise(F.lag("closing").over(of_currency)))
            .withColumn("gain", F.when(F.col("is_base"), 0.0).otherwise(F.round(F.col("closing") - F.col("opening") - F.col("added"), 2)))
            .select("currency_id", "month", "balance", "opening", "added", "gain", "closing"))


def value_at_risk(holdings: DataFrame, rates: DataFrame, days: DataFrame, dim_currency: DataFrame,
                  horizon: int = 10, level: float = 0.99, base: str = "USD") -> DataFrame:
    """The loss over ``horizon`` days that the share ``level`` of past moves did not exceed, per portfolio.

    ``holdings``: (portfolio, currency_id, amount); rows without a finite amount or whose currency never
    had a rate are left out.  Each day of ``days`` (date) is a scenario: every value changes as its currency
    did over the ``horizon`` days before it, or not at all where the earlier rate is missing.
    The result has ``value``, ``scenarios`` and ``value_at_risk`` (null without scenarios).

    Holdings are summed per portfolio and currency first.  A currency moves a scenario only if it got a rate
    within the horizon, so just those days are compared, and a portfolio's other scenarios count as one
    row with no loss.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least one day")
    days = days.select("date").distinct()
    scenarios = days.count()
    latest = rates.groupBy("currency_id").agg(F.max_by("rate", "rate_date").alias("rate"))
    held = (holdings.where(_finite("amount")).groupBy("portfolio", "currency_id").agg(F.sum("amount").alias("amount"))
            .join(broadcast_if_small(latest), "currency_id", "left")
            .join(base_currencies(dim_currency, base), "currency_id", "left")
            .withColumn("value", F.col("amount") / F.when(F.col("is_base"), 1.0).otherwise(F.col("rate"))).where(F.col("value").isNotNull())
            .select("portfolio", "currency_id", "value"))
    touched = (rates.select("currency_id", F.explode(F.sequence("rate_date", F.date_add("rate_date", horizon - 1))).alias("date"))
               .join(broadcast_if_small(days), "date", "left_semi").distinct())
    asked = touched.select("currency_id", F.explode(F.array("date", F.date_sub("date", horizon))).alias("day"))
    known = rates_on(asked, rates, dim_currency, base).select("currency_id", "day", "rate")
    now = known.select("currency_id", F.col("day").alias("date"), F.col("rate").alias("now"))
    before = known.select("currency_id", F.date_add("day", horizon).alias("date"), F.col("rate").alias("before"))
    moves = (touched.join(now, ["currency_id", "date"]).join(before, ["currency_id", "date"])
             .select("currency_id", "date", (1 - F.col("before") / F.col("now")).alias("lost")))
    losses = (moves.join(broadcast_if_small(held), "currency_id").groupBy("portfolio", "date")
              .agg(F.sum(F.col("value") * F.col("lost")).alias("loss"))
              .select("portfolio", "loss", F.lit(1).cast("long").alias("n")))
    values = held.groupBy("portfolio").agg(F.sum("value").alias("value")).withColumn("loss", F.lit(0.0))
    of_portfolio = Window.partitionBy("portfolio")
    unmoved = scenarios - F.coalesce(F.sum("n").over(of_portfolio), F.lit(0))
    share = F.try_divide(F.sum("count").over(of_portfolio.orderBy("loss")), F.lit(scenarios))
    return (losses.unionByName(values, allowMissingColumns=True)
            .withColumn("count", F.coalesce("n", unmoved)).withColumn("share", share)
            .groupBy("portfolio")
            .agg(F.max("value").alias("value"), F.lit(scenarios).cast("long").alias("scenarios"),
                 F.min(F.when(F.col("share") >= level, F.col("loss"))).alias("value_at_risk")))
