"""Per-currency rate series: log returns, rolling volatility, movers, stale runs, outliers.

A series holds one point per (currency, day): the fact with the greatest
fact_id among usable ones.  It is built with a grouped aggregation (partial
aggregation first, so a currency holding a third of all facts does not land
in one task), after which every window runs over at most one row per
calendar day per currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small

VOLATILITY_WINDOW = 30


def rate_series(fact: DataFrame, dim_date: DataFrame, positive_only: bool = True) -> DataFrame:
    """(currency_id, date, rate): one point per currency and day, greatest fact_id wins."""
    usable = F.col("rate").isNotNull() & ((F.col("rate") > 0) if positive_only else F.lit(True))
    return (fact.where(usable & F.col("currency_id").isNotNull())
            .select("fact_id", "date_id", "currency_id", "rate")
            .join(broadcast_if_small(dim_date.select("date_id", "date")), "date_id")
            .groupBy("currency_id", "date")
            .agg(F.max_by("rate", "fact_id").alias("rate")))


def daily_log_returns(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """ln(rate / previous rate) between consecutive usable points of each currency."""
    step = Window.partitionBy("currency_id").orderBy("date")
    returns = (rate_series(fact, dim_date)
               .withColumn("prev_date", F.lag("date").over(step))
               .withColumn("prev_rate", F.lag("rate").over(step))
               .where(F.col("prev_date").isNotNull())
               .withColumn("log_return", F.log(F.col("rate") / F.col("prev_rate"))))
    codes = broadcast_if_small(dim_currency.select("currency_id", "short_code")
                               .dropDuplicates(["currency_id"]))
    return (returns.join(codes, "currency_id", "left")
            .select("currency_id", F.col("short_code").alias("currency_code"), "date",
                    "prev_date", "log_return"))


def rolling_volatility(returns: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Sample standard deviation of each return and up to ``window - 1`` before it."""
    rows = Window.partitionBy("currency_id").orderBy("date").rowsBetween(-(window - 1), 0)
    n = F.count("log_return").over(rows)
    return returns.select("currency_id", "date", n.cast("int").alias("n"),
                          F.when(n >= 2, F.stddev_samp("log_return").over(rows)).alias("volatility"))


def top_daily_movers(returns: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the ``k`` largest absolute log returns (ties by currency_id)."""
    order = Window.partitionBy("date").orderBy(F.desc(F.abs("log_return")), "currency_id")
    return (returns.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("date", "rank", "currency_id", "currency_code", "log_return"))


def stale_rates(fact: DataFrame, dim_date: DataFrame, min_points: int = 5) -> DataFrame:
    """Maximal runs of consecutive points with exactly the same rate, at least ``min_points`` long."""
    step = Window.partitionBy("currency_id").orderBy("date")
    upto = step.rowsBetween(Window.unboundedPreceding, 0)
    series = rate_series(fact, dim_date, positive_only=False)
    changed = F.when(F.lag("rate").over(step).eqNullSafe(F.col("rate")), 0).otherwise(1)
    runs = (series.withColumn("changed", changed)
            .withColumn("run", F.sum("changed").over(upto)))
    return (runs.groupBy("currency_id", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("points"), F.first("rate").alias("rate"))
            .where(F.col("points") >= min_points)
            .select("currency_id", "start_date", "end_date", "points", "rate"))


def rate_outliers(returns: DataFrame, z: float = 6.0,
                  window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Returns larger than ``z`` times the volatility of the window ending one row earlier."""
    prior = Window.partitionBy("currency_id").orderBy("date").rowsBetween(-window, -1)
    n = F.count("log_return").over(prior)
    scored = returns.withColumn("prior_volatility",
                                F.when(n >= 2, F.stddev_samp("log_return").over(prior)))
    return (scored.where(F.col("prior_volatility").isNotNull() & (F.col("prior_volatility") > 0)
                         & (F.abs("log_return") > z * F.col("prior_volatility")))
            .select("currency_id", "date", "log_return", "prior_volatility",
                    (F.abs("log_return") / F.col("prior_volatility")).alias("score")))
