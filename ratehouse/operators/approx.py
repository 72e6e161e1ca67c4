"""Approximate summaries and reproducible sampling.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) with
accuracy 10,000, i.e. rank error at most 0.01% of the group, well inside a
1% bound; distinct counts use HyperLogLog++ at 2% relative standard
deviation, so 5% relative error holds with about 98% probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.columns import hours_after_midnight, month_start
from ratehouse.functions.joins import broadcast_if_small

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.02


def approx_rate_quantiles(fact: DataFrame, dim_currency: DataFrame) -> DataFrame:
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    grouped = (fact.where(F.col("rate").isNotNull()).select("currency_id", "rate")
               .join(broadcast_if_small(dim_currency.select("currency_id", "short_code")), "currency_id")
               .groupBy(F.col("short_code").alias("currency_code"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("rate", qs, QUANTILE_ACCURACY).alias("q")))
    return grouped.select("currency_code", "n", *[F.col("q")[i].alias(name) for i, name in
                                                   enumerate(["p01", "p25", "p50", "p75", "p99"])])


def approx_distinct_codes(quotes: DataFrame) -> DataFrame:
    return (quotes.groupBy("requested_base", month_start(F.col("date")).alias("month"))
            .agg(F.approx_count_distinct("currency_code", DISTINCT_RSD).alias("codes")))


def approx_latency_percentiles(landed: DataFrame) -> DataFrame:
    lags = (landed.select("snapshot_id", "requested_base", "requested_date", "fetched_at")
            .dropDuplicates(["snapshot_id"])
            .withColumn("lag_hours", hours_after_midnight(F.col("fetched_at"), F.col("requested_date"))))
    return (lags.groupBy("requested_base")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.percentile_approx("lag_hours", [0.5, 0.99], QUANTILE_ACCURACY).alias("q"))
            .select("requested_base", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def sampled_rate_audit(fact: DataFrame, dim_currency: DataFrame, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Keep each fact independently with probability ``fraction``, reproducibly.

    The draw is a hash of the seed, the row's values and the number of the row
    among its exact copies, so it does not depend on partitioning or task
    retries (``DataFrame.sample`` does) and copies are drawn one by one.
    """
    values = ["fact_id", "date_id", "currency_id", "rate", "base_currency", "timestamp"]
    fact = fact.withColumn("copy", F.row_number().over(Window.partitionBy(*values).orderBy("fact_id")))
    draw = F.pmod(F.xxhash64(F.lit(seed), *values, "short_code", "copy"), F.lit(1_000_000_007))
    return (fact.join(broadcast_if_small(dim_currency.select("currency_id", "short_code")), "currency_id")
            .where(draw < F.lit(int(fraction * 1_000_000_007)))
            .select("fact_id", "date_id", F.col("short_code").alias("currency_code"), "rate"))
