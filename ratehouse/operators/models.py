"""Models over the rate series: next-day forecast, anomaly scores, return factors, clusters.

Fitting runs as Spark aggregations and windows; only single sums reach the
driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.operators.series import rate_series
from ratehouse.session import staged


def rate_forecast(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                  lookback: int = 30, z: float = 1.96) -> DataFrame:
    """Next-day forecast per currency: last rate times exp(mean recent log return).

    Drift and volatility come from the last ``lookback`` log returns; the
    band is ``z`` volatilities either side in log space.
    """
    step = Window.partitionBy("currency_id").orderBy("date")
    recent = step.rowsBetween(-(lookback - 1), 0)
    series = (rate_series(fact, dim_date)
              .withColumn("log_return", F.log(F.col("rate") / F.lag("rate").over(step)))
              .withColumn("drift", F.avg("log_return").over(recent))
              .withColumn("volatility", F.stddev_samp("log_return").over(recent))
              .withColumn("points", F.count(F.lit(1)).over(step.rowsBetween(Window.unboundedPreceding, 0))))
    last = (series.groupBy("currency_id")
            .agg(F.max_by(F.struct("date", "rate", "drift", "volatility", "points"), "date").alias("p"))
            .select("currency_id", "p.*"))
    drift = F.coalesce("drift", F.lit(0.0))
    vol = F.coalesce("volatility", F.lit(0.0))
    codes = broadcast_if_small(dim_currency.select("currency_id", "short_code").dropDuplicates(["currency_id"]))
    return (last.join(codes, "currency_id", "left")
            .select("currency_id", F.col("short_code").alias("currency_code"),
                    F.col("date").alias("last_date"), F.col("rate").alias("last_rate"),
                    F.date_add("date", 1).alias("forecast_date"),
                    (F.col("rate") * F.exp(drift)).alias("forecast_rate"),
                    (F.col("rate") * F.exp(drift - z * vol)).alias("lower"),
                    (F.col("rate") * F.exp(drift + z * vol)).alias("upper"),
                    drift.alias("drift"), vol.alias("volatility"),
                    F.col("points").cast("long").alias("points")))


def rate_anomaly_model(returns: DataFrame, train_days: int = 365 * 3,
                       threshold: float = 4.0) -> DataFrame:
    """Fit each currency's return mean and spread on older days, score newer returns.

    The split is by time: returns up to the last ``train_days`` before the
    greatest return date train the model; later returns are scored as
    ``z = (r - mean) / std`` and flagged when ``|z| > threshold``.  A currency
    without a usable spread of its own is scored by the one fitted to all
    currencies together.
    """
    last = returns.agg(F.max("date")).first()[0]
    cutoff = F.date_sub(F.lit(last).cast("date"), train_days)
    stats = (F.avg("log_return").alias("mean"), F.stddev_samp("log_return").alias("std"),
             F.count(F.lit(1)).alias("train_points"))
    train = returns.where(F.col("date") <= cutoff)
    pooled = train.agg(*stats).first()
    model = train.groupBy("currency_id").agg(*stats)
    fitted = F.coalesce(F.col("std") > 0, F.lit(False))
    scored = (returns.where(F.col("date") > cutoff)
              .join(model, "currency_id", "left")
              .withColumn("mean", F.when(fitted, F.col("mean")).otherwise(F.lit(pooled.mean).cast("double")))
              .withColumn("std", F.when(fitted, F.col("std")).otherwise(F.lit(pooled.std).cast("double")))
              .withColumn("train_points", F.coalesce("train_points", F.lit(0)))
              .withColumn("z", F.try_divide(F.col("log_return") - F.col("mean"), "std")))
    return scored.select("currency_id", "currency_code", "date", "log_return", "mean", "std",
                         "train_points", "z", (F.abs("z") > threshold).alias("anomalous"))


def return_factors(returns: DataFrame, k: int = 3, iterations: int = 8) -> DataFrame:
    """Principal factors of standardised returns: loadings and explained share.

    Factors are found one after another by alternating least squares over the
    returns that exist: each day's factor value from the loadings, then each
    currency's loading from the days' values.  Both steps are grouped sums, so
    no matrix of currencies is ever built, and currencies with few common days
    still get a loading.  A currency whose returns never vary has loading 0.
    """
    stats = returns.groupBy("currency_id").agg(F.avg("log_return").alias("m"), F.stddev_pop("log_return").alias("s"))
    z = F.when(F.col("s") > 0, (F.col("log_return") - F.col("m")) / F.col("s")).otherwise(0.0)
    rest = staged(returns.join(stats, "currency_id").select("date", "currency_id", z.alias("z")), "factor-returns")
    total = rest.agg(F.sum(F.col("z") * F.col("z"))).first()[0] or 0.0
    out = []
    for factor in range(1, k + 1):
        start = 1 + F.pmod(F.xxhash64("currency_id", F.lit(factor)), F.lit(1000)) / 1000
        loadings = staged(rest.select("currency_id").distinct().withColumn("loading", start), "loadings")
        for _ in range(iterations):
            values = (rest.join(loadings, "currency_id").groupBy("date")
                      .agg(F.try_divide(F.sum(F.col("z") * F.col("loading")), F.sum(F.col("loading") ** 2)).alias("value")))
            raw = staged(rest.join(values, "date").groupBy("currency_id").agg(
                F.coalesce(F.try_divide(F.sum(F.col("z") * F.col("value")), F.sum(F.col("value") ** 2)), F.lit(0.0))
                .alias("loading")), "loadings")
            norm, most = raw.agg(F.sqrt(F.sum(F.col("loading") ** 2)), F.max_by("loading", F.abs("loading"))).first()
            scale = (1.0 if (most or 0) >= 0 else -1.0) / norm if norm else 0.0
            loadings = raw.select("currency_id", (F.col("loading") * F.lit(scale)).alias("loading"))
        values = (rest.join(loadings, "currency_id").groupBy("date")
                  .agg(F.coalesce(F.try_divide(F.sum(F.col("z") * F.col("loading")), F.sum(F.col("loading") ** 2)),
                                  F.lit(0.0)).alias("value")))
        before = rest.agg(F.sum(F.col("z") * F.col("z"))).first()[0] or 0.0
        rest = staged(rest.join(loadings, "currency_id").join(values, "date")
                     .select("date", "currency_id", (F.col("z") - F.col("loading") * F.col("value")).alias("z")),
                     "factor-returns")
        after = rest.agg(F.sum(F.col("z") * F.col("z"))).first()[0] or 0.0
        out.append(loadings.select(F.lit(factor).alias("factor"), "currency_id", "loading",
                                   F.lit((before - after) / total if total else 0.0).alias("explained")))
    return reduce(DataFrame.unionByName, out)


def currency_clusters(returns: DataFrame, dim_currency: DataFrame, clusters: int = 5,
                      factors: int = 3, seed: int = 7) -> DataFrame:
    """Group currencies by their loadings on the main return factors (k-means)."""
    loadings = return_factors(returns, k=factors)
    vectors = (loadings.groupBy("currency_id")
               .agg(F.sort_array(F.collect_list(F.struct("factor", "loading"))).alias("l")))
    features = vectors.select("currency_id",
                              array_to_vector(F.transform("l", lambda x: x["loading"])).alias("features"))
    n = features.count()
    if n == 0:
        return returns.sparkSession.createDataFrame([], "currency_id long, currency_code string, cluster int")
    model = KMeans(k=min(clusters, n), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    codes = broadcast_if_small(dim_currency.select("currency_id", "short_code").dropDuplicates(["currency_id"]))
    return (model.transform(features).join(codes, "currency_id", "left")
            .select("currency_id", F.col("short_code").alias("currency_code"),
                    F.col("cluster").cast("int")))
