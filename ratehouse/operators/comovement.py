"""How currencies move together: pairwise correlation, common factors and clusters.

Pairwise correlation over common days needs, for each pair (a, b), sums over
the days both are quoted: count, sum and sum of squares of each side, and the
cross product.  Currencies are dealt to blocks of bounded size, and each pair of
blocks multiplies its two (days x currencies) matrices year by year, each in a group
of its own; the years' sums are then added up.  No step emits currency pairs per day,
and no group holds more than one year of two blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CURRENCIES = 256

_PAIR_SCHEMA = ("currency_a long, currency_b long, n double, sa double, sb double, "
                "saa double, sbb double, sab double")


def _block_sums(points: pd.DataFrame) -> pd.DataFrame:
    """Sums of all pairs between the two blocks of one group (or within its single block)."""
    day, row = np.unique(points["date"].to_numpy(), return_inverse=True)
    sides = []
    first, second = points["i"].iloc[0], points["j"].iloc[0]
    for block in (first, second):
        own = (points["block"] == block).to_numpy()
        ids, col = np.unique(points["currency_id"].to_numpy()[own], return_inverse=True)
        x, m = np.zeros((len(day), len(ids))), np.zeros((len(day), len(ids)))
        x[row[own], col], m[row[own], col] = points["log_return"].to_numpy()[own], 1.0
        sides.append((ids, x, m))
    (ids_a, xa, ma), (ids_b, xb, mb) = sides
    sums = [ma.T @ mb, xa.T @ mb, ma.T @ xb, (xa * xa).T @ mb, ma.T @ (xb * xb), xa.T @ xb]
    keep = sums[0] > 0
    if first == second:
        keep &= ids_a[:, None] < ids_b[None, :]
    a, b = np.nonzero(keep)
    n, sa, sb, saa, sbb, sab = (s[a, b] for s in sums)
    low = ids_a[a] < ids_b[b]
    return pd.DataFrame({
        "currency_a": np.minimum(ids_a[a], ids_b[b]), "currency_b": np.maximum(ids_a[a], ids_b[b]), "n": n,
        "sa": np.where(low, sa, sb), "sb": np.where(low, sb, sa),
        "saa": np.where(low, saa, sbb), "sbb": np.where(low, sbb, saa), "sab": sab})


def pair_sums(returns: DataFrame) -> DataFrame:
    """Per pair a < b: sums over common days of 1, x_a, x_b, x_a^2, x_b^2, x_a*x_b."""
    blocks = returns.select("currency_id").distinct().count() // BLOCK_CURRENCIES + 1
    rows = returns.where(F.abs("log_return") < float("inf")).select(
        "date", F.col("currency_id").cast("long").alias("currency_id"), "log_return",
        F.pmod(F.xxhash64("currency_id"), F.lit(blocks)).alias("block"))
    pairs = (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other"))
    yearly = pairs.groupBy("i", "j", F.year("date")).applyInPandas(_block_sums, _PAIR_SCHEMA)
    return (yearly.groupBy("currency_a", "currency_b")
            .agg(*[F.sum(name).alias(name) for name in ("n", "sa", "sb", "saa", "sbb", "sab")]))


def rate_correlation(returns: DataFrame, min_common: int = 30) -> DataFrame:
    """Pearson correlation of log returns per currency pair over their common days."""
    s = pair_sums(returns)
    n = F.col("n")
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    return (s.where((n >= min_common) & (var_a > 1e-300) & (var_b > 1e-300))
            .select("currency_a", "currency_b", n.cast("long").alias("common"),
                    (cov / F.sqrt(var_a * var_b)).alias("correlation")))
