"""Conversion graphs from landed quotes of several bases.

Each loaded snapshot gives edges base -> code (weight = rate, units of code
per unit of base) and code -> base (weight 1 / rate).  Paths are expanded
breadth-first, keeping only the best value per node between hops: those of one
day with a join per hop, round trips of all days side by side, day by day.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.session import work_dir


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared work folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def edges(quotes: DataFrame) -> DataFrame:
    """(date, src, dst, weight) from loaded quotes with positive rates; repeats keep the best."""
    good = (quotes.where((F.col("status") == "loaded") & F.col("rate").isNotNull() & (F.col("rate") > 0))
            .select("date", F.col("requested_base").alias("b"), F.col("currency_code").alias("c"), "rate"))
    fwd = good.select("date", F.col("b").alias("src"), F.col("c").alias("dst"), F.col("rate").alias("weight"))
    back = good.select("date", F.col("c").alias("src"), F.col("b").alias("dst"),
                       (1.0 / F.col("rate")).alias("weight"))
    return (fwd.unionByName(back)
            .groupBy("date", "src", "dst").agg(F.max("weight").alias("weight")))


def conversion_paths(quotes: DataFrame, day, start: str = "USD") -> DataFrame:
    """Fewest conversions from ``start`` to each reachable code on ``day``, best product among them."""
    spark = quotes.sparkSession
    e = _materialize(edges(quotes.where(F.col("date") == F.lit(day))).drop("date"))
    reached = spark.createDataFrame([(start, 0, 1.0)], "currency_code string, hops int, rate double")
    frontier = reached
    for hop in itertools.count(1):
        step = (frontier.join(e, frontier.currency_code == e.src)
                .groupBy(F.col("dst").alias("currency_code"))
                .agg(F.max(F.col("rate") * F.col("weight")).alias("rate"))
                .join(reached.select("currency_code"), "currency_code", "left_anti")
                .select("currency_code", F.lit(hop).alias("hops"), "rate"))
        step = _materialize(step)
        if step.limit(1).count() == 0:
            break
        reached = _materialize(reached.unionByName(step))
        frontier = step
    return reached


def arbitrage_cycles(quotes: DataFrame, start: str = "USD", max_hops: int = 4,
                     threshold: float = 1e-6) -> DataFrame:
    """Days whose best closed walk from ``start`` (at most ``max_hops`` edges) returns more than it began.

    Walks never leave their day, and a day has at most one rate per base and currency,
    so each day's graph is walked in one place.
    """

    def best_return(day: pd.DataFrame) -> pd.DataFrame:
        count = len(day)
        nodes, names = pd.factorize(np.concatenate([day["b"], day["c"], [start]]))
        base, code, home = nodes[:count], nodes[count:-1], nodes[-1]
        src, dst = np.concatenate([base, code]), np.concatenate([code, base])
        with np.errstate(over="ignore", divide="ignore"):
            weight = np.concatenate([day["rate"], 1.0 / day["rate"]])
            value, best = np.zeros(len(names)), 1.0
            value[home] = 1.0
            for _ in range(max_hops):
                walks = np.flatnonzero(value[src] > 0)
                reached = np.zeros(len(names))
                np.maximum.at(reached, dst[walks], value[src[walks]] * weight[walks])
                value, best = reached, max(best, reached[home])
        return pd.DataFrame({"date": day["date"].iloc[:1], "best_return": [best]})

    good = (quotes.where((F.col("status") == "loaded") & F.col("rate").isNotNull() & (F.col("rate") > 0))
            .select("date", F.col("requested_base").alias("b"), F.col("currency_code").alias("c"), "rate"))
    return (good.groupBy("date").applyInPandas(best_return, "date date, best_return double")
            .where(F.col("best_return") > 1 + threshold))
