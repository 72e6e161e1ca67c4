"""What the snapshots of one base quote that those of another do not, from stored sketches.

A Theta sketch stands for a set of any size in bounded space, and sketches can be
united, intersected and subtracted after the quotes themselves are gone.  One pair of
sketches is kept per base and month: of the codes, and of the single quotes (a code on
a day).  Up to 2**14 members results are exact; beyond that the error is about 1 % of
the union of both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.columns import month_start

SKETCH_BITS = 14


def quote_sketches(quotes: DataFrame) -> DataFrame:
    """One row per (base, month): ``codes`` and ``quotes`` as sketches.  Quotes without a day or code are left out."""
    return (quotes.where("date is not null and currency_code is not null")
            .groupBy(F.col("requested_base").alias("base"), month_start(F.col("date")).alias("month"))
            .agg(F.theta_sketch_agg("currency_code", SKETCH_BITS).alias("codes"),
                 F.theta_sketch_agg(F.concat_ws("@", "date", "currency_code"), SKETCH_BITS).alias("quotes")))


def yearly_overlap(sketches: DataFrame, reference: str = "USD") -> DataFrame:
    """Per base and year, how much it quotes and how much of that the reference base lacks.

    A year in which the reference base has no quotes counts everything as lacking.
    """
    kinds = ("codes", "quotes")
    years = (sketches.groupBy("base", F.year("month").alias("year"))
             .agg(*[F.theta_union_agg(kind, SKETCH_BITS).alias(kind) for kind in kinds]))
    # One row per year.
    known = F.broadcast(years.where(F.col("base") == reference).select("year", *[F.col(k).alias(f"known_{k}") for k in kinds]))
    size = F.theta_sketch_estimate
    counts = [c for k in kinds for c in (
        size(k).alias(k),
        F.coalesce(size(F.theta_difference(k, f"known_{k}")), size(k)).alias(f"new_{k}"))]
    return years.where(F.col("base") != reference).join(known, "year", "left").select("base", "year", *counts)
