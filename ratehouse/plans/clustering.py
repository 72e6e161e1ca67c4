"""Keep facts clustered by currency and date, so that a question about either reads few row groups.

Facts are sorted along a Z-order curve: the bits of both keys take turns in one sort
key, so each file covers a small range of currencies and of dates at once.  Parquet's
own statistics then let a scan skip the other files and row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.sources.warehouse import Warehouse

CLUSTERED_BY = ("currency_id", "date_id")
# Bits of each key in the sort key: more parts than a table will ever have files.
BITS = 16


def z_order(*places: Column) -> Column:
    """One number from the interleaved lowest ``BITS`` bits of whole numbers; the first column's bits come first."""
    n = len(places)
    bits = [F.shiftleft(F.shiftright(place.cast("long"), i).bitwiseAND(F.lit(1).cast("long")), i * n + n - 1 - k)
            for i in range(BITS) for k, place in enumerate(places)]
    return reduce(Column.bitwiseOR, bits)


def clustered(rows: DataFrame, keys: Collection[str] = CLUSTERED_BY, rows_per_file: int = 5_000_000) -> DataFrame:
    """``rows`` in files of up to about ``rows_per_file`` if they are spread evenly, ready to be written, sorted along the curve of their ``keys``.

    Keys are whole numbers.  Each is stretched over all bits first, so that a key with few
    values separates files as well as one with many.  Null keys come first.
    """
    ends = rows.agg(F.count("*"), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    places = []
    for k, low, high in zip(keys, ends[1::2], ends[2::2]):
        share = (F.col(k) - F.lit(low or 0)).cast("double") / F.lit(float(max((high or 0) - (low or 0), 1)))
        places.append(F.coalesce(F.floor(share * (2**BITS - 1)), F.lit(0)))
    # Every file is one cell of the curve: halving each key as often gives enough of them.
    halvings, n = 0, len(places)
    while ends[0] > rows_per_file << halvings * n and halvings < BITS:
        halvings += 1
    cell = F.shiftright("__z", (BITS - halvings) * n).cast("int")
    return (rows.withColumn("__z", z_order(*places)).repartitionById(1 << halvings * n, cell)
            .sortWithinPartitions("__z", *keys).drop("__z"))


def cluster_facts(warehouse: Warehouse, rows_per_file: int = 5_000_000) -> None:
    """Rewrite the stored facts clustered by currency and date; no row changes.

    To be run now and then: loads append their days in files of their own, which
    this merges into the order.
    """
    warehouse.replace("fact_exchange_rate", warehouse.table("fact_exchange_rate"),
                      lambda facts: clustered(facts, rows_per_file=rows_per_file))


def facts_of(warehouse: Warehouse, codes: Collection[str] | None = None,
             first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Stored facts of some currency codes and of the days from ``first`` to ``last``; null bounds are open.

    Their ids are looked up in the dimensions first and reach the Parquet scan as
    plain values, which row groups can be skipped by; a join would read them all.
    """
    facts = warehouse.table("fact_exchange_rate")
    if codes is not None:
        known = warehouse.table("dim_currency").where(F.col("short_code").isin(*codes)).select("currency_id").distinct()
        facts = facts.where(F.col("currency_id").isin(*[r[0] for r in known.collect()]))
    if first is not None or last is not None:
        days = warehouse.table("dim_date")
        days = days if first is None else days.where(F.col("date") >= F.lit(first))
        days = days if last is None else days.where(F.col("date") <= F.lit(last))
        # At most one id for each day of the calendar; the ends alone serve to skip row groups.
        ends = days.agg(F.min("date_id"), F.max("date_id")).first()
        facts = facts.where(F.col("date_id").between(F.lit(ends[0]), F.lit(ends[1]))).join(
            F.broadcast(days.select("date_id").distinct()), "date_id", "left_semi")
    return facts.select(*warehouse.schema_of("fact_exchange_rate").fieldNames())
