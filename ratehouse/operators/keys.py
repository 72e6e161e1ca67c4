"""Dense surrogate keys without a global sort of the facts.

``monotonically_increasing_id`` leaves gaps and a global ``row_number`` pulls
every row into one partition.  Keys here are numbered within each day (a
bounded group: one row per quoted currency) and shifted by a running total of
the earlier days' counts, which is a window over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_dates(dates: DataFrame, offset: int, column: str = "date") -> DataFrame:
    """``date_id = offset + 1, 2, ...`` in date order over distinct dates.

    The window has no partition, but its input is one row per calendar day
    of one load, so it stays small however many facts the days carry.
    """
    in_order = Window.orderBy(column)
    return dates.select(column).distinct() \
        .withColumn("date_id", (F.lit(offset) + F.row_number().over(in_order)).cast("long"))


def number_rows_by_day(rows: DataFrame, offset: int, day: str, order: list[str],
                       key: str = "fact_id") -> DataFrame:
    """``key = offset + 1, 2, ...`` ordered by ``(day, *order)``, dense over all rows."""
    counts = rows.groupBy(day).agg(F.count(F.lit(1)).alias("day_rows"))
    before = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("day_start",
                               F.coalesce(F.sum("day_rows").over(before), F.lit(0)).cast("long")) \
        .drop("day_rows")
    within = Window.partitionBy(day).orderBy(*order)
    return (rows.join(F.broadcast(starts), day)
            .withColumn(key, (F.lit(offset) + F.col("day_start")
                              + F.row_number().over(within)).cast("long"))
            .drop("day_start"))
