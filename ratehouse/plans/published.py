"""The star tables as tables of Spark's catalog, with facts bucketed by day.

Temporary views end with their session and say nothing about how rows lie on
disk.  Published tables can be read by plain SQL, and joins or groupings of
facts by day read matching buckets together instead of shuffling the facts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.analytics import MAJOR_CODES
from ratehouse.session import new_work_path


def publish_tables(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                   database: str | None = None, buckets: int | None = None) -> str:
    """Write the three tables into a new database of the catalog; returns its name.

    ``buckets`` defaults to the session's number of shuffle partitions, so that
    joins run as wide as they would after a shuffle.
    """
    spark = fact.sparkSession
    database = database or f"rates_{uuid.uuid4().hex[:12]}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{new_work_path(spark, 'published')}'")
    # Each task writes one bucket.  Facts without a day all belong to one bucket, so
    # they are dealt to tasks by their own id; a null in the key doesn't change its hash.
    undated = F.when(F.col("date_id").isNull(), F.col("fact_id"))
    (fact.repartition(buckets, F.col("date_id"), undated).write.format("parquet")
     .bucketBy(buckets, "date_id").sortBy("date_id").saveAsTable(f"`{database}`.fact_exchange_rate"))
    dim_date.write.format("parquet").saveAsTable(f"`{database}`.dim_date")
    dim_currency.write.format("parquet").saveAsTable(f"`{database}`.dim_currency")
    return database


MONTHLY_CROSS_RATES = """
WITH quoted AS (
  SELECT DISTINCT f.date_id, c.short_code AS code, f.rate
  FROM {database}.fact_exchange_rate f JOIN {database}.dim_currency c ON f.currency_id = c.currency_id
  WHERE f.rate > 0 AND array_contains(:codes, c.short_code)
)
SELECT trunc(d.date, 'month') AS month, b.code AS base_code, a.code AS currency_code, count(*) AS quotes,
       min(a.rate / b.rate) AS lowest, avg(a.rate / b.rate) AS average, max(a.rate / b.rate) AS highest
FROM quoted a JOIN quoted b ON a.date_id = b.date_id AND a.code <> b.code JOIN {database}.dim_date d ON a.date_id = d.date_id
GROUP BY 1, 2, 3
"""


def monthly_cross_rates(spark, database: str, codes: Sequence[str] = MAJOR_CODES) -> DataFrame:
    """Lowest, average and highest rate between any two of ``codes`` in each month, from published tables.

    Facts stored twice count once; null, zero and negative rates don't count.
    """
    return spark.sql(MONTHLY_CROSS_RATES.replace("{database}", f"`{database}`"), args={"codes": F.array(*map(F.lit, codes))})
