"""Clustered facts: the same rows, in files that most questions can skip."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.plans.clustering import BITS, cluster_facts, facts_of, z_order
from ratehouse.sources.warehouse import Warehouse


def test_bits_take_turns(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(2**BITS), rng.randrange(2**BITS)) for _ in range(50)] + [(0, 0), (2**BITS - 1, 2**BITS - 1)]
    got = spark.createDataFrame(rows, "a long, b int").select("a", "b", z_order(F.col("a"), F.col("b")).alias("z")).collect()
    assert [r["z"] for r in got] == [int("".join(x + y for x, y in zip(f"{r['a']:016b}", f"{r['b']:016b}")), 2) for r in got]


def test_clustered_facts_skip_row_groups(spark):
    warehouse = Warehouse.empty(spark)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=k) for k in range(640)]
    warehouse.append("dim_date", spark.createDataFrame([(k + 1, d, d.year, d.month, d.day) for k, d in enumerate(days)], schemas.DIM_DATE))
    warehouse.append("dim_currency", spark.range(160).select(F.col("id").alias("currency_id"), F.format_string("C%03d", "id").alias("short_code")))
    facts = spark.range(640 * 160).select(F.col("id").alias("fact_id"), (F.floor(F.col("id") / 160) + 1).alias("date_id"), (F.col("id") % 160).alias("currency_id"),
                                          F.rand(3).alias("rate"), F.lit("USD").alias("base_currency"), F.lit(0).alias("timestamp"))
    odd = spark.createDataFrame([(-1, None, 3, None, None, 0), (-1, None, 3, None, None, 0), (-2, 10**9, 5, 1.0, "USD", 0)], schemas.FACT_EXCHANGE_RATE)
    warehouse.append("fact_exchange_rate", facts)
    before = warehouse.table("fact_exchange_rate").collect()
    cluster_facts(warehouse, rows_per_file=1600)
    assert sorted(warehouse.table("fact_exchange_rate").collect()) == sorted(before)

    groups = [g for f in glob.glob(warehouse.path("fact_exchange_rate").removeprefix("file:") + "/*.parquet")
              for meta in [pq.ParquetFile(f).metadata] for g in map(meta.row_group, range(meta.num_row_groups))]

    def read_share(column, value):
        at = schemas.FACT_EXCHANGE_RATE.fieldNames().index(column)
        stats = [g.column(at).statistics for g in groups]
        return sum(s.min <= value <= s.max for s in stats) / len(stats)

    assert len(groups) > 40
    assert all(read_share("currency_id", c) < 0.25 for c in range(0, 160, 7)) and all(read_share("date_id", d) < 0.25 for d in range(1, 641, 13))

    one = facts_of(warehouse, ["C007"], days[10], days[12])
    assert sorted(r["fact_id"] for r in one.collect()) == [10 * 160 + 7, 11 * 160 + 7, 12 * 160 + 7]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = facts_of(warehouse, ["C007"], days[10], days[12])._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(currency_id,7)" in plan and "GreaterThanOrEqual(date_id,11)" in plan
    assert facts_of(warehouse, ["none"]).count() == facts_of(warehouse, last=dt.date(2000, 1, 1)).count() == 0
    warehouse.append("fact_exchange_rate", odd)
    cluster_facts(warehouse)
    assert warehouse.table("fact_exchange_rate").count() == len(before) + 3
    assert facts_of(warehouse).count() == len(before) + 3
