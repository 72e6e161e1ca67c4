"""Integrity rules of the warehouse, reported as data.

Parquet enforces neither primary keys, uniqueness, NOT NULL nor foreign keys,
so each rule is a job that returns its violations; loads gate their writes on
the violations of the rows they are about to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.columns import day_text
from ratehouse.functions.joins import broadcast_if_small

PRIMARY_KEYS = (("dim_currency", "currency_id"), ("dim_date", "date_id"),
                ("fact_exchange_rate", "fact_id"))
# Bits that a bitmap may spend on each id; an id of its own takes 64.
MAX_ID_SPREAD = 64
UNIQUE_COLUMNS = (("dim_currency", "short_code"), ("dim_date", "date"))


class IntegrityError(ValueError):
    """Raised when rows about to be written would break a warehouse rule."""


def _excess(df: DataFrame, column: str, count_nulls: bool) -> DataFrame:
    """Rows beyond the first per repeated non-null value, plus (optionally) null rows."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    excess = F.when(F.col(column).isNull(), F.col("n") if count_nulls else F.lit(0)) \
        .otherwise(F.col("n") - 1)
    return per_value.agg(F.coalesce(F.sum(excess), F.lit(0)).cast("long").alias("violations"))


def _excess_ids(df: DataFrame, column: str) -> DataFrame:
    """Null rows, and rows beyond the first per repeated value, of a column of numbers given out in order.

    Distinct ids are counted in bitmaps of 32,768 ids each, so the shuffle moves about
    one bit an id instead of every id.  Ids too scattered for that are grouped by value.
    """
    ids = df.agg(F.count(column).alias("n"), F.min(column).alias("first"), F.max(column).alias("last")).first()
    if ids.n and ids.last - ids.first > MAX_ID_SPREAD * ids.n:
        return _excess(df, column, True)
    # Nulls form a group of their own with an empty bitmap.
    return (df.groupBy(F.bitmap_bucket_number(column).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(column))).alias("distinct_ids"))
            .agg(F.coalesce(F.sum(F.col("n") - F.col("distinct_ids")), F.lit(0)).cast("long").alias("violations")))


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = broadcast_if_small(parent.select(F.col(parent_column).alias(column)).distinct())
    return (child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias("violations")))


def integrity_violations(dim_currency: DataFrame, dim_date: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """Violation count per (table_name, rule): always nine rows."""
    tables = {"dim_currency": dim_currency, "dim_date": dim_date, "fact_exchange_rate": fact}
    parts = []
    for table, key in PRIMARY_KEYS:
        count = _excess_ids(fact.select(key), key) if key == "fact_id" else _excess(tables[table].select(key), key, True)
        parts.append(count
                     .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                             "violations"))
    for table, column in UNIQUE_COLUMNS:
        parts.append(_excess(tables[table].select(column), column, False)
                     .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                             "violations"))
    for column in ("date_id", "currency_id"):
        parts.append(fact.where(F.col(column).isNull()).agg(F.count(F.lit(1)).cast("long")
                                                             .alias("violations"))
                     .select(F.lit("fact_exchange_rate").alias("table_name"),
                             F.lit(f"not_null_{column}").alias("rule"), "violations"))
    for column, parent in (("date_id", dim_date), ("currency_id", dim_currency)):
        parts.append(_orphans(fact, column, parent, column)
                     .select(F.lit("fact_exchange_rate").alias("table_name"),
                             F.lit(f"foreign_key_{column}").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(dim_currency: DataFrame, dim_date: DataFrame,
                           fact: DataFrame) -> DataFrame:
    """Each primary-key value held by several rows, and one row for all nulls."""
    tables = {"dim_currency": dim_currency, "dim_date": dim_date, "fact_exchange_rate": fact}
    out = None
    for table, key in PRIMARY_KEYS:
        part = (tables[table].groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("key_value").isNull() | (F.col("rows") > 1))
                .select(F.lit(table).alias("table_name"), F.col("key_value").cast("long"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def unique_violations(dim_currency: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each non-null short code or date held by more than one dimension row, with their ids."""
    codes = (dim_currency.where(F.col("short_code").isNotNull())
             .groupBy(F.col("short_code").alias("value"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.sort_array(F.collect_list("currency_id")).alias("ids"))
             .where(F.col("rows") > 1)
             .select(F.lit("dim_currency").alias("table_name"), "value", "rows", "ids"))
    dates = (dim_date.where(F.col("date").isNotNull())
             .groupBy(day_text(F.col("date")).alias("value"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.sort_array(F.collect_list("date_id")).alias("ids"))
             .where(F.col("rows") > 1)
             .select(F.lit("dim_date").alias("table_name"), "value", "rows", "ids"))
    return codes.unionByName(dates)


def orphan_keys(dim_currency: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Facts whose date or currency key is null or matches no dimension row."""
    date_keys = broadcast_if_small(dim_date.select("date_id").distinct()
                                   .withColumn("date_ok", F.lit(True)))
    currency_keys = broadcast_if_small(dim_currency.select("currency_id").distinct()
                                       .withColumn("currency_ok", F.lit(True)))
    checked = (fact.select("fact_id", "date_id", "currency_id")
               .join(date_keys, "date_id", "left")
               .join(currency_keys, "currency_id", "left"))
    bad_date = F.col("date_ok").isNull()
    bad_currency = F.col("currency_ok").isNull()
    return (checked.where(bad_date | bad_currency)
            .select("fact_id", "date_id", "currency_id",
                    F.when(bad_date & bad_currency, F.lit("both"))
                    .when(bad_date, F.lit("date")).otherwise(F.lit("currency")).alias("problem")))


def fact_grain_violations(fact: DataFrame) -> DataFrame:
    """(date_id, currency_id) pairs holding more than one distinct fact."""
    return (fact.where(F.col("date_id").isNotNull() & F.col("currency_id").isNotNull())
            .select("date_id", "currency_id", "fact_id").distinct()
            .groupBy("date_id", "currency_id").agg(F.count(F.lit(1)).alias("facts"))
            .where(F.col("facts") > 1))


def check_new_rows(new_dates: DataFrame, new_facts: DataFrame, dim_date: DataFrame,
                   dim_currency: DataFrame) -> None:
    """Raise ``IntegrityError`` if the rows a load is about to append break a rule.

    Checks the new rows only (their keys are generated above the existing
    maxima, so they cannot collide with stored keys): unique non-null keys,
    dates that are not stored yet, non-null dimension keys, and foreign keys
    into the existing or new dimension rows.
    """
    all_dates = dim_date.select("date_id").unionByName(new_dates.select("date_id"))
    checks = (
        _excess(new_dates.select("date_id"), "date_id", True).select(F.lit("dim_date primary_key").alias("rule"), "violations")
        .unionByName(_excess(new_facts.select("fact_id"), "fact_id", True)
                     .select(F.lit("fact_exchange_rate primary_key").alias("rule"), "violations"))
        .unionByName(new_dates.join(dim_date.select("date"), "date", "left_semi")
                     .agg(F.count(F.lit(1)).cast("long").alias("violations"))
                     .select(F.lit("dim_date unique_date").alias("rule"), "violations"))
        .unionByName(new_facts.where(F.col("date_id").isNull() | F.col("currency_id").isNull())
                     .agg(F.count(F.lit(1)).cast("long").alias("violations"))
                     .select(F.lit("fact_exchange_rate not_null").alias("rule"), "violations"))
        .unionByName(_orphans(new_facts, "date_id", all_dates, "date_id")
                     .select(F.lit("fact_exchange_rate foreign_key_date_id").alias("rule"), "violations"))
        .unionByName(_orphans(new_facts, "currency_id", dim_currency, "currency_id")
                     .select(F.lit("fact_exchange_rate foreign_key_currency_id").alias("rule"),
                             "violations"))
    )
    broken = [r for r in checks.collect() if r.violations]
    if broken:
        raise IntegrityError("rows to write break warehouse rules: "
                             + ", ".join(f"{r.rule}={r.violations}" for r in broken))
