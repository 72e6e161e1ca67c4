"""Analytic queries over the stored star schema.

Facts are the large side; ``dim_currency`` (bounded by the currency list) and
``dim_date`` (bounded by the calendar) are broadcast after a size check.  All
joins follow bag semantics: exact repeated facts, and dimension keys held by
two rows, repeat output rows, as the SQL they restate would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.columns import month_start, ratio
from ratehouse.functions.joins import broadcast_if_small
from ratehouse.session import staged

MAJOR_CODES = ("EUR", "GBP", "JPY", "CHF", "CAD")


def _dates(dim_date: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_date.select("date_id", "date"))


def _codes(dim_currency: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_currency.select("currency_id", F.col("short_code")))


def latest_rates(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Rates on the greatest ``dim_date.date``, highest first; unquoted currencies are absent."""
    last_day = dim_date.agg(F.max("date").alias("last_day"))
    day_ids = dim_date.join(F.broadcast(last_day), F.col("date") == F.col("last_day")) \
        .select("date_id", "date")
    return (fact.select("date_id", "currency_id", "rate", "base_currency")
            .join(F.broadcast(day_ids), "date_id")
            .join(_codes(dim_currency), "currency_id")
            .select("date", F.col("short_code").alias("currency_code"), "rate", "base_currency")
            .orderBy(F.desc_nulls_last("rate"), F.asc_nulls_last("currency_code")))


def rate_history(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                 code: str = "EUR") -> DataFrame:
    """One currency's loaded rates by date; days not quoted stay missing."""
    ids = dim_currency.where(F.col("short_code") == code).select("currency_id")
    return (fact.select("date_id", "currency_id", "rate")
            .join(broadcast_if_small(ids), "currency_id")
            .join(_dates(dim_date), "date_id")
            .select("date", "rate")
            .orderBy("date"))


def _quotes_of(fact: DataFrame, dim_currency: DataFrame, code: str, suffix: str) -> DataFrame:
    ids = dim_currency.where(F.col("short_code") == code) \
        .select("currency_id", F.col("short_code").alias(f"currency_{suffix}"))
    return (fact.select("date_id", "currency_id", F.col("rate").alias(f"rate_{suffix}"))
            .join(broadcast_if_small(ids), "currency_id")
            .drop("currency_id"))


def cross_rate(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
               code_1: str = "EUR", code_2: str = "GBP") -> DataFrame:
    """``rate_1 / rate_2`` on each day both currencies are quoted.

    Each side is filtered to its currency before the self-join on ``date_id``,
    so the join holds two small per-day series rather than all pairs.
    """
    left = _quotes_of(fact, dim_currency, code_1, "1")
    right = _quotes_of(fact, dim_currency, code_2, "2")
    return (left.join(right, "date_id")
            .join(_dates(dim_date), "date_id")
            .select("date", "currency_1", "rate_1", "currency_2", "rate_2",
                    ratio(F.col("rate_1"), F.col("rate_2")).alias("exchange_rate_ratio"))
            .orderBy("date"))


def top_rate_ranges(fact: DataFrame, dim_currency: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` short codes with the widest max-minus-min rate (a range, not a variance)."""
    return (fact.select("currency_id", "rate")
            .join(_codes(dim_currency), "currency_id")
            .groupBy(F.col("short_code").alias("currency_code"))
            .agg((F.max("rate") - F.min("rate")).alias("rate_variance"))
            .orderBy(F.desc_nulls_last("rate_variance"), F.asc_nulls_last("currency_code"))
            .limit(k))


def _valued_facts(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Facts with a non-null rate, with their date and short code."""
    return (fact.where(F.col("rate").isNotNull())
            .select("fact_id", "date_id", "currency_id", "rate")
            .join(_dates(dim_date), "date_id")
            .join(_codes(dim_currency), "currency_id")
            .withColumnRenamed("short_code", "currency_code"))


def latest_rate_per_currency(fact: DataFrame, dim_date: DataFrame,
                             dim_currency: DataFrame) -> DataFrame:
    """Each currency's most recent non-null rate (greatest fact_id within that day)."""
    return (_valued_facts(fact, dim_date, dim_currency)
            .groupBy("currency_id", "currency_code")
            .agg(F.max("date").alias("date"),
                 F.max_by("rate", F.struct("date", "fact_id")).alias("rate"))
            .select("currency_id", "currency_code", "date", "rate"))


def rebased_rates(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                  new_base: str = "EUR") -> DataFrame:
    """Every loaded rate restated against ``new_base`` on the days it is quoted.

    The series of ``new_base`` is about as long as the calendar, so it is sent to the
    facts after a size check rather than shuffling all facts by day.
    """
    series = _quotes_of(fact, dim_currency, new_base, "base").drop("currency_base")
    base_side = broadcast_if_small(staged(series, "base-series"))
    return (fact.select("date_id", "currency_id", "rate")
            .join(_codes(dim_currency), "currency_id")
            .join(base_side, "date_id")
            .join(_dates(dim_date), "date_id")
            .select("date", F.col("short_code").alias("currency_code"),
                    ratio(F.col("rate"), F.col("rate_base")).alias("rate")))


def _last_valued_day(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    valued_ids = fact.where(F.col("rate").isNotNull()).select("date_id").distinct()
    return (dim_date.join(valued_ids, "date_id", "left_semi")
            .agg(F.max("date").alias("chosen_day")))


def cross_rate_matrix(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                      day=None) -> DataFrame:
    """All ordered pairs of different codes quoted on one day: units of ``to`` per ``from``.

    The pairs are the output itself, so their number is bounded by the
    square of the currencies quoted on that single day.
    """
    chosen = (_last_valued_day(fact, dim_date) if day is None
              else fact.sparkSession.range(1).select(F.lit(day).cast("date").alias("chosen_day")))
    day_ids = dim_date.join(F.broadcast(chosen), F.col("date") == F.col("chosen_day")) \
        .select("date_id", "chosen_day")
    quotes = (fact.where(F.col("rate").isNotNull() & (F.col("rate") > 0))
              .select("fact_id", "date_id", "currency_id", "rate")
              .join(F.broadcast(day_ids), "date_id")
              .join(_codes(dim_currency), "currency_id")
              .groupBy("chosen_day", F.col("short_code").alias("code"))
              .agg(F.max_by("rate", "fact_id").alias("rate")))
    src = quotes.select("chosen_day", F.col("code").alias("from_code"), F.col("rate").alias("from_rate"))
    dst = quotes.select("chosen_day", F.col("code").alias("to_code"), F.col("rate").alias("to_rate"))
    # One row per code of one day, so every task can hold the other side.
    return (src.join(F.broadcast(dst), "chosen_day")
            .where(~F.col("from_code").eqNullSafe(F.col("to_code")))
            .select("from_code", "to_code", (F.col("to_rate") / F.col("from_rate")).alias("rate")))


def wide_rate_table(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                    codes: Sequence[str] = MAJOR_CODES) -> DataFrame:
    """One row per day with the rates of ``codes`` side by side (greatest fact_id wins)."""
    ids = dim_currency.where(F.col("short_code").isin(*codes)).select("currency_id", "short_code")
    return (fact.select("fact_id", "date_id", "currency_id", "rate")
            .join(broadcast_if_small(ids), "currency_id")
            .join(_dates(dim_date), "date_id")
            .groupBy("date").pivot("short_code", list(codes))
            .agg(F.max_by("rate", "fact_id"))
            .select("date", *[F.col(c).cast("double").alias(c) for c in codes]))


def month_end_rates(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Each currency's last non-null rate in every month it was quoted."""
    return (_valued_facts(fact, dim_date, dim_currency)
            .withColumn("month", month_start(F.col("date")))
            .groupBy("currency_id", "month")
            .agg(F.first("currency_code").alias("currency_code"),
                 F.max("date").alias("date"),
                 F.max_by("rate", F.struct("date", "fact_id")).alias("rate"))
            .select("currency_id", "month", "currency_code", "date", "rate"))


def monthly_rate_summary(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Open, close, low, high, mean and days quoted per currency and month."""
    distinct_facts = fact.where(F.col("rate").isNotNull()).distinct()
    return (_valued_facts(distinct_facts, dim_date, dim_currency)
            .withColumn("month", month_start(F.col("date")))
            .groupBy("currency_id", "month")
            .agg(F.first("currency_code").alias("currency_code"),
                 F.min_by("rate", F.struct("date", (-F.col("fact_id")).alias("neg_fact"))).alias("open"),
                 F.max_by("rate", F.struct("date", "fact_id")).alias("close"),
                 F.min("rate").alias("low"), F.max("rate").alias("high"),
                 F.avg("rate").alias("mean"),
                 F.countDistinct("date").alias("days"))
            .select("currency_id", "month", "currency_code", "open", "close", "low", "high",
                    "mean", "days"))


def yearly_rate_ranges(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Max-minus-min rate per short code and year, ranked widest first within each year."""
    ranges = (fact.select("date_id", "currency_id", "rate")
              .join(_dates(dim_date), "date_id")
              .join(_codes(dim_currency), "currency_id")
              .groupBy(F.col("short_code").alias("currency_code"),
                       F.year("date").alias("year"))
              .agg((F.max("rate") - F.min("rate")).alias("rate_range")))
    within_year = Window.partitionBy("year").orderBy(F.desc_nulls_last("rate_range"),
                                                     F.asc_nulls_last("currency_code"))
    return ranges.withColumn("rank", F.row_number().over(within_year).cast("int"))


def table_counts(dim_currency: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Row count of each warehouse table, repeats and nulls included."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy().agg(F.count(F.lit(1)).alias("total_rows")) \
            .select(F.lit(name).alias("table_name"), "total_rows")
    return (counted(dim_currency, "dim_currency")
            .unionByName(counted(dim_date, "dim_date"))
            .unionByName(counted(fact, "fact_exchange_rate")))


def max_loaded_date(dim_date: DataFrame, fact: DataFrame,
                    initial_date: str = "1996-01-01") -> DataFrame:
    """Load progress in one row: greatest date, resume date and the key offsets."""
    marks = (dim_date.select("date", "date_id", F.lit(None).cast("long").alias("fact_id"))
             .unionByName(fact.select(F.lit(None).cast("date").alias("date"),
                                      F.lit(None).cast("long").alias("date_id"), "fact_id")))
    return (marks.agg(F.max("date").alias("max_date"),
                      F.max("date_id").alias("max_date_id"),
                      F.max("fact_id").alias("max_fact_id"))
            .select("max_date",
                    F.coalesce(F.date_add("max_date", 1), F.lit(initial_date).cast("date"))
                    .alias("resume_date"),
                    F.coalesce("max_date_id", F.lit(0).cast("long")).alias("max_date_id"),
                    F.coalesce("max_fact_id", F.lit(0).cast("long")).alias("max_fact_id")))


def daily_quote_counts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per dim_date row: currencies quoted that day and those whose facts are all null."""
    per_currency = (fact.groupBy("date_id", "currency_id")
                    .agg(F.max(F.col("rate").isNotNull()).alias("any_rate")))
    per_day = (per_currency.groupBy("date_id")
               .agg(F.count(F.lit(1)).alias("quotes"),
                    F.count(F.when(~F.col("any_rate"), 1)).alias("null_rates")))
    return (dim_date.select("date_id", "date")
            .join(per_day, "date_id", "left")
            .select("date_id", "date",
                    F.coalesce("quotes", F.lit(0)).cast("long").alias("quotes"),
                    F.coalesce("null_rates", F.lit(0)).cast("long").alias("null_rates")))


def currency_coverage(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """First and last day, days quoted, null rates and longest gap per currency.

    The gap window runs over one row per (currency, day), so each window
    partition is bounded by the calendar however many facts a currency has.
    """
    dated = fact.distinct().join(_dates(dim_date), "date_id")
    stats = (dated.groupBy("currency_id")
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                  F.countDistinct("date").alias("days"),
                  F.count(F.when(F.col("rate").isNull(), 1)).alias("null_rates")))
    days = dated.select("currency_id", "date").distinct()
    step = Window.partitionBy("currency_id").orderBy("date")
    gaps = (days.withColumn("gap", F.datediff("date", F.lag("date").over(step)))
            .groupBy("currency_id").agg(F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap")))
    return (stats.join(gaps, "currency_id")
            .join(_codes(dim_currency), "currency_id", "left")
            .select("currency_id", F.col("short_code").alias("currency_code"), "first_date",
                    "last_date", "days", F.col("null_rates").cast("long"), "longest_gap"))


def date_coverage_gaps(dim_date: DataFrame) -> DataFrame:
    """Runs of weekdays missing from dim_date between its first and last date.

    The calendar between the bounds is generated by Spark (one row per day,
    bounded by the span of the dimension).  Weekdays are numbered
    consecutively, so weekends never break a run; runs are the usual
    gaps-and-islands grouping of ``weekday number - row number``.
    """
    bounds = dim_date.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    weekdays = calendar.where(F.weekday("day") < 5)
    present = dim_date.select(F.col("date").alias("day")).distinct()
    missing = weekdays.join(present, "day", "left_anti")
    since_monday = F.datediff(F.col("day"), F.lit("1970-01-05").cast("date"))
    weekday_no = F.floor(since_monday / 7) * 5 + F.pmod(since_monday, F.lit(7))
    ordered = Window.orderBy("day")
    return (missing.withColumn("run", weekday_no - F.row_number().over(ordered))
            .groupBy("run")
            .agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"),
                 F.count(F.lit(1)).cast("int").alias("weekdays"))
            .select("gap_start", "gap_end", "weekdays"))


def rate_history_filled(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                        code: str = "EUR") -> DataFrame:
    """A currency's rate on every calendar day, carrying the last known rate forward."""
    ids = dim_currency.where(F.col("short_code") == code).select("currency_id")
    points = (fact.where(F.col("rate").isNotNull())
              .select("fact_id", "date_id", "currency_id", "rate")
              .join(broadcast_if_small(ids), "currency_id")
              .join(_dates(dim_date), "date_id")
              .groupBy("date").agg(F.max_by("rate", "fact_id").alias("point_rate")))
    span = (points.select(F.col("date").alias("lo"), F.lit(None).cast("date").alias("hi"))
            .unionByName(dim_date.select(F.lit(None).cast("date").alias("lo"),
                                         F.col("date").alias("hi")))
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(points, "date", "left")
            .withColumn("source_date", F.last(F.when(F.col("point_rate").isNotNull(), F.col("date")),
                                              ignorenulls=True).over(upto))
            .withColumn("rate", F.last("point_rate", ignorenulls=True).over(upto))
            .select("date", "rate", "source_date",
                    (F.col("source_date") < F.col("date")).alias("filled")))
