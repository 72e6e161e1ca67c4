"""Reports over the landed snapshot table: outcomes, latency, refetches, coverage.

All of them start from the judged snapshots (one parse per body), so the
heavy JSON work is shared and the reports are aggregations over compact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.columns import hours_after_midnight, iso_weekday, month_start
from ratehouse.functions.joins import broadcast_if_small
from ratehouse.functions.json import distinct_rate_entries
from ratehouse.operators.snapshots import (distinct_snapshots, judge_snapshots,
                                           parse_snapshots, snapshot_quotes)

LATE_HOURS = 48.0


def landed_dedup(landed: DataFrame) -> DataFrame:
    """One row per snapshot_id; rows sharing a snapshot_id are copies, so any one is kept."""
    return landed.dropDuplicates(["snapshot_id"])


def judged_snapshots(landed: DataFrame, dim_currency: DataFrame,
                     dim_date: DataFrame | None = None, order=None) -> DataFrame:
    kwargs = {"order": order} if order else {}
    known = dim_date.select("date") if dim_date is not None else None
    return judge_snapshots(distinct_snapshots(parse_snapshots(landed)), dim_currency,
                           known_dates=known, **kwargs)


def load_status_report(status: DataFrame) -> DataFrame:
    """Distinct requests per (base, requested month, status)."""
    return (status.groupBy("requested_base", month_start(F.col("requested_date")).alias("month"),
                           "status")
            .agg(F.countDistinct("snapshot_id").alias("requests")))


def _lags(landed: DataFrame) -> DataFrame:
    return (landed.select("snapshot_id", "requested_base", "requested_date", "fetched_at")
            .dropDuplicates(["snapshot_id"])
            .withColumn("lag_hours", hours_after_midnight(F.col("fetched_at"), F.col("requested_date"))))


def fetch_latency(landed: DataFrame) -> DataFrame:
    """Fetch delay per base and requested year; the median is the lower middle value.

    Equal delays are counted first, and a running sum over the sorted counts finds
    the median, so that no group's delays have to fit in memory.
    """
    group = ("requested_base", "year")
    counts = (_lags(landed).groupBy("requested_base", F.year("requested_date").alias("year"), "lag_hours")
              .agg(F.count(F.lit(1)).alias("n")))
    ordered = Window.partitionBy(*group).orderBy("lag_hours")
    ranked = (counts.withColumn("upto", F.sum("n").over(ordered))
              .withColumn("total", F.sum("n").over(Window.partitionBy(*group))))
    return (ranked.groupBy(*group)
            .agg(F.sum("n").alias("requests"),
                 F.min("lag_hours").alias("min_lag"), F.max("lag_hours").alias("max_lag"),
                 F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("lag_hours"))).alias("median_lag"),
                 F.sum(F.when(F.col("lag_hours") > LATE_HOURS, F.col("n")).otherwise(0)).alias("late_requests")))


def refetch_conflicts(quotes: DataFrame) -> DataFrame:
    """(base, day, code) quoted by several loaded/duplicate snapshots with different rates."""
    per_key = (quotes.where(F.col("status").isin("loaded", "duplicate"))
               .groupBy("requested_base", "date", "currency_code")
               .agg(F.count(F.lit(1)).alias("snapshots"),
                    F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                    F.count("rate").alias("valued")))
    # One quote per (snapshot, code), so the row count is the number of snapshots.
    disagree = ((F.col("min_rate") != F.col("max_rate"))
                | ((F.col("valued") > 0) & (F.col("valued") < F.col("snapshots"))))
    return (per_key.where((F.col("snapshots") > 1) & disagree)
            .select("requested_base", "date", "currency_code", "snapshots", "min_rate", "max_rate"))


def weekend_date_shifts(judged: DataFrame) -> DataFrame:
    """Requests answered with another day's rates, by requested weekday and shift in days."""
    dated = judged.where(F.col("status").isin("bad_rate", "duplicate", "loaded")
                         & F.col("has_date") & F.col("body_date").isNotNull())
    return (dated.select(iso_weekday(F.col("requested_date")).alias("weekday"),
                         F.datediff("requested_date", "body_date").cast("int").alias("shift"))
            .where(F.col("shift") != 0)
            .groupBy("weekday", "shift").agg(F.count(F.lit(1)).alias("requests")))


def base_coverage(judged: DataFrame) -> DataFrame:
    """Requested, loaded and failed days per base and year."""
    requested = (judged.groupBy("requested_base", F.year("requested_date").alias("year"))
                 .agg(F.countDistinct("requested_date").alias("requested_days")))
    loaded = (judged.where(F.col("status") == "loaded")
              .groupBy("requested_base", F.year("effective_date").alias("year"))
              .agg(F.countDistinct("effective_date").alias("loaded_days")))
    per_day = (judged.groupBy("requested_base", "requested_date")
               .agg(F.max(F.col("status").isin("duplicate", "loaded")).alias("reached")))
    failed = (per_day.where(~F.col("reached"))
              .groupBy("requested_base", F.year("requested_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("failed_days")))
    return (requested.join(loaded, ["requested_base", "year"], "left")
            .join(failed, ["requested_base", "year"], "left")
            .select("requested_base", F.col("year").cast("int"), "requested_days",
                    F.coalesce("loaded_days", F.lit(0)).cast("long").alias("loaded_days"),
                    F.coalesce("failed_days", F.lit(0)).cast("long").alias("failed_days")))


def unmatched_codes(quotes: DataFrame, dim_currency: DataFrame, base: str | None = "USD") -> DataFrame:
    """Distinct codes of loaded quotes that equal no short code exactly."""
    loaded = quotes.where(F.col("status") == "loaded")
    if base is not None:
        loaded = loaded.where(F.col("requested_base") == base)
    codes = broadcast_if_small(dim_currency.select(F.col("short_code")).distinct())
    return (loaded.join(codes, F.col("currency_code") == F.col("short_code"), "left_anti")
            .groupBy("currency_code")
            .agg(F.count(F.lit(1)).alias("quotes"), F.min("date").alias("first_date")))


def unmatched_code_trend(quotes: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Per month: loaded quotes, those with unknown codes, and distinct unknown codes."""
    codes = broadcast_if_small(dim_currency.select(F.col("short_code"))
                               .where(F.col("short_code").isNotNull()).distinct()
                               .withColumn("known", F.lit(True)))
    flagged = (quotes.where(F.col("status") == "loaded")
               .join(codes, F.col("currency_code") == F.col("short_code"), "left")
               .withColumn("unknown", F.col("known").isNull()))
    return (flagged.groupBy(month_start(F.col("date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count(F.when(F.col("unknown"), 1)).alias("unmatched"),
                 F.countDistinct(F.when(F.col("unknown"), F.col("currency_code"))).alias("codes")))


def cross_base_consistency(quotes: DataFrame, ref: str = "USD") -> DataFrame:
    """Deviation of each non-reference base's quote from the reference base's cross rate.

    The reference's rates of a day are one row, so that quotes are joined by day alone
    and stay where they are if they are dealt out by day.
    """
    good = (quotes.where((F.col("status") == "loaded") & F.col("rate").isNotNull()
                         & (F.col("rate") > 0))
            .select("requested_base", "date", "currency_code", "rate"))
    ref_days = (good.where(F.col("requested_base") == ref).groupBy("date")
                .agg(F.map_from_entries(F.collect_list(F.struct("currency_code", "rate"))).alias("in_ref")))
    in_ref = lambda code: F.try_element_at("in_ref", F.col(code))
    implied = F.col("code_in_ref") / F.col("base_in_ref")
    return (good.where(F.col("requested_base") != ref).join(ref_days.hint("merge"), "date")
            .select("date", F.col("requested_base").alias("base"), "currency_code", "rate",
                    in_ref("currency_code").alias("code_in_ref"), in_ref("requested_base").alias("base_in_ref"))
            .where("code_in_ref is not null and base_in_ref is not null")
            .select("date", "base", "currency_code", "rate",
                    implied.alias("implied"), (F.col("rate") / implied - 1).alias("deviation")))


def consolidated_rates(judged: DataFrame, ref: str = "USD") -> DataFrame:
    """One rate per day and code, in units per ``ref``, from the loaded snapshots of all bases.

    Every snapshot that quotes ``ref`` (or has it as base) implies a rate for each
    code it quotes; the median of these is the day's rate.  A snapshot's codes are
    divided inside its own row, so only the implied rates are shuffled.
    """
    base = F.col("requested_base")
    usable = F.filter(distinct_rate_entries(F.col("rates")), lambda e: (
        (e["rate"] > 0) & (e["rate"] < float("inf")) & ~e["currency_code"].eqNullSafe(base)))
    quoted = F.transform(usable, lambda e: F.struct(e["currency_code"], e["rate"]))
    own = F.when(base.isNotNull(), F.array(F.struct(base.alias("currency_code"), F.lit(1.0).alias("rate")))) \
        .otherwise(F.array())
    ref_rate = F.get(F.filter("quotes", lambda e: e["currency_code"] == ref), F.lit(0))["rate"]
    return (judged.where(F.col("status") == "loaded")
            .select(F.col("effective_date").alias("date"), F.concat(quoted, own).alias("quotes"))
            .withColumn("ref_rate", ref_rate).where(F.col("ref_rate").isNotNull())
            .select("date", "ref_rate", F.inline("quotes"))
            .withColumn("implied", F.col("rate") / F.col("ref_rate"))
            .groupBy("date", "currency_code")
            .agg(F.median("implied").alias("rate"), F.count(F.lit(1)).alias("sources"),
                 F.min("implied").alias("low"), F.max("implied").alias("high")))


def warehouse_landing_diff(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                           quotes: DataFrame, base: str = "USD",
                           tolerance: float = 1e-6) -> DataFrame:
    """Stored facts against landed loaded quotes of one base, same (day, code)."""
    stored = (fact.distinct().select("fact_id", "date_id", "currency_id", "rate")
              .join(broadcast_if_small(dim_date.select("date_id", "date")), "date_id")
              .join(broadcast_if_small(dim_currency.select("currency_id", "short_code")), "currency_id")
              .groupBy("date", F.col("short_code").alias("currency_code"))
              .agg(F.max_by("rate", "fact_id").alias("stored_rate")))
    landed = (quotes.where((F.col("status") == "loaded") & (F.col("requested_base") == base))
              .select("date", "currency_code", F.col("rate").alias("landed_rate")))
    s, lr = F.col("stored_rate"), F.col("landed_rate")
    both = s.isNotNull() & lr.isNotNull()
    rel = F.when(s != 0, F.abs(lr / s - 1))
    differs = ((s.isNull() != lr.isNull())
               | (both & ((s == 0) | (lr == 0)) & (s != lr))
               | (both & (s != 0) & (rel > tolerance)))
    return (stored.join(landed, ["date", "currency_code"])
            .where(differs)
            .select("date", "currency_code", "stored_rate", "landed_rate"))
