"""Judge landed rate snapshots and unpivot their rates into staged quotes.

Every landed request gets exactly one outcome, the first that applies:

==============  ===========================================================
fetch_error     no body, or an HTTP status outside 200-299 (or none)
bad_json        the body is not a JSON object
bad_shape       top-level ``rates`` is present but not an object
empty           ``rates`` is absent or has no keys
bad_date        top-level ``date`` is present but not a valid yyyy-MM-dd day
bad_rate        a ``rates`` key equal to a known short code has a value that
                is not a number, null, or text that is wholly a decimal number
duplicate       its effective date (body date, else the requested date) is
                already loaded, or an earlier snapshot of the same base that
                reached this check has it
loaded          everything else
==============  ===========================================================

Parsing settles the first five outcomes and lists the codes with bad values, all
row by row, so that copies are removed and duplicates judged without moving the
rates unless the caller reads them.  One window over ``(base, effective date)``
finds the duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.columns import strict_day, whole_seconds_half_even
from ratehouse.functions.joins import broadcast_if_small
from ratehouse.functions.json import distinct_rate_entries, parsed_body, snapshot_envelope

STATUSES = ("fetch_error", "bad_json", "bad_shape", "empty", "bad_date",
            "bad_rate", "duplicate", "loaded")
# Outcomes whose body parsed far enough to be unpivoted into quotes.
QUOTABLE = ("bad_rate", "duplicate", "loaded")

REQUESTED_ORDER = ("requested_date", "fetched_at", "snapshot_id")
ARRIVAL_ORDER = ("fetched_at", "snapshot_id")


def parse_snapshots(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each landed row's body once into compact columns; the body is dropped unless ``keep`` names it.

    ``pre_status`` is the outcome if it is one of the first five, else NULL;
    ``bad_codes`` lists the quoted codes whose value is no rate.

    Rows are not de-duplicated here: exact copies parse identically, and
    de-duplicating the compact rows afterwards moves far fewer bytes than
    shuffling the raw bodies.
    """
    fetch_ok = (F.col("body").isNotNull()
                & F.coalesce(F.col("http_status").between(200, 299), F.lit(False)))
    given = [*keep, "snapshot_id", "requested_date", "requested_base", "fetched_at", "http_status", "fetch_ok"]
    # A generator's result is computed once, however many columns read it.
    return (landed.withColumn("fetch_ok", fetch_ok)
            .select(*given, F.col("body").alias("text"), F.explode(F.array(parsed_body(F.col("body")))).alias("parsed"))
            .select(*given, F.explode(F.array(snapshot_envelope(F.col("parsed"), F.col("text")))).alias("env"))
            .select(*given, "env.*")
            .withColumn("body_date", strict_day(F.col("date_text")))
            .withColumns({"pre_status": _pre_status(), "bad_codes": _bad_codes()}))


def distinct_snapshots(parsed: DataFrame) -> DataFrame:
    """One row per snapshot_id (rows sharing a snapshot_id are copies)."""
    return parsed.dropDuplicates(["snapshot_id"])


def _pre_status() -> Column:
    return (F.when(~F.col("fetch_ok"), F.lit("fetch_error"))
            .when(~F.col("is_object"), F.lit("bad_json"))
            .when(F.col("has_rates") & F.col("rates").isNull(), F.lit("bad_shape"))
            .when(~F.col("has_rates") | (F.size("rates") == 0), F.lit("empty"))
            .when(F.col("has_date") & F.col("body_date").isNull(), F.lit("bad_date")))


def effective_date() -> Column:
    """The day that a parsed snapshot's rates belong to."""
    return F.when(F.col("has_date"), F.col("body_date")).otherwise(F.col("requested_date"))


def _bad_codes() -> Column:
    bad = F.filter("rates", lambda e: e["kind"] == "bad")
    return F.coalesce(F.transform(bad, lambda e: e["currency_code"]), F.array().cast("array<string>"))


def _quotes_badly(dim_currency: DataFrame) -> Column:
    """Whether a known code has a bad value; the known codes are one list, as long as the dimension."""
    known = dim_currency.agg(F.collect_set("short_code").alias("codes")).scalar()
    return F.coalesce(F.arrays_overlap("bad_codes", known), F.lit(False))


def sound_snapshots(parsed: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """The snapshots that judging calls ``loaded`` or ``duplicate``, all as ``loaded``, found without a shuffle."""
    return (parsed.where(F.col("pre_status").isNull() & ~_quotes_badly(dim_currency))
            .withColumns({"effective_date": effective_date(), "status": F.lit("loaded")}))


def loaded_by_day(parsed: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """The snapshots that judging calls ``loaded`` for an empty warehouse, dealt out by effective day.

    Copies are dropped where duplicates are, so rates move once, and whatever then
    groups or joins by day finds them in place.
    """
    first = Window.partitionBy("effective_date", "requested_base").orderBy(*REQUESTED_ORDER)
    return (sound_snapshots(parsed, dim_currency)
            .select("snapshot_id", "requested_base", "requested_date", "fetched_at", "base", "timestamp", "rates",
                    "effective_date", "status")
            .repartition("effective_date")
            .withColumn("nth", F.row_number().over(first)).where("nth = 1").drop("nth"))


def judge_snapshots(snapshots: DataFrame, dim_currency: DataFrame,
                    known_dates: DataFrame | None = None,
                    known_keys: Sequence[str] = (),
                    order: Sequence[str] = REQUESTED_ORDER,
                    scope: Sequence[str] = ()) -> DataFrame:
    """Give each distinct snapshot its outcome (see the module doc).

    ``snapshots``: parsed, distinct rows (per ``scope`` when one is given).
    ``known_dates``: dates that already count as loaded, with columns
    ``known_keys + ["date"]``; those keys must also be columns of ``snapshots``.
    ``order``: which earlier snapshot wins a repeated date; requested order
    for batch loads, arrival order for streams.
    ``scope``: extra partition columns, so one pass can judge several
    independent runs (for example one per load request) at once.

    Adds ``effective_date`` (NULL for the first five outcomes) and ``status``.
    """
    flagged = snapshots.withColumn("bad_rate", _quotes_badly(dim_currency))
    reached = F.col("pre_status").isNull() & ~F.col("bad_rate")
    rows = flagged.withColumn(
        "effective_date",
        F.when(F.col("pre_status").isNull(), effective_date()))
    if known_dates is not None:
        # Known dates are one row per (key, calendar day).
        known = broadcast_if_small(known_dates.select(*known_keys, F.col("date").alias("effective_date"))
                                   .distinct().withColumn("already_loaded", F.lit(True)))
        rows = rows.join(known, [*known_keys, "effective_date"], "left")
    else:
        rows = rows.withColumn("already_loaded", F.lit(None).cast("boolean"))
    # Rows that stopped earlier get their own partition (keyed by snapshot_id), so
    # failures never pile up in one window partition with a null date.
    first = Window.partitionBy(*scope, "requested_base",
                               F.when(reached, F.col("effective_date")),
                               F.when(~reached, F.col("snapshot_id"))).orderBy(*order)
    status = (F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
              .when(F.col("bad_rate"), F.lit("bad_rate"))
              .when(F.coalesce("already_loaded", F.lit(False))
                    | (F.row_number().over(first) > 1), F.lit("duplicate"))
              .otherwise(F.lit("loaded")))
    return (rows.withColumn("status", status)
            .drop("pre_status", "bad_codes", "bad_rate", "already_loaded"))


def snapshot_quotes(judged: DataFrame, run_ts, statuses: Sequence[str] = QUOTABLE,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot judged snapshots into one staged quote per distinct code.

    ``pos`` is the 0-based position of the code's first occurrence in
    ``rates``; ``rate`` is its last occurrence's value (NULL for JSON null or
    text that is not a decimal).  ``timestamp`` is the body's, rounded half to
    even, or ``run_ts`` when it is absent, null or 0.  ``run_ts`` may be a
    number or a column (one run clock per row).
    """
    run_clock = run_ts if isinstance(run_ts, Column) else F.lit(run_ts)
    ts = F.when(F.col("timestamp").isNull() | (F.col("timestamp") == 0), run_clock.cast("long")) \
        .otherwise(whole_seconds_half_even(F.col("timestamp")))
    return (judged.where(F.col("status").isin(*statuses))
            .select(*keep, "snapshot_id", "requested_base", "status",
                    F.col("base").alias("base_currency"),
                    F.col("effective_date").alias("date"),
                    ts.alias("timestamp"),
                    F.explode(distinct_rate_entries(F.col("rates"))).alias("q"))
            .select(*keep, "snapshot_id", "requested_base", "status",
                    F.col("q.pos").alias("pos"),
                    F.col("q.currency_code").alias("currency_code"),
                    F.col("q.rate").alias("rate"),
                    "base_currency", "date", "timestamp"))
