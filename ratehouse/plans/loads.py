"""Warehouse loads: backfill, resume, gap fill and restart after a stop.

A load judges the landed snapshots of one base for its pending days, turns
each ``loaded`` snapshot into one ``dim_date`` row (or reuses an existing
fact-less one) and one fact per quote whose code is in ``dim_currency``, with
dense ids continuing from the warehouse's greatest ids.

Parquet has no transactions, so a load first stages everything it will write in
the warehouse's own ``load_stage`` folder and records the run in ``load_runs``
as staged.  From then on the run is decided: its rows are appended table by
table (dates, facts, status rows, unmatched codes) and the run is marked
complete.  A load that was stopped anywhere in between is finished from its
staged rows by the next ordinary load, which appends only what is missing, with
the same ids; a run stopped before it was staged has written nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.functions.columns import midnight_epoch_seconds
from ratehouse.functions.joins import broadcast_if_small
from ratehouse.operators import integrity
from ratehouse.operators.keys import number_dates, number_rows_by_day
from ratehouse.operators.snapshots import (distinct_snapshots, effective_date, judge_snapshots,
                                           parse_snapshots, snapshot_quotes)
from ratehouse.session import staged
from ratehouse.sources.warehouse import Warehouse

LOAD_RUNS = "load_runs"
EPOCH_DAY = dt.date(1970, 1, 1)

log = logging.getLogger(__name__)


class EmptyCatalogError(ValueError):
    """Raised when a load would run against a currency dimension with no rows."""


@dataclass
class LoadParams:
    """Parameters of one load run.

    ``as_of`` is the run's "today": days up to the day before are pending.
    ``run_ts`` stamps facts whose snapshot has no usable timestamp.
    """
    as_of: dt.date
    run_ts: int
    base: str = schemas.DEFAULT_BASE
    initial_date: dt.date = dt.date.fromisoformat(schemas.DEFAULT_INITIAL_DATE)
    mode: str = "resume"

    def __post_init__(self):
        if isinstance(self.as_of, str):
            self.as_of = dt.date.fromisoformat(self.as_of)
        if self.initial_date is None:
            self.initial_date = dt.date.fromisoformat(schemas.DEFAULT_INITIAL_DATE)
        if isinstance(self.initial_date, str):
            self.initial_date = dt.date.fromisoformat(self.initial_date)
        if self.mode not in ("resume", "gaps", "backfill"):
            raise ValueError(f"unknown load mode {self.mode!r}")
        if not self.base:
            raise ValueError("a load needs a base currency")

    @property
    def last_day(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)


@dataclass
class Progress:
    max_date: dt.date | None
    max_date_id: int
    max_fact_id: int


@dataclass
class LoadPlan:
    """Lazy frames of one load; nothing is written until ``execute_load``."""
    params: LoadParams
    progress: Progress
    window: tuple[dt.date, dt.date] | None
    judged: DataFrame
    status: DataFrame
    new_dates: DataFrame
    date_keys: DataFrame
    new_facts: DataFrame
    unmatched: DataFrame
    extra: dict = field(default_factory=dict)


def progress_of(dim_date: DataFrame, fact: DataFrame) -> Progress:
    """Greatest loaded date and key offsets, read as three scalars in one job."""
    marks = (dim_date.select("date", "date_id", F.lit(None).cast("long").alias("fact_id"))
             .unionByName(fact.select(F.lit(None).cast("date").alias("date"),
                                      F.lit(None).cast("long").alias("date_id"), "fact_id")))
    row = marks.agg(F.max("date").alias("d"), F.max("date_id").alias("di"),
                    F.max("fact_id").alias("fi")).first()
    return Progress(row.d, int(row.di or 0), int(row.fi or 0))


def days_with_facts(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct dates that carry at least one fact (facts with unknown date_id count for none)."""
    fact_ids = fact.where(F.col("date_id").isNotNull()).select("date_id").distinct()
    return dim_date.join(fact_ids, "date_id", "left_semi").select("date").distinct()


def missing_days(spark: SparkSession, dim_date: DataFrame, fact: DataFrame,
                 first: dt.date, last: dt.date) -> DataFrame:
    """Calendar days in ``[first, last]`` without any fact."""
    return _calendar(spark, first, last).join(days_with_facts(dim_date, fact), "date", "left_anti")


def _calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    if first > last:
        return spark.createDataFrame([], "date date")
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))


def plan_load(spark: SparkSession, landed: DataFrame, dim_currency: DataFrame,
              dim_date: DataFrame, fact: DataFrame, params: LoadParams,
              progress: Progress | None = None,
              known_dates: DataFrame | None = None,
              reusable_dates: DataFrame | None = None,
              pending: DataFrame | None = None,
              window: tuple[dt.date, dt.date] | None = None) -> LoadPlan:
    """Plan one load.

    By mode: ``backfill`` treats the warehouse as empty; ``resume`` loads the
    days after the greatest loaded date, and every stored date counts as
    loaded; ``gaps`` loads every day without facts, and a stored date without
    facts is reused rather than judged a duplicate.  ``known_dates``,
    ``reusable_dates`` and ``pending`` override those defaults (used to
    complete a stopped run).
    """
    progress = progress or progress_of(dim_date, fact)
    mode = params.mode
    if window is None:
        if mode == "resume":
            start = (progress.max_date + dt.timedelta(days=1)) if progress.max_date else params.initial_date
        else:
            start = params.initial_date
        window = (start, params.last_day)
    first, last = window

    rows = landed.where((F.col("requested_base") == params.base)
                        & (F.col("requested_date") >= F.lit(first))
                        & (F.col("requested_date") <= F.lit(last)))
    if mode == "gaps":
        # One row per calendar day; written once so that the facts are scanned once.
        with_facts = staged(days_with_facts(dim_date, fact), "days-with-facts")
        if pending is None:
            pending = _calendar(spark, first, last).join(with_facts, "date", "left_anti")
    if pending is None:
        pending = _calendar(spark, first, last)
    else:
        # At most one row per calendar day.
        rows = rows.join(F.broadcast(pending.select(F.col("date").alias("requested_date"))),
                         "requested_date", "left_semi")
    if known_dates is None and reusable_dates is None:
        if mode == "resume":
            known_dates = dim_date.select("date")
        elif mode == "gaps":
            known_dates = with_facts
            reusable_dates = dim_date.join(known_dates, "date", "left_anti") \
                .groupBy("date").agg(F.min("date_id").alias("date_id"))

    judged = judge_snapshots(distinct_snapshots(parse_snapshots(rows)), dim_currency,
                             known_dates=known_dates)
    plan = _plan_outputs(params, progress, window, judged, dim_currency, reusable_dates, pending)
    plan.extra.update(reusable_dates=reusable_dates, pending=pending)
    return plan


def _plan_outputs(params, progress, window, judged, dim_currency, reusable_dates, pending) -> LoadPlan:
    loaded = judged.where(F.col("status") == "loaded")
    loaded_days = loaded.select(F.col("effective_date").alias("date")).distinct()
    if reusable_dates is not None:
        reused = loaded_days.join(reusable_dates, "date")
        fresh = loaded_days.join(reusable_dates, "date", "left_anti")
    else:
        reused = None
        fresh = loaded_days
    new_ids = number_dates(fresh, progress.max_date_id)
    new_dates = new_ids.select("date_id", "date", F.year("date").alias("year"),
                               F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
    date_keys = new_ids if reused is None else new_ids.unionByName(reused.select("date", "date_id"))

    quotes = snapshot_quotes(loaded, params.run_ts, statuses=("loaded",))
    codes = broadcast_if_small(dim_currency.select("currency_id", "short_code"))
    matched = quotes.join(codes, F.col("currency_code") == F.col("short_code"))
    keyed = matched.join(F.broadcast(date_keys), "date")
    facts = number_rows_by_day(keyed, progress.max_fact_id, "date", ["pos", "currency_id"])
    new_facts = facts.select("fact_id", "date_id", "currency_id", "rate", "base_currency",
                             "timestamp")
    unmatched = (quotes.join(codes.select("short_code"),
                             F.col("currency_code") == F.col("short_code"), "left_anti")
                 .groupBy("currency_code")
                 .agg(F.count(F.lit(1)).alias("quotes"), F.min("date").alias("first_date")))
    landed_days = judged.select("requested_date").distinct()
    absent = (pending.select(F.col("date").alias("requested_date")).join(landed_days, "requested_date", "left_anti")
              .select(F.lit(None).cast("long").alias("snapshot_id"), "requested_date",
                      F.lit(params.base).alias("requested_base"), F.lit(None).cast("date").alias("effective_date"),
                      F.lit("not_landed").alias("status")))
    status = judged.select("snapshot_id", "requested_date", "requested_base", "effective_date",
                           "status").unionByName(absent)
    return LoadPlan(params, progress, window, judged, status, new_dates, date_keys,
                    new_facts, unmatched)


# ---- execution -------------------------------------------------------------

def _record_run(warehouse: Warehouse, run_id: str, p: LoadParams, window: tuple[dt.date, dt.date],
                progress: Progress, state: str) -> None:
    spark = warehouse.spark
    row = [(run_id, p.mode, p.base, p.as_of, int(p.run_ts), p.initial_date,
            *window, progress.max_date_id, progress.max_fact_id, state)]
    spark.createDataFrame(row, LOAD_RUN_SCHEMA).write.mode("append") \
        .parquet(warehouse.path(LOAD_RUNS))


LOAD_RUN_SCHEMA = ("run_id string, mode string, base string, as_of date, run_ts long, "
                   "initial_date date, first_day date, last_day date, prior_max_date_id long, "
                   "prior_max_fact_id long, state string")


@dataclass
class LoadResult:
    run_id: str
    staged: str
    new_dates: DataFrame
    new_facts: DataFrame
    status: DataFrame
    unmatched: DataFrame


LOADED_TABLES = ("dim_date", "fact_exchange_rate", "load_status", "unmatched_codes")


def execute_load(warehouse: Warehouse, plan: LoadPlan, dim_currency: DataFrame,
                 dim_date: DataFrame, stop_after: str | None = None) -> LoadResult:
    """Stage, check and write a planned load; see the module doc for the order.

    ``stop_after`` ends the load early, as a crash would: after ``staged`` or
    after one of the loaded tables.
    """
    spark = warehouse.spark
    run_id = uuid.uuid4().hex[:16]
    staged = _stage_path(warehouse, run_id)
    if dim_currency.limit(1).count() == 0:
        raise EmptyCatalogError("the currency dimension is empty; load the catalog first")

    plan.judged.write.parquet(f"{staged}/judged")
    judged = spark.read.parquet(f"{staged}/judged")
    again = _plan_outputs(plan.params, plan.progress, plan.window, judged, dim_currency,
                          plan.extra.get("reusable_dates"), plan.extra["pending"])
    again.new_dates.write.parquet(f"{staged}/dim_date")
    again.new_facts.write.parquet(f"{staged}/fact_exchange_rate")
    again.status.withColumn("run_id", F.lit(run_id)).write.parquet(f"{staged}/load_status")
    again.unmatched.withColumn("run_id", F.lit(run_id)).write.parquet(f"{staged}/unmatched_codes")
    result = _staged_result(warehouse, run_id)
    integrity.check_new_rows(result.new_dates, result.new_facts, dim_date, dim_currency)
    _write_staged(warehouse, run_id, plan.params, plan.window, plan.progress, stop_after)
    return result


def _write_staged(warehouse: Warehouse, run_id: str, params: LoadParams, window: tuple[dt.date, dt.date],
                  progress: Progress, stop_after: str | None) -> None:
    """Record a staged load, append its tables and mark it complete."""
    _record_run(warehouse, run_id, params, window, progress, "staged")
    for name in (() if stop_after == "staged" else LOADED_TABLES):
        warehouse.append(name, warehouse.spark.read.parquet(f"{_stage_path(warehouse, run_id)}/{name}"))
        if name == stop_after:
            break
    if stop_after is None:
        _record_run(warehouse, run_id, params, window, progress, "complete")


def _stage_path(warehouse: Warehouse, run_id: str) -> str:
    return f"{warehouse.root}/load_stage/{run_id}"


def _staged_result(warehouse: Warehouse, run_id: str) -> LoadResult:
    staged = _stage_path(warehouse, run_id)
    return LoadResult(run_id, staged, *[warehouse.spark.read.parquet(f"{staged}/{name}") for name in LOADED_TABLES])


def run_load(warehouse: Warehouse, landed: DataFrame, params: LoadParams,
             catalogs: DataFrame | None = None, refresh_catalog: bool = False,
             stop_after: str | None = None) -> LoadResult:
    """Full run: finish stopped runs, create tables, load the catalog when needed, plan and execute."""
    from ratehouse.operators.catalog import catalog_load_into

    warehouse.create_if_absent()
    complete_stopped_runs(warehouse)
    if catalogs is not None:
        catalog_load_into(warehouse, catalogs, refresh=refresh_catalog)
    dim_currency = warehouse.table("dim_currency")
    dim_date = warehouse.table("dim_date")
    fact = warehouse.table("fact_exchange_rate")
    mode = "resume" if params.mode == "backfill" else params.mode
    plan = plan_load(warehouse.spark, landed, dim_currency, dim_date, fact,
                     LoadParams(params.as_of, params.run_ts, params.base, params.initial_date, mode))
    return execute_load(warehouse, plan, dim_currency, dim_date, stop_after)


def load_from_service(warehouse: Warehouse, respond: Callable[[DataFrame], DataFrame], params: LoadParams,
                      catalogs: DataFrame | None = None) -> DataFrame:
    """Ask the rate service for every pending day of one base and load the answers; returns the facts that this adds.

    ``respond`` adds ``http_status``, ``body``, ``error``, ``answer_id`` and ``calls`` to
    rows of (base, date), as ``call_service`` does.  An answer is judged and loaded
    like a landed snapshot.  Facts come with the ``response_id`` of their answer
    (without ids of the service, the number of the day).  ``service_days`` gets a row
    for every pending day: its outcome and how often it was asked for.  An empty
    currency dimension is filled from ``catalogs``; if it stays empty, nothing is
    asked or loaded.  The star tables are then open to plain SQL by name.
    """
    from ratehouse.operators.catalog import CatalogError, catalog_load_into

    spark = warehouse.create_if_absent().spark
    complete_stopped_runs(warehouse)
    try:
        if catalogs is not None:
            catalog_load_into(warehouse, catalogs)
    except CatalogError as error:
        log.warning("the currency dimension stays empty: %s", error)
    if warehouse.table("dim_currency").isEmpty():
        warehouse.open_to_sql()
        return spark.createDataFrame([], schemas.FACT_EXCHANGE_RATE).select(F.lit(None).cast("long").alias("response_id"), "*")
    last = warehouse.table("dim_date").agg(F.max("date")).first()[0]
    first = last + dt.timedelta(days=1) if last else params.initial_date
    days = _calendar(spark, first, params.last_day).select(F.lit(params.base).alias("base"), "date")
    answers = respond(days).withColumn("snapshot_id", F.coalesce("answer_id", F.unix_date("date").cast("long")))
    landed = answers.where("body is not null and http_status between 200 and 299").select(
        "snapshot_id", F.col("date").alias("requested_date"), F.col("base").alias("requested_base"),
        F.timestamp_seconds(F.lit(params.run_ts)).alias("fetched_at"), "http_status", "body", "error")
    result = run_load(warehouse, landed, params)
    outcome = F.when(F.col("status") == "not_landed", "fetch_error").otherwise(F.col("status"))
    warehouse.append("service_days", answers.join(result.status, F.col("date") == F.col("requested_date")).select(
        F.lit(result.run_id).alias("run_id"), "base", "date", outcome.alias("status"), "calls"))
    warehouse.open_to_sql()
    # One loaded snapshot per effective date.
    sources = (result.status.where("status = 'loaded'").select(F.col("snapshot_id").alias("response_id"), F.col("effective_date").alias("date"))
               .join(warehouse.table("dim_date").select("date", "date_id"), "date"))
    return (result.new_facts.join(broadcast_if_small(sources.select("response_id", "date_id")), "date_id")
            .select("response_id", *schemas.FACT_EXCHANGE_RATE.fieldNames()))


def complete_stopped_runs(warehouse: Warehouse) -> list[LoadResult]:
    """Append what staged but incomplete runs have not written yet, and mark them complete."""
    spark = warehouse.spark
    if not warehouse.exists(LOAD_RUNS):
        return []
    runs = spark.read.parquet(warehouse.path(LOAD_RUNS))
    done = runs.where("state = 'complete'").select("run_id")
    stopped = runs.where("state = 'staged'").join(done, "run_id", "left_anti").collect()
    results = []
    for run in stopped:
        result = _staged_result(warehouse, run.run_id)
        own = {"dim_date": (F.col("date_id") > run.prior_max_date_id, ["date_id"]),
               "fact_exchange_rate": (F.col("fact_id") > run.prior_max_fact_id, ["fact_id"]),
               # Runs of a schedule are staged together; their ids begin with its own.
               "load_status": (F.col("run_id").startswith(run.run_id), ["run_id", "snapshot_id", "requested_date"]),
               "unmatched_codes": (F.col("run_id").startswith(run.run_id), ["run_id", "currency_code"])}
        for name, (written, keys) in own.items():
            rows = spark.read.parquet(f"{result.staged}/{name}")
            stored = warehouse.table(name).where(written).select(*[F.col(k).alias(f"stored_{k}") for k in keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in keys])
            warehouse.append(name, rows.join(stored, same, "left_anti"))
        spark.createDataFrame([(*run[:-1], "complete")], LOAD_RUN_SCHEMA).write.mode("append") \
            .parquet(warehouse.path(LOAD_RUNS))
        results.append(result)
    return results


def _scheduled_runs(warehouse: Warehouse, requests: DataFrame, catalogs: DataFrame, base: str) -> tuple[list[Row], DataFrame]:
    """The runs that can load, in order, and each state of the currency dimension that they meet (``epoch``).

    Which catalogs the runs take is decided from one row per catalog; all are then merged
    in one pass, and the dimension is replaced once.
    """
    from ratehouse.operators.catalog import DIM_COLUMNS, catalog_digest, merge_in_turn

    found = sorted(catalog_digest(catalogs).collect(), key=lambda c: (c.fetched, c.fetch_id))
    usable = [c for c in found if c.usable]
    landed, usable_landed = [c.fetched for c in found], [c.fetched for c in usable]
    stored = warehouse.table("dim_currency")
    epoch, taken, epochs, reads, runs = -1 if stored.isEmpty() else 0, None, {}, [], []
    due = requests.where((F.col("base") == base) & F.col("as_of").isNotNull() & F.col("run_ts").isNotNull())
    for request in due.orderBy("run_ts", "request_id").collect():
        clock = request.run_ts * 1_000_000
        newest = usable[at - 1] if (at := bisect_right(usable_landed, clock)) else None
        if (request.refresh_catalog or epoch < 0) and newest != taken:
            taken = newest
            seen = found[:bisect_right(landed, clock)]
            reads.append((len(seen), sum(not c.parses for c in seen), newest.fetch_id))
            if newest.repeats is None:
                epoch += 1
                epochs[newest.fetch_id] = epoch
            else:
                log.warning("request %s keeps the currency dimension: catalog repeats %s", request.request_id, newest.repeats)
        if request.mode in ("resume", "gaps") and epoch >= 0:
            params = LoadParams(request.as_of, request.run_ts, base, request.initial_date, request.mode)
            runs.append(Row(run=len(runs), request_id=request.request_id, run_ts=request.run_ts, mode=request.mode, epoch=epoch,
                            initial=(params.initial_date - EPOCH_DAY).days, last=(params.last_day - EPOCH_DAY).days))
    states = staged(merge_in_turn(stored, catalogs, epochs), "scheduled-currencies")
    if reads:
        warehouse.append("catalog_loads", warehouse.spark.createDataFrame(reads, "catalogs long, unparseable long, taken_fetch_id long")
                         .withColumn("read_at", F.current_timestamp()))
    if epochs:
        warehouse.replace("dim_currency", states.where("until is null").select(*DIM_COLUMNS))
    held = F.sequence("since", F.coalesce(F.col("until") - 1, F.lit(max(epoch, 0))))
    return runs, states.select(F.explode(held).alias("epoch"), "currency_id", "short_code")


def run_schedule(warehouse: Warehouse, requests: DataFrame, landed: DataFrame, catalogs: DataFrame,
                 base: str = schemas.DEFAULT_BASE, stop_after: str | None = None) -> DataFrame:
    """Run the requested loads of one base in order of their clocks; returns the facts each adds.

    Every run continues from what earlier ones stored and sees only what had
    landed by its ``run_ts``.  A catalog that cannot be merged leaves the
    dimension as it is.  A request without a day or clock, with an unknown mode, or
    met by an empty dimension loads nothing.  All runs are staged and written together,
    like one load (``stop_after`` as there), however many they are.
    """
    facts = load_schedule(warehouse, requests, landed, catalogs, base, stop_after).new_facts
    return facts.select("request_id", *schemas.FACT_EXCHANGE_RATE.fieldNames())


def load_schedule(warehouse: Warehouse, requests: DataFrame, landed: DataFrame, catalogs: DataFrame,
                  base: str = schemas.DEFAULT_BASE, stop_after: str | None = None) -> LoadResult:
    """``run_schedule`` with all its rows; new dates and facts name their ``run``, numbered from 0 in order."""
    from ratehouse.operators.schedule import decide_runs, first_snapshots, with_dimension_flags

    spark = warehouse.create_if_absent().spark
    complete_stopped_runs(warehouse)
    runs, dimensions = _scheduled_runs(warehouse, requests, catalogs, base)
    dim_currency, dim_date, fact = (warehouse.table(t) for t in ("dim_currency", "dim_date", "fact_exchange_rate"))
    progress = progress_of(dim_date, fact)
    parsed = distinct_snapshots(parse_snapshots(landed.where(F.col("requested_base") == base)))
    dated = parsed.withColumn("effective_date", F.when(F.col("pre_status").isNull(), effective_date()))
    snapshots = staged(with_dimension_flags(dated, dimensions), "scheduled-snapshots")

    # One row per calendar day each: what decides which snapshots the runs load.
    firsts = first_snapshots(snapshots).toPandas()
    fact_days = staged(fact.select("date_id").where("date_id is not null").distinct(), "days-of-facts")
    stored = (dim_date.join(fact_days.withColumn("covered", F.lit(True)), "date_id", "left")
              .groupBy(F.unix_date("date").alias("day")).agg(F.min("date_id").alias("date_id"), F.max(F.coalesce("covered", F.lit(False))).alias("covered")))
    undated = fact_days.where(F.col("date_id").between(progress.max_date_id + 1, progress.max_date_id + len(firsts))).toPandas()
    loads, starts, covered = decide_runs(runs, firsts, stored.toPandas(), undated["date_id"], progress.max_date_id)

    run_id = uuid.uuid4().hex[:16]
    folder = _stage_path(warehouse, run_id)
    clocks = spark.createDataFrame([(*run, first) for run, first in zip(runs, starts)],
                                   "run int, request_id long, run_ts long, mode string, epoch int, initial int, last int, first int") \
        .withColumn("run_id", F.concat(F.lit(f"{run_id}-"), "request_id"))
    loads = spark.createDataFrame(loads.assign(slot=range(len(loads))), "run int, snapshot_id long, day int, date_id long, fresh boolean, slot int") \
        .withColumn("date", F.date_from_unix_date("day"))
    loads.where("fresh").select("date_id", "date", F.year("date").alias("year"), F.month("date").alias("month"),
                                F.dayofmonth("date").alias("day"), "run").write.parquet(f"{folder}/dim_date")

    keep = ["run", "run_id", "request_id", "epoch", "date_id", "slot"]
    loaded = (snapshots.join(broadcast_if_small(loads.join(F.broadcast(clocks), "run")), "snapshot_id").withColumn("status", F.lit("loaded")))
    quotes = snapshot_quotes(loaded, F.col("run_ts"), statuses=("loaded",), keep=keep)
    codes = broadcast_if_small(dimensions.select("epoch", "currency_id", F.col("short_code").alias("currency_code")))
    number_rows_by_day(quotes.join(codes, ["epoch", "currency_code"]), progress.max_fact_id, "slot", ["pos", "currency_id"]) \
        .select(*schemas.FACT_EXCHANGE_RATE.fieldNames(), "request_id", "run").write.parquet(f"{folder}/fact_exchange_rate")
    (quotes.join(codes, ["epoch", "currency_code"], "left_anti").groupBy("run_id", "currency_code")
     .agg(F.count(F.lit(1)).alias("quotes"), F.min("date").alias("first_date")).write.parquet(f"{folder}/unmatched_codes"))
    _scheduled_outcomes(clocks, spark.createDataFrame(covered, "day int, since int"), snapshots, loads, base).write.parquet(f"{folder}/load_status")

    result = _staged_result(warehouse, run_id)
    integrity.check_new_rows(result.new_dates, result.new_facts, dim_date, dim_currency)
    if runs:
        day = lambda n: EPOCH_DAY + dt.timedelta(days=n)
        params = LoadParams(day(runs[-1].last + 1), runs[-1].run_ts, base, day(runs[-1].initial), runs[-1].mode)
        window = day(min(starts)), day(max(run.last for run in runs))
        _write_staged(warehouse, run_id, params, window, progress, stop_after)
    return result


def _scheduled_outcomes(clocks: DataFrame, covered: DataFrame, snapshots: DataFrame, loads: DataFrame, base: str) -> DataFrame:
    """One row per run, pending day and snapshot that had landed for it, or ``not_landed``."""
    spread = clocks.repartition(clocks.sparkSession.sparkContext.defaultParallelism)
    days = (spread.where("first <= last").select("run", "run_id", "run_ts", "mode", "epoch", F.explode(F.sequence("first", "last")).alias("day"))
            .join(F.broadcast(covered), "day", "left").where("mode = 'resume' or since is null or since >= run"))
    seen = broadcast_if_small(snapshots.select(F.unix_date("requested_date").alias("day"), "snapshot_id", "fetched_at", "effective_date", "pre_status", "sound"))
    chosen = broadcast_if_small(loads.select("run", "snapshot_id", F.lit(True).alias("chosen")))
    had_landed = (days.day == seen.day) & (seen.fetched_at <= F.timestamp_seconds(days.run_ts))
    status = (F.when(F.col("snapshot_id").isNull(), "not_landed").when(F.col("pre_status").isNotNull(), F.col("pre_status"))
              .when(~F.get("sound", F.col("epoch")), "bad_rate").when(F.col("chosen"), "loaded").otherwise("duplicate"))
    return (days.join(seen, had_landed, "left").drop(seen.day).join(chosen, ["run", "snapshot_id"], "left")
            .select("run_id", "snapshot_id", F.date_from_unix_date("day").alias("requested_date"), F.lit(base).alias("requested_base"),
                    "effective_date", status.alias("status")))


def complete_stored_days(warehouse: Warehouse, landed: DataFrame, catalogs: DataFrame, run_ts: int,
                         base: str = schemas.DEFAULT_BASE) -> DataFrame:
    """Refresh the catalog, then add to stored days the facts they lack; returns those facts.

    The first usable snapshot of each stored day is compared with the day's facts.
    Stored rows never change.  New facts are staged and checked before they are
    appended, and a further run finds nothing left to add.
    """
    from ratehouse.operators.catalog import catalog_load_into

    complete_stopped_runs(warehouse)
    catalog_load_into(warehouse, catalogs, refresh=True)
    dim_currency, dim_date, fact = (warehouse.table(t) for t in ("dim_currency", "dim_date", "fact_exchange_rate"))
    days = broadcast_if_small(dim_date.select("date_id", "date"))
    judged = judge_snapshots(distinct_snapshots(parse_snapshots(landed.where(F.col("requested_base") == base))),
                             dim_currency)
    codes = broadcast_if_small(dim_currency.select("currency_id", "short_code"))
    candidates = (snapshot_quotes(judged, run_ts, statuses=("loaded",))
                  .join(broadcast_if_small(dim_date.groupBy("date").agg(F.min("date_id").alias("date_id"))), "date")
                  .join(codes, F.col("currency_code") == F.col("short_code")))
    stored = fact.join(days, "date_id").select("date", "currency_id")
    lacking = candidates.join(stored, ["date", "currency_id"], "left_anti")
    staged = f"{_stage_path(warehouse, uuid.uuid4().hex[:16])}/fact_exchange_rate"
    number_rows_by_day(lacking, progress_of(dim_date, fact).max_fact_id, "date", ["pos", "currency_id"]) \
        .select(*schemas.FACT_EXCHANGE_RATE.fieldNames()).write.parquet(staged)
    new_facts = warehouse.spark.read.parquet(staged)
    integrity.check_new_rows(dim_date.limit(0), new_facts, dim_date, dim_currency)
    warehouse.append("fact_exchange_rate", new_facts)
    return new_facts


def default_params(spark: SparkSession, landed: DataFrame, mode: str = "resume",
                   base: str = schemas.DEFAULT_BASE) -> LoadParams:
    """Parameters that cover every landed day: ``as_of`` is the day after the last request."""
    last = landed.agg(F.max("requested_date").alias("d")).first().d
    as_of = (last or dt.date.fromisoformat(schemas.DEFAULT_INITIAL_DATE)) + dt.timedelta(days=1)
    run_ts = int(dt.datetime(as_of.year, as_of.month, as_of.day,
                             tzinfo=dt.timezone.utc).timestamp())
    return LoadParams(as_of=as_of, run_ts=run_ts, base=base, mode=mode)


__all__ = ["LoadParams", "LoadPlan", "plan_load", "execute_load", "run_load",
           "complete_stopped_runs", "load_from_service", "run_schedule", "complete_stored_days", "missing_days", "days_with_facts", "progress_of",
           "default_params", "midnight_epoch_seconds"]


def run_multi_base_load(spark: SparkSession, landed: DataFrame, dim_currency: DataFrame,
                        root: str, as_of: dt.date, run_ts: int) -> DataFrame:
    """Load snapshots of every base into one fact set with grain (date, base, currency).

    Each base is judged on its own (a repeated ``(base, effective date)`` is a
    duplicate).  Facts are written partitioned by base, so a scan for one
    base reads only its folder; status rows are written per request.
    """
    judged = judge_snapshots(distinct_snapshots(parse_snapshots(
        landed.where(F.col("requested_date") < F.lit(as_of)))), dim_currency)
    judged.write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    judged.select("snapshot_id", "requested_date", "requested_base", "effective_date", "status") \
        .write.parquet(f"{root}/status")
    codes = broadcast_if_small(dim_currency.select("currency_id", "short_code"))
    facts = (snapshot_quotes(judged, run_ts, statuses=("loaded",))
             .join(codes, F.col("currency_code") == F.col("short_code"))
             .select("date", F.col("requested_base").alias("base"), "currency_code", "currency_id",
                     "rate", "timestamp"))
    facts.write.partitionBy("base").parquet(f"{root}/facts")
    # The declared schema keeps bases as text and lets a load without facts be read.
    return spark.read.schema(facts.schema).parquet(f"{root}/facts").select("date", "base", "currency_code",
                                                      "currency_id", "rate", "timestamp")
