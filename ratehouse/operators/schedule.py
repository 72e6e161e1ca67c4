"""Decide what a series of loads stores, when each continues from what earlier ones stored.

Which snapshot a run loads depends on the days stored before it, and on nothing else
of the earlier runs.  So the series is decided over a digest with about one row per
calendar day; rates, facts and outcomes are then worked out for all runs at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = np.iinfo(np.int32).max


def with_dimension_flags(snapshots: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Add what each state of the dimension (``epoch``, from 0) makes of a parsed snapshot.

    ``sound``: whether it can be loaded; ``known``: whether it quotes a known code.
    """
    codes = dimensions.groupBy("epoch").agg(F.collect_set("short_code").alias("codes"))
    states = codes.agg(F.sort_array(F.collect_list(F.struct("epoch", "codes"))).alias("states"))
    quoted = F.transform("rates", lambda e: e["currency_code"])
    meets = lambda column: F.transform("states", lambda s: F.coalesce(F.arrays_overlap(column, s["codes"]), F.lit(False)))
    return (snapshots.crossJoin(F.broadcast(states))
            .withColumn("sound", F.transform(meets(F.col("bad_codes")), lambda bad: F.col("pre_status").isNull() & ~bad))
            .withColumn("known", meets(quoted)).drop("states"))


def first_snapshots(flagged: DataFrame) -> DataFrame:
    """The snapshots that can matter: of those alike in days and flags, the first to land always comes first."""
    return (flagged.where(F.exists("sound", lambda s: s))
            .groupBy(F.unix_date("requested_date").alias("requested"), F.unix_date("effective_date").alias("effective"), "sound", "known")
            .agg(F.min(F.struct(F.unix_micros("fetched_at").alias("landed"), "snapshot_id")).alias("first"))
            .select("requested", "effective", "sound", "known", "first.*"))


def decide_runs(runs: Sequence, firsts: pd.DataFrame, stored: pd.DataFrame, undated: Sequence[int],
                max_date_id: int) -> tuple[pd.DataFrame, list[int], pd.DataFrame]:
    """What each run loads, the first day it asks for, and since which run a day has facts.

    ``runs``, in order, have ``initial`` and ``last`` (days since 1970), ``run_ts``, ``mode`` and
    ``epoch``.  ``stored`` has a row per stored ``day`` with ``date_id`` and ``covered`` (it has
    facts); ``undated`` are date ids of facts whose date is not stored yet.
    """
    firsts = firsts.sort_values(["requested", "landed", "snapshot_id"], ignore_index=True)
    asked, given = firsts["requested"].to_numpy(int), firsts["effective"].to_numpy(int)
    landed, number = firsts["landed"].to_numpy("int64"), firsts["snapshot_id"].to_numpy("int64")
    # One row per state of the dimension.
    flags = {name: np.array(firsts[name].tolist(), bool).reshape(len(firsts), -1 if len(firsts) else 1).T for name in ("sound", "known")}
    days = np.unique(np.concatenate([asked, given, stored["day"].to_numpy(int)]))
    asked, given, have = (np.searchsorted(days, d) for d in (asked, given, stored["day"].to_numpy(int)))
    ids, is_stored, since = np.zeros(len(days), "int64"), np.zeros(len(days), bool), np.full(len(days), NEVER)
    ids[have], is_stored[have] = stored["date_id"], True
    since[have[stored["covered"].to_numpy(bool)]] = -1
    newest = days[have].max() if len(have) else None
    loads, starts = [], []
    for at, run in enumerate(runs):
        resumes = run.mode == "resume"
        starts.append(int(newest) + 1 if resumes and newest is not None else run.initial)
        fits = (days[asked] >= starts[-1]) & (days[asked] <= run.last) & (landed <= run.run_ts * 1_000_000) & np.any(flags["sound"][run.epoch:run.epoch + 1], axis=0)
        fits &= ~is_stored[given] if resumes else (since[asked] == NEVER) & (since[given] == NEVER)
        able = np.flatnonzero(fits)
        day, first = np.unique(given[able], return_index=True)
        if not len(day):
            continue
        chosen, fresh = able[first], ~is_stored[day]
        ids[day[fresh]] = max_date_id + 1 + np.arange(fresh.sum())
        max_date_id += int(fresh.sum())
        is_stored[day] = True
        since[day[flags["known"][run.epoch, chosen] | np.isin(ids[day], undated)]] = at
        newest = days[day].max() if newest is None else max(newest, days[day].max())
        loads.append(pd.DataFrame({"run": at, "snapshot_id": number[chosen], "day": days[day], "date_id": ids[day], "fresh": fresh}))
    none = pd.DataFrame({"run": [], "snapshot_id": [], "day": [], "date_id": []}, dtype="int64").assign(fresh=np.array([], bool))
    covered = since != NEVER
    return pd.concat(loads or [none], ignore_index=True), starts, pd.DataFrame({"day": days[covered], "since": since[covered]})
