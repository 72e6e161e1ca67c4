"""Call a rate service from Spark tasks: a fixed number of calls at once, retries, answers stored once."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.operators.keys import number_rows_by_day
from ratehouse.session import staged

# One call: the row that asks (as a mapping) and the number of the try, from 1.  It gives
# ``http_status``, ``body``, ``error`` and ``answer_id``, each optional, or None for no answer.
Ask = Callable[[Mapping, int], Mapping | None]
ANSWER = "http_status int, body string, error string, answer_id long, calls int"


def call_service(calls: DataFrame, ask: Ask, store: str, at_once: int = 4, tries: int | None = 5,
                 pause: float = 1.0, per_second: float | None = None, wave: int = 5000) -> DataFrame:
    """Ask for every distinct base and day of ``calls`` and add the answer: ``http_status``, ``body``, ``error``, ``answer_id``, ``calls``.

    ``at_once`` tasks call side by side, together at most ``per_second`` times a
    second.  A try fails if it raises, or has no body or a status outside 200-299;
    it is repeated after ``pause`` seconds, then twice as long, and so on, until
    ``tries`` were made (None: no limit) or no answer comes.  The last failure is
    kept as an answer of its own, so one day never stops another.

    Answers are appended to the folder ``store`` in waves of ``wave`` days.  What it
    already holds is not asked again: reading the result causes no calls, and a
    run that was stopped repeats one wave at most.  ``ask`` runs on executors; keep
    credentials in their environment, not in the function.
    """
    spark = calls.sparkSession
    names = calls.columns
    schema = "base string, date date, " + ANSWER
    gap = at_once / per_second if per_second else 0.0

    def answer(row: dict) -> dict:
        n, last = 0, {}
        while tries is None or n < tries:
            n += 1
            began = time.monotonic()
            try:
                got = ask(row, n)
                if got is None:
                    last = {"error": "no answer", **{k: v for k, v in last.items() if v is not None}}
                    break
                last = dict(got)
            except Exception as error:
                # The message may hold the address with its key, so only the kind is kept.
                last = {"error": type(error).__name__}
            if last.get("body") is not None and 200 <= (last.get("http_status") or 0) < 300:
                time.sleep(max(0.0, gap - (time.monotonic() - began)))
                break
            last = {**last, "body": None, "error": last.get("error") or f"status {last.get('http_status')}"}
            time.sleep(max(pause * 2 ** (n - 1) if n != tries else 0.0, gap - (time.monotonic() - began)))
        return {"base": row["base"], "date": row["date"], "http_status": last.get("http_status"), "body": last.get("body"),
                "error": last.get("error"), "answer_id": last.get("answer_id"), "calls": n}

    def run(batches):
        kinds = pa.schema([("base", pa.string()), ("date", pa.date32()), ("http_status", pa.int32()), ("body", pa.string()),
                           ("error", pa.string()), ("answer_id", pa.int64()), ("calls", pa.int32())])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([answer(row) for row in batch.to_pylist()], schema=kinds)

    asked = calls.dropDuplicates(["base", "date"])
    try:
        held = spark.read.schema(schema).parquet(store).select("base", "date")
        asked = asked.join(broadcast_if_small(held), ["base", "date"], "left_anti")
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(store)
    # Numbered by day, so that every wave and every task gets its share.
    numbered = staged(number_rows_by_day(asked, 0, "date", ["base"], key="__call"), "service-calls")
    for start in range(0, numbered.count(), wave):
        part = numbered.where((F.col("__call") > start) & (F.col("__call") <= start + wave))
        part.repartition(at_once, "__call").select(*names).mapInArrow(run, schema).write.mode("append").parquet(store)
    answers = spark.read.schema(schema).parquet(store)
    clashing = {"http_status", "body", "error", "answer_id", "calls"}
    return calls.select(*[c for c in names if c not in clashing]).join(answers, ["base", "date"])


def replaying() -> Ask:
    """A service that answers the n-th call for a row with the n-th entry of its list ``recorded``."""

    def replay(call: Mapping, n: int) -> Mapping | None:
        recorded = call["recorded"] or ()
        return recorded[n - 1] if n <= len(recorded) else None

    return replay


def with_recordings(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Add to each base and day its recorded responses in the order of recording, for ``replaying``."""
    one = F.struct(F.col("response_id").alias("answer_id"), "http_status", "body", "error")
    recorded = responses.groupBy("base", "date").agg(F.sort_array(F.collect_list(one)).alias("recorded"))
    return calls.join(recorded, ["base", "date"], "left")
