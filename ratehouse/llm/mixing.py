"""Mix sources to temperature-scaled target weights.

A source with share ``p`` of all tokens gets a weight proportional to
``p ** exponent``.  Exponent 1 keeps the natural mix, 0 makes all sources equal.
The exponent is bisected until the mix meets its target: an entropy, or a limit
on how often any source may be repeated.  The weights are then realised by
reading blocks of a source in freshly permuted order, pass after pass, each
block up to its token budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.frames import column, staged, without

GRID = 32
LEVELS = 7


def token_count(text: str = "text") -> Column:
    """Tokens of a text, counted as its runs of characters other than white space."""
    return F.regexp_count(F.coalesce(column(text), F.lit("")), F.lit(r"\S+")).cast("long")


def _bisect(shares: DataFrame, past: Callable[[dict], bool]) -> tuple[float, float]:
    """Neighbouring exponents in [0, 1] below and at which the mix is ``past`` its target.

    ``past`` must turn from false to true as the exponent grows.  Each job over
    the table of sources halves the interval five times at once by evaluating
    a grid of exponents; only sums reach the driver.
    """
    low, high = 0.0, 1.0
    for _ in range(LEVELS):
        at = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        sums = shares.agg(*[agg.alias(f"{name}{k}") for k, x in enumerate(at) for name, agg in (
            ("total", F.sum(F.pow("share", F.lit(x)))),
            ("logs", F.sum(F.pow("share", F.lit(x)) * F.lit(x) * F.log("share"))),
            ("least", F.min(F.pow("share", F.lit(x - 1)))),
            ("most", F.max(F.pow("share", F.lit(x - 1)))))]).first()
        found = [k for k in range(GRID + 1)
                 if past({n: sums[f"{n}{k}"] for n in ("total", "logs", "least", "most")})]
        if not found or not found[0]:
            return (at[0], at[0]) if found else (at[-1], at[-1])
        low, high = at[found[0] - 1], at[found[0]]
    return low, high


def source_weights(docs: DataFrame, source: str = "source", tokens: str = "tokens",
                   max_repeats: float = 2.0, min_entropy: float | None = None,
                   budget_tokens: int | None = None) -> DataFrame:
    """Target weight and number of passes per source: source, rows, tokens, share, weight, passes.

    ``min_entropy`` (in nats) asks for the mildest flattening that reaches this
    entropy, at most that of equal weights.  Without it, ``max_repeats`` asks
    for the strongest flattening that reads no source more often than this; a
    budget that needs more repeats even in the natural mix keeps the natural mix.
    ``budget_tokens`` is the size of the mix; without it the mix is as large as
    it must be to read every source at least once.  Sources without any token
    are left out.
    """
    sizes = staged(docs.groupBy(column(source).alias("source"))
                   .agg(F.count("*").alias("rows"), F.sum(column(tokens)).alias("tokens"))
                   .where("tokens > 0"), "source-sizes")
    total, count = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count("*")).first()
    shares = sizes.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    size = None if budget_tokens is None else budget_tokens / max(total, 1)

    def entropy(s: dict) -> float:
        return math.log(s["total"]) - s["logs"] / s["total"]

    def repeats(s: dict) -> float:
        return s["most"] / s["least"] if size is None else s["most"] * size / s["total"]

    exponent = 1.0
    if count and min_entropy is not None:
        exponent = _bisect(shares, lambda s: entropy(s) < min(min_entropy, math.log(count)) - 1e-9)[0]
    elif count:
        exponent = _bisect(shares, lambda s: repeats(s) <= max_repeats * (1 + 1e-9))[1]
    raw = shares.withColumn("raw", F.pow("share", F.lit(exponent)))
    all_raw, least = raw.agg(F.sum("raw"), F.min(F.col("raw") / F.col("share"))).first()
    scale = 1.0 if not count else 1 / least if size is None else size / all_raw
    return raw.select("source", "rows", "tokens", "share", (F.col("raw") / F.lit(all_raw or 1.0)).alias("weight"),
                      (F.col("raw") / F.col("share") * F.lit(scale)).alias("passes"))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text",
                keys: Sequence[str] = ("doc_id",), seed: int = 0, block_rows: int = 1000,
                **target) -> DataFrame:
    """Rows of ``docs`` as often as the mix reads them, with ``tokens``, ``pass`` and ``block``.

    ``target`` takes the settings of ``source_weights``.  Rows of a source are
    dealt to blocks of about ``block_rows`` rows by a hash of ``keys``.  Every
    pass reads each block in a new permuted order; the last, partial pass stops
    where the block's token budget is used up, to the nearest row.  Rows with a
    null source form a source of their own.  Rows of a source without any token
    are kept once.
    """
    counted = (without(docs, ["tokens", "pass", "block"]).withColumn("tokens", token_count(text)))
    weights = source_weights(counted, source, "tokens", **target).select(
        F.col("source").alias("__source"), F.col("rows").alias("__rows"), F.col("passes").alias("__passes"))
    planned = (counted.join(weights, column(source).eqNullSafe(F.col("__source")), "left")
               .withColumn("__passes", F.coalesce("__passes", F.lit(1.0)))
               .withColumn("__last", F.greatest(F.ceil(F.col("__passes") - 1e-6), F.lit(1)).cast("int") - 1)
               .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("__last"))))
               .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), *map(column, keys)),
                                           F.ceil(F.coalesce("__rows", F.lit(1)) / block_rows)).cast("int")))
    block = Window.partitionBy(column(source), "pass", "block")
    order = block.orderBy(F.xxhash64(F.lit(seed), F.col("pass"), *map(column, keys)), *map(column, keys))
    budget = (F.col("__passes") - F.col("pass")) * F.sum("tokens").over(block)
    read = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens") / 2
    return (planned.withColumn("__read", read).withColumn("__budget", budget)
            .where((F.col("pass") < F.col("__last")) | (F.col("__passes") >= F.col("pass") + 1 - 1e-6)
                   | (F.col("__read") < F.col("__budget")))
            .drop("__source", "__rows", "__passes", "__last", "__read", "__budget"))
