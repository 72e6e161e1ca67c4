"""Deal rows to training shards in a reproducible shuffled order.

Rows get global numbers 0..n-1, a keyed Feistel network permutes these numbers,
and a row's permuted number gives both its shard and its slot there.  Anyone
who knows the row count and the seed can compute where row ``i`` went, or which
row fills a slot, without reading the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.frames import column, without

ROUNDS = 4
# Numbers outside 0..n-1 are permuted again until they fall inside.  Fewer than
# sqrt(n) + 1 of them exist, so a walk of this length either must have ended
# (small n) or fails with a chance below 2**-150 a row (large n).
MAX_WALK = 32
# Rows are numbered bucket by bucket; the fixed count keeps the numbers
# independent of cluster settings and bounds the table of bucket offsets.
BUCKETS = 16384


def _network(x: Column, rows: int, seed: int, inverse: bool) -> Column:
    """One pass of the Feistel network over the smallest grid a x b that holds ``rows`` numbers."""
    a = math.isqrt(max(rows - 1, 0)) + 1
    b = max(1, -(-rows // a))
    left, right = F.call_function("div", x, F.lit(b)), x % F.lit(b)
    sign = F.lit(-1 if inverse else 1)
    for k in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        if k % 2:
            right = F.pmod(right + sign * F.pmod(F.xxhash64(F.lit(seed), F.lit(k), left), F.lit(b)), F.lit(b))
        else:
            left = F.pmod(left + sign * F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), F.lit(a)), F.lit(a))
    return left * F.lit(b) + right


def permuted(x: Column, rows: int, seed: int = 0, inverse: bool = False) -> Column:
    """The place of number ``x`` in a shuffle of 0..rows-1; ``inverse`` gives the number at a place."""
    a = math.isqrt(max(rows - 1, 0)) + 1
    walk = min(a * max(1, -(-rows // a)) - rows, MAX_WALK)
    first = _network(x.cast("long"), rows, seed, inverse)
    if not walk:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(walk)), first,
                       lambda at, _: F.when(at < rows, at).otherwise(_network(at, rows, seed, inverse)))


def number_rows(df: DataFrame, keys: Sequence[str], name: str = "row_number") -> DataFrame:
    """Add gapless global numbers from 0, in an order that only the ``keys`` decide.

    Rows that agree in all keys are taken as interchangeable copies.  Null keys
    are allowed.  No step needs a global sort: rows are ordered within hashed
    buckets, and the buckets' sizes give each one's first number.
    """
    rows = without(df, [name]).withColumn("__bucket", F.pmod(F.xxhash64(*map(column, keys)), F.lit(BUCKETS)))
    sizes = rows.groupBy("__bucket").agg(F.count("*").alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__bucket").orderBy(*map(column, keys))
    return (rows.withColumn("__at", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "__bucket")
            .withColumn(name, (F.col("__start") + F.col("__at")).cast("long"))
            .drop("__bucket", "__start", "__at"))


def shard_rows(df: DataFrame, shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 within the shard).

    Shard sizes differ by one row at most.  The same rows, seed and shard count
    always give the same result.  An empty table stays empty; repeated rows each
    get a slot of their own.
    """
    rows = df.count()
    place = permuted(F.col("__row"), max(rows, 1), seed)
    return (number_rows(without(df, ["shard", "slot"]), keys, "__row")
            .withColumn("__place", place)
            .withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.call_function("div", F.col("__place"), F.lit(shards)))
            .drop("__row", "__place"))
