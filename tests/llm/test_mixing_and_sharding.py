"""Permutations, shard laws, and the targets and budgets of source mixes."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratehouse.llm.mixing import mix_sources, source_weights
from ratehouse.llm.sharding import permuted, shard_rows


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 16, 17, 90, 1000, 1025])
def test_permutation_and_inverse(spark, rows):
    df = spark.range(rows).select("id", permuted(F.col("id"), rows, 9).alias("at"))
    got = df.select("id", "at", permuted(F.col("at"), rows, 9, inverse=True).alias("back")).collect()
    assert sorted(r["at"] for r in got) == list(range(rows)) and all(r["back"] == r["id"] for r in got)


def test_shards(spark):
    df = spark.range(1003).selectExpr("if(id % 10 = 0, null, id) as doc_id", "'x' as shard", "id as extra")
    once = shard_rows(df, 40, seed=1)
    slots = {}
    for r in once.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(40)) and {len(s) for s in slots.values()} == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    known = lambda d: sorted((r["doc_id"], r["shard"], r["slot"]) for r in d.where("doc_id is not null").collect())
    assert known(once) == known(shard_rows(df.repartition(7, "extra"), 40, seed=1))
    assert shard_rows(df.limit(0), 40).count() == 0


def documents(spark):
    return spark.range(6000).selectExpr(
        "id as doc_id", "case when id < 4000 then 'a' when id < 5900 then 'b' else null end as source",
        "repeat('word ', int(1 + id % 7)) as text", "'old' as tokens")


def test_repeat_limit(spark):
    got = mix_sources(documents(spark), max_repeats=3.0, block_rows=200).select("doc_id", "source", "tokens", "pass").collect()
    times = Counter(r["doc_id"] for r in got)
    assert set(times) == set(range(6000)) and max(times.values()) <= 3
    tokens = Counter()
    for r in got:
        tokens[r["source"]] += r["tokens"]
    own = Counter()
    for i in range(6000):
        own["a" if i < 4000 else "b" if i < 5900 else None] += 1 + i % 7
    assert tokens["a"] == own["a"] and math.isclose(tokens[None], 3 * own[None], rel_tol=0.02)
    # Repeats fall off evenly in the logarithm of the share.
    exponent = 1 - math.log(3) / math.log(own["a"] / own[None])
    assert math.isclose(tokens["b"] / own["b"], (own["b"] / own["a"]) ** (exponent - 1), rel_tol=0.02)


def test_entropy_and_budget(spark):
    docs = documents(spark).withColumn("tokens", F.size(F.split(F.trim("text"), " ")).cast("long"))
    w = {r["source"]: r for r in source_weights(docs, min_entropy=0.9, budget_tokens=12000).collect()}
    assert math.isclose(-sum(r["weight"] * math.log(r["weight"]) for r in w.values()), 0.9, abs_tol=1e-6)
    assert math.isclose(sum(r["passes"] * r["tokens"] for r in w.values()), 12000, rel_tol=1e-9)
    mixed = mix_sources(documents(spark), min_entropy=0.9, budget_tokens=12000, block_rows=200)
    assert math.isclose(mixed.agg(F.sum("tokens")).first()[0], 12000, rel_tol=0.01)


def test_rows_without_tokens(spark):
    df = spark.createDataFrame([(1, None, None), (2, "s", ""), (None, "s", " "), (3, "t", "a b")], "doc_id long, source string, text string")
    assert sorted(mix_sources(df).select("doc_id").collect(), key=str) == [(1,), (2,), (3,), (None,)]
    assert mix_sources(df.limit(0)).count() == 0
