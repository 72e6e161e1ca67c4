"""Held-out accuracy of the quality model, and benchmark passages against plain search."""

import os
import random
import re

from ratehouse.llm import decontaminate
from ratehouse.llm.decontaminate import find_passages
from ratehouse.llm.quality import classify_quality


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = classify_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels).where("held_out")
    rows = scored.join(labels, "doc_id").select("quality", "predicted").collect()
    for label in (0, 1):
        own = [r["predicted"] == label for r in rows if r["quality"] == label]
        assert len(own) > 50 and sum(own) / len(own) > 0.95


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "word " * 100_000), (3, "퟿!")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "doc_id long, quality int")
    assert {r["predicted"] for r in classify_quality(docs, labels).collect()} == {1}
    assert {r["score"] for r in classify_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_passages_match_plain_search(spark):
    rng = random.Random(8)
    vocabulary = [f"t{k}" for k in range(30)] + ["É", "ß9"]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 10, 14, 30])))) for k in range(25)]
    items += [(3, items[9][1]), (None, "... !"), (77, None)]
    docs = []
    for k in range(150):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        if k % 3 == 0:
            part = words(rng.choice(items[:25])[1])
            text[5:5] = part[rng.randrange(3):]
        docs.append((k, ", ".join(text).upper() if k % 2 else " ".join(text)))
    docs += [(None, None), (1000, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 as n_hit")
    got = find_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    for r in got:
        text, hit, found = words(r["text"]), set(), set()
        for item, body in items:
            own = words(body)
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(text) - size + 1):
                if size and tuple(text[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(text), len(hit), sorted(found))
        assert r["contaminated"] == bool(hit) and set(r["item_ids"]) <= set(r["near_ids"])


def test_near_passages(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item.replace("five", "five extra")), (2, item.replace("five", "")), (3, item)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in find_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string"), drop_text=True).collect()}
    assert [got[k]["near_ids"] for k in (1, 2, 3)] == [["7"], [], ["7"]] and [got[k]["n_hit"] for k in (1, 2, 3)] == [0, 0, 10]
    assert find_passages(docs, docs.limit(0), item_id="doc_id").where("contaminated").count() == 0


def test_one_index_serves_several_test_sets(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 12)
    texts = [" ".join(f"w{k}" for k in range(start, start + 40)) for start in range(0, 200, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as hits", "2 as terms", "3 as exact")
    index = decontaminate.build_index(docs)
    for low in (0, 65):
        items = [(k, " ".join(f"w{j}" for j in range(low + 15 * k, low + 15 * k + 12))) for k in range(6)]
        got = decontaminate.search_index(index, spark.createDataFrame(items, "item_id long, text string"), slop=0)
        assert got.columns[:5] == docs.columns
        for r in got.collect():
            assert r["item_ids"] == [str(k) for k, t in items if any(" ".join(t.split()[i:i + 10]) + " " in r["text"] + " " for i in range(3))]
