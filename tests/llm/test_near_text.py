"""Alignment against the textbook table, and groups of copies that the test builds."""

import random

import numpy as np

from ratehouse.llm.near_text import alike_bags, banded_edits, drop_near_duplicates, near_duplicates, word_bag


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_alignment():
    rng = random.Random(4)
    for _ in range(3000):
        a = [rng.randrange(5) for _ in range(rng.randrange(30))]
        b = list(a) if rng.random() < 0.6 else [rng.randrange(5) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(8)):
            k = rng.randrange(len(b) + 1)
            b[k:k + rng.randrange(2)] = [rng.randrange(5)] * rng.randrange(2)
        most, want = rng.randrange(16), edits(a, b)
        assert banded_edits(np.array(a, np.uint64), np.array(b, np.uint64), most) == (want if want <= most else None)


def test_groups(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(3000)]
    rows, want = [], {}
    for group in range(40):
        text = [rng.choice(words) for _ in range(rng.randrange(60, 300))]
        for copy in range(60 if group == 0 else rng.randrange(1, 5)):
            changed = list(text)
            for _ in range(len(text) // 40 if copy % 2 else 0):
                changed[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(changed), group))
    passage = " ".join(rng.choice(words) for _ in range(60))
    for k in range(30):
        rows.append((len(rows), " ".join(rng.choice(words) for _ in range(200)) + " " + passage, 1000 + k))
    rows += [(len(rows) + k, t, g) for k, (t, g) in enumerate([(None, 2000), ("", 2000), ("Hi.", 2001), ("Hi.", 2001), ("Ho ho", 2002)])]
    for i, _, g in rows:
        want.setdefault(g, i)
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = {r["doc_id"]: r for r in near_duplicates(df).collect()}
    assert {i: r["group_id"] for i, r in got.items()} == {i: want[g] for i, _, g in rows}
    assert {i for i, r in got.items() if r["kept"]} == set(want.values())
    left = drop_near_duplicates(df.unionByName(df))
    assert left.columns == df.columns and sorted(r[0] for r in left.collect()) == sorted(want.values())


def test_copies_that_resemble_only_the_original(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    original = fresh(200)
    rows = [(0, " ".join(original))]
    for k in range(1, 1001):
        copy = list(original)
        for at in sorted(rng.sample(range(200), 4), reverse=True):
            copy[at:at] = fresh(10)
        rows.append((k, " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert {r["group_id"] for r in near_duplicates(df).collect()} == {0}


def test_pairs_within_a_large_set(spark):
    """Texts with a long passage in common, of which only some pairs are near duplicates."""
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = fresh(120), []
    for k in range(0, 1200, 2):
        own = fresh(60)
        rows += [(k, " ".join(passage + own)), (k + 1, " ".join(passage + own[:35] + fresh(25)))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert {r["doc_id"]: r["group_id"] for r in near_duplicates(df).collect()} == {k: k - k % 2 for k, _ in rows}


def test_word_bags_keep_every_near_duplicate():
    rng = random.Random(10)
    for _ in range(300):
        a = [rng.randrange(40) for _ in range(rng.randrange(1, 40))]
        b = [rng.randrange(40) if rng.random() < 0.15 else x for x in a if rng.random() < 0.9] or [1]
        bags = np.stack([np.frombuffer(word_bag(np.array(x, np.uint64)), np.uint8) for x in (a, b)])
        found = alike_bags(bags, np.array([len(a), len(b)]), np.array([1, 2]), np.array([0, 0]), 0.8)
        assert found or edits(a, b) > 0.2 * max(len(a), len(b))


def test_null_ids_and_empty_table(spark):
    text = "one two three four five six seven eight nine ten eleven"
    df = spark.createDataFrame([(None, text), (None, text), (4, text + " twelve"), (4, "other words"), (None, "alone here")],
                               "doc_id long, text string")
    left = sorted(drop_near_duplicates(df).collect(), key=str)
    assert [(r[0], r[1].split()[0]) for r in left] == [(4, "one"), (4, "other"), (None, "alone")]
    assert near_duplicates(df.limit(0)).count() == 0
