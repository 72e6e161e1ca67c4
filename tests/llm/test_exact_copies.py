"""Equal texts against a plain grouping in Python."""

import random

from ratehouse.llm.exact_copies import drop_copies, mark_copies

KINDS = "doc_id long, text string, kept int, source string"


def lowered(text):
    return (text or "").encode().lower()


def marked_by_hand(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(i)
    return sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)


def test_groups_equal_a_plain_grouping(spark):
    rng = random.Random(2)
    long = "Weather " * 5000
    texts = [None, "", " ", "É", "é", "A", "a", "aé", "Aé", long + "x", long + "y", long.upper() + "X",
             *("".join(rng.choice("abAB") for _ in range(rng.randrange(1, 7))) for _ in range(600)),
             *("same start " * 9 + rng.choice("abcD") * 3 for _ in range(50))]
    rows = [(k * 7 % 1009, t, 5, "s") for k, t in enumerate(texts)]
    got = mark_copies(spark.createDataFrame(rows, KINDS).repartition(5))
    assert got.columns == ["doc_id", "text", "source", "keep_id", "group_size", "kept"]
    want = marked_by_hand(rows)
    assert sorted(tuple(r) for r in got.drop("text", "source").collect()) == want
    # With a bitmap of one bit every text is read in full, and the result is the same.
    assert sorted(tuple(r) for r in mark_copies(spark.createDataFrame(rows, KINDS), prefix=1, bitmap_bits=1).drop("text", "source").collect()) == want


def test_repeated_rows_and_null_ids(spark):
    rows = [(3, "One"), (3, "one"), (None, "one"), (None, "two"), (None, "TWO"), (4, "three"), (None, "four")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["text"]): (r["keep_id"], r["group_size"], r["kept"]) for r in mark_copies(df).collect()}
    assert got == {(3, "One"): (3, 3, True), (3, "one"): (3, 3, True), (None, "one"): (3, 3, False), (None, "two"): (None, 2, True),
                   (None, "TWO"): (None, 2, True), (4, "three"): (4, 1, True), (None, "four"): (None, 1, True)}
    left = drop_copies(df).collect()
    assert sorted((r["text"].lower() for r in left)) == ["four", "one", "three", "two"]
    assert mark_copies(df.limit(0)).count() == drop_copies(df.limit(0)).count() == 0
