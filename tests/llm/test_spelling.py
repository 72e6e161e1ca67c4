"""Near words against a comparison of all pairs."""

import random
import re
from collections import Counter

from ratehouse.llm import spelling
from ratehouse.llm.spelling import LetterIndex, count_words, group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def grouped_by_hand(counts, ratio):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        leads = near and -near[0][0] >= ratio * n and -near[0][0] > n
        out[word] = [near[0][1] if leads else None, word, n, len(near), -near[0][0] if leads else None]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(r) for w, r in out.items()}


def some_words(rng, count, letters="abcß", least=1, most=7):
    return {"".join(rng.choice(letters) for _ in range(rng.randrange(least, most + 1))) for _ in range(count)}


def test_index_finds_words_one_edit_away():
    rng = random.Random(1)
    words = sorted(some_words(rng, 400))
    index = LetterIndex(words)
    for word in [*words, "abcabcabcabc", "z"]:
        assert [w for k, w in enumerate(words) if index.near(word) >> k & 1] == [w for w in words if one_edit(word, w)]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    counts = {w: 5 ** rng.randrange(6) + rng.randrange(3) for w in some_words(rng, 700)}
    rows = [*counts.items(), (None, 3)]
    for block in (spelling.BLOCK, 20):
        monkeypatch.setattr(spelling, "BLOCK", block)
        got = group_spellings(spark.createDataFrame(rows, "word string, n long").repartition(6))
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == grouped_by_hand(counts, 5)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 3)
    texts = [None, "", "Größe GRÖSSE größe,x", "a1b Abc-abc ÀB", "ÀB àb × ÷ × naïve", "abc " * 50_000]
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r["word"]: r["n"] for r in count_words(df, min_letters=2, min_count=2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) > 1 and n > 1}
    assert group_spellings(count_words(df.limit(0))).count() == 0
