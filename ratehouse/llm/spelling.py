"""Spelling variants: words one edit apart, each led back to its commonest form.

Two words one edit apart share their first or their last half, so words meet in
groups by such halves.  Within a group a bit-sliced index holds, for each position
and letter, the set of words with that letter there, one bit a word.  Reading a
word letter by letter keeps four sets at once: words equal so far, and words with
one letter replaced, one more or one less, which look at their letters in place,
one ahead or one behind.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.llm.frames import column, staged

# Longest runs of these are words: letters a to z and U+00C0 to U+00FF.
WORD = "[a-zÀ-ÿ]+"
# Words of a block; groups with more are compared block by block.
BLOCK = 4096
# Words that a task counts before it passes its counts on.
HELD = 1 << 18


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and every other character as it is."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_letters`` that occur at least ``min_count`` times: ``word``, ``n``.

    A word is a longest run of the letters a to z and U+00C0 to U+00FF, once A to Z
    are in lower case.  Null texts hold none.
    """

    def run(batches):
        find, counts = re.compile(WORD).findall, Counter()

        def rows():
            long = [w for w in counts if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([counts[w] for w in long], pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(find(lower_ascii(value.as_py() or "")))
                if len(counts) > HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    return (docs.select(column(text).alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class LetterIndex:
    """Which of some words have a letter at a position, as bits of integers."""

    def __init__(self, words: list[str]):
        self.places: list[dict[str, int]] = [{} for _ in range(max(map(len, words), default=0) + 2)]
        self.lengths: dict[int, int] = {}
        for k, word in enumerate(words):
            bit = 1 << k
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | bit
            for letters, letter in zip(self.places, word):
                letters[letter] = letters.get(letter, 0) | bit
        self.all = (1 << len(words)) - 1

    def near(self, word: str) -> int:
        """The words exactly one inserted, deleted or replaced letter away from ``word``."""
        equal, replaced, more, less = self.all, 0, 0, 0
        behind, here = {}, self.places[0]
        for letter, ahead in zip(word, self.places[1:] + [{}] * max(0, len(word) + 1 - len(self.places))):
            match = here.get(letter, 0)
            less = less & behind.get(letter, 0) | equal
            more = (more | equal) & ahead.get(letter, 0)
            replaced = replaced & match | equal & ~match
            equal &= match
            behind, here = here, ahead
        n, of = len(word), self.lengths.get
        return replaced & of(n, 0) | (more | equal) & of(n + 1, 0) | less & of(n - 1, 0)


def _near_in_group(level: int, side: int, rows: list[tuple]) -> list[tuple[str, int, int, str]]:
    """For each asking word of a group: itself, how many words are near, and the commonest one with its count."""
    half, out = level // 2, []
    members = [(w, n) for w, n, _, held in rows if held]
    index = LetterIndex([w for w, _ in members])
    longer = index.lengths.get(level + 1, 0)
    for word, _, asks, _ in rows:
        if not asks:
            continue
        found, near = index.near(word), []
        if len(word) > level:
            found &= ~longer  # two longer words meet in the next level
        while found:
            bit = found & -found
            found ^= bit
            other = members[bit.bit_length() - 1]
            # Words that share both halves have met in the group of the first one.
            if not side or word[:half] != other[0][:half]:
                near.append(other)
        if near:
            best = min(near, key=lambda x: (-x[1], x[0]))
            out.append((word, len(near), best[1], best[0]))
    return out


def _near(batches):
    rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
    out = []
    for key, group in groupby(rows, key=itemgetter(0, 1, 2, 3, 4)):
        group = [r[5:] for r in group]
        if len(group) > 1:
            out += _near_in_group(key[0], key[1], group)
        if len(out) > 20_000:
            yield _near_rows(out)
            out = []
    yield _near_rows(out)


def _near_rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate(kinds)],
                                      names=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word``s with counts ``n`` that has a near one: ``word``, ``n_near``, ``form``, ``form_n``.

    ``form`` is the near word with the greatest count, of equal ones the first in
    code-point order.
    """
    # Of two near words, the shorter one's length is the level; a word may be either.
    levels = words.withColumn("level", F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))).where("level > 0")
    halves = levels.withColumn("half", F.expr("level div 2").cast("int")).select(
        "word", "n", "level", F.posexplode(F.array(F.expr("left(word, half)"), F.expr("right(word, half)"))).alias("side", "piece"))
    group = ["level", "side", "piece"]
    crowded = (halves.groupBy(*group).agg(F.count("*").alias("members")).where(F.col("members") > BLOCK)
               .withColumn("blocks", F.expr(f"ceil(members / {BLOCK})")).drop("members"))
    dealt = halves.join(broadcast_if_small(staged(crowded, "spelling-crowded")), group, "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    # Words of a crowded group ask every block, and their own block answers to all.
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asks = meets.select(*group, F.col("own").alias("i"), F.col("other").alias("j"), "word", "n", F.lit(True).alias("asks"),
                        (F.col("own") == F.col("other")).alias("held"))
    held = meets.where("own != other").select(*group, F.col("other").alias("i"), F.col("own").alias("j"), "word", "n",
                                              F.lit(False).alias("asks"), F.lit(True).alias("held"))
    found = (asks.unionByName(held).repartition(*group, "i", "j").sortWithinPartitions(*group, "i", "j")
             .mapInArrow(_near, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))


def group_spellings(words: DataFrame, ratio: float = 5.0) -> DataFrame:
    """Lead every word to the commonest spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has a ``word`` and its count ``n``; counts of repeated words are added
    up, null words and counts are ignored.  Two words are near if one inserted,
    deleted or replaced letter turns one into the other.  A word's ``form`` is its near word
    with the greatest count if that is at least ``ratio`` times its own, else null
    (``form_n`` too).  ``root`` is what following forms to the last one leads to.
    """
    words = staged(words.where("word is not null").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")), "spelling-words")
    leads = (F.col("form_n") >= F.col("n") * F.lit(ratio)) & (F.col("form_n") > F.col("n"))
    joined = staged(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form")).alias("form"),
        F.when(leads, F.col("form_n")).alias("form_n")), "spelling-forms")
    # Counts grow along forms, so there are no circles; every round doubles the way that is covered.
    roots = joined.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = staged(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "leftsemi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
