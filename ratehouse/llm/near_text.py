"""Near-duplicate texts by order MinHash and banded alignment.

Every run of five words is labelled with how often it occurred before.  For each
of many hash functions the few labelled runs with the smallest hashes are kept
in the order in which they stand in the text, so a sketch agrees when two texts
share runs *and their order*: it follows edit similarity, not just overlap.
Texts with a common sketch are candidates, and a word-by-word alignment within a
band of diagonals decides.  Most links are found by aligning with a few hubs;
texts that hubs leave apart are then compared with those that share one of their
rarest runs.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.llm.components import connected_components, named_id, node_name
from ratehouse.llm.frames import append_columns, column, staged
from ratehouse.llm.words import folded, shingle_hashes, word_hashes

RUN = 5
SKETCHES = 32
PICKS = 3
BUCKETS = 1024
# Two texts are sure to meet if they have this share of all their runs in common.
RUNS_ALIKE = 0.7
# Texts of a block; blocks of texts with a common rare run are compared pairwise.
BLOCK = 128
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def order_sketches(words: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of a text given by its word hashes; none without words."""
    runs = shingle_hashes(words, RUN)
    if not len(runs):
        return np.empty(0, dtype=np.int64)
    order = np.argsort(runs, kind="stable")
    first = np.concatenate(([True], runs[order][1:] != runs[order][:-1]))
    at = np.arange(len(runs))
    seen = np.empty(len(runs), dtype=np.uint64)
    seen[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    labelled = runs + seen * np.uint64(0x9E3779B97F4A7C15)
    out = np.empty(SKETCHES, dtype=np.uint64)
    step = max(1, (1 << 18) // len(runs))
    for k in range(0, SKETCHES, step):
        hashes = labelled[None, :] * _FACTORS[k:k + step, None]
        rows = np.arange(len(hashes))
        picked = []
        for _ in range(min(PICKS, len(runs))):
            least = hashes.argmin(axis=1)
            picked.append(least)
            hashes[rows, least] = np.uint64(2**64 - 1)
        total = np.full(len(rows), k, dtype=np.uint64) + rows.astype(np.uint64)
        for places in np.sort(np.stack(picked), axis=0):
            total = total * np.uint64(0x100000001B3) + runs[places]
        out[k:k + step] = total
    return out.view(np.int64)


def banded_edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Fewest word insertions, deletions and replacements from ``a`` to ``b``, or None above ``most``.

    Common ends are skipped.  The rest is aligned within a band of diagonals,
    which doubles until it holds the best alignment; the cells of a column
    within the band are the bits of one integer.
    """
    if abs(len(a) - len(b)) > most:
        return None
    for _ in range(2):
        n = min(len(a), len(b))
        same = a[:n] == b[:n]
        skip = n if same.all() else int(same.argmin())
        a, b = a[skip:][::-1], b[skip:][::-1]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    masks: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    found = [masks.get(w, 0) for w in b.tolist()]
    band = max(8, abs(len(a) - len(b)))
    while True:
        edits = _aligned(len(a), found, min(band, most, max(len(a), len(b))))
        if edits is not None or band >= most or band >= max(len(a), len(b)):
            return edits
        band *= 2


def _aligned(n: int, matches: list[int], band: int) -> int | None:
    """Edit distance within ``band`` diagonals to either side (bit-parallel, after Myers and Hyyro)."""
    if abs(n - len(matches)) > band:
        return None
    low = min(band, n)
    width = low + band + 1
    full, bottom = (1 << width) - 1, 1 << (width - 1)
    up, down, edits = full ^ ((1 << (width - low - 1)) - 1), 0, low
    for j, match in enumerate(matches):
        shift = j + low - width + 1
        x = (match >> shift if shift >= 0 else match << -shift) & full
        diagonal = ((((x & up) + up) ^ up) | x | down) & full
        right, left = down | (full ^ (diagonal | up)), diagonal & up
        if j < n - low:
            edits += not diagonal & bottom
        else:
            last = 1 << (n - 1 - shift) if n - 1 >= shift else 0
            edits += bool(right & last) - bool(left & last)
        diagonal >>= 1
        up, down = left | (full ^ (diagonal | right)), diagonal & right
    return edits if edits <= band else None


def _verified(limit: float):
    def run(batches):
        for pdf in batches:
            hubs: dict[str, np.ndarray] = {}
            keep = []
            for one, other, other_text in zip(pdf["text"], pdf["other"], pdf["other_text"]):
                if other not in hubs:
                    if len(hubs) > 256:
                        hubs.clear()
                    hubs[other] = word_hashes(folded(other_text))
                a, b = word_hashes(folded(one)), hubs[other]
                most = int((1 - limit) * max(len(a), len(b)) + 1e-9)
                keep.append(banded_edits(a, b, most) is not None)
            yield pdf.loc[keep, ["name", "other"]]

    return run


def word_bag(words: np.ndarray) -> bytes:
    """How many words of a text fall into each of ``BUCKETS`` classes, up to 255."""
    return np.minimum(np.bincount((words % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def alike_bags(bags: np.ndarray, sizes: np.ndarray, groups: np.ndarray, sides: np.ndarray, limit: float) -> list[tuple[int, int]]:
    """Pairs of texts of different groups that may be near duplicates by their word bags.

    An edit moves at most one word out of a bag and one into it, so the surplus
    of either bag is a lower bound for the edits, and no near duplicate is lost.
    With two ``sides``, only pairs across them are compared.
    """
    sums, across, out = bags.sum(axis=1, dtype=np.int64), sides.min() != sides.max(), []
    for i in range(len(bags) - 1):
        most = (1 - limit) * np.maximum(sizes[i], sizes[i + 1:]) + 1e-9
        fits = (groups[i + 1:] != groups[i]) & (np.abs(sizes[i + 1:] - sizes[i]) <= most)
        if across:
            fits &= sides[i + 1:] != sides[i]
        others = np.flatnonzero(fits)
        if len(others):
            at = others + i + 1
            surplus = np.maximum(sums[i], sums[at]) - np.minimum(bags[i], bags[at]).sum(axis=1, dtype=np.int64)
            out += [(i, k) for k in at[surplus <= most[others]].tolist()]
    return out


def _runs(batches):
    """One row per text and distinct run: ``node``, ``group``, ``total`` (runs of the text) and ``run``."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            node, group, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
            runs = [np.unique(shingle_hashes(word_hashes(folded(t)), RUN)) for t in texts]
            sizes = [len(r) for r in runs]
            each = lambda values: pa.array(np.repeat(np.array(values, dtype=np.int64), sizes))
            yield pa.RecordBatch.from_arrays([each(node), each(group), each(sizes), pa.array(np.concatenate(runs).view(np.int64))],
                                             names=["node", "group", "total", "run"])


def _joined(limit: float):
    """Links that join groups, from rows sorted by ``run``, ``low`` and ``high``; other pairs are never written out."""

    def links(rows: list[tuple]) -> list[tuple[str, str]]:
        groups, sides, names, texts = zip(*(r[3:] for r in rows))
        words = [word_hashes(folded(t)) for t in texts]
        bags = np.frombuffer(b"".join(map(word_bag, words)), dtype=np.uint8).reshape(-1, BUCKETS)
        sizes, above, found = np.array(list(map(len, words))), {}, []

        def top(group: int) -> int:
            while group in above:
                group = above[group]
            return group

        for i, k in alike_bags(bags, sizes, np.array(groups), np.array(sides), limit):
            a, b = top(groups[i]), top(groups[k])
            if a != b and banded_edits(words[i], words[k], int((1 - limit) * max(sizes[i], sizes[k]) + 1e-9)) is not None:
                above[a] = b
                found.append((names[i], names[k]))
        return found

    def run(batches):
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for _, together in groupby(rows, key=itemgetter(0, 1, 2)):
            if found := links(list(together)):
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in zip(*found)], names=["name", "other"])

    return run


def _node(key: Column) -> Column:
    """The number of a text, from its digest."""
    return F.conv(F.substring(key, 1, 15), 16, 10).cast("long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``group_id``, ``kept``, ``text_key`` and ``group_key``.

    Two texts are linked if at least ``limit`` of the longer one's words stay
    when one is edited into the other; letter case and punctuation don't count.
    ``group_id`` is the smallest document id that links lead to, and ``kept``
    marks the document that bears it.  ``text_key`` and ``group_key`` are digests
    of the own text and of the kept one, for tables whose ids are null or
    repeated.  Equal texts always form one group, empty and null ones too;
    texts of fewer than five words are one run.

    Equal texts are compared once.  Within a set of texts that share a sketch,
    each is aligned with one of them, chosen differently for every sketch.  Sets
    that this leaves in several groups are aligned with the member that shares
    the most sketches, such as the original of many copies.  Texts that are then
    still apart from others of their sets meet by their rarest runs.  Two texts
    that have seven tenths of their runs in common also share one of the rarest
    three tenths of each, so all such near duplicates end in one group, while a
    passage that many texts quote does not bring those texts together.
    """
    keyed = docs.select(column(doc_id).cast("long").alias("doc_id"), F.coalesce(column(text), F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.md5(F.col("text").cast("binary")))
    rows = staged(append_columns(keyed, "text", {"sketches": "array<bigint>"}, lambda texts: {
        "sketches": [order_sketches(word_hashes(folded(t))) for t in texts]}).drop("text"), "text-sketches")
    kinds = staged(rows.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.first("sketches").alias("sketches"))
                   .withColumn("node", _node(F.col("text_key"))), "text-kinds")

    def texts_of(nodes: DataFrame) -> DataFrame:
        needed = nodes.distinct().join(kinds.select("node", "text_key", F.col("first").alias("doc_id")), "node")
        needed = staged(needed.withColumn("name", node_name(F.col("doc_id"), F.col("text_key"))), "text-needed")
        same = keyed["text_key"] == needed["text_key"]
        return (keyed.join(broadcast_if_small(needed), same & keyed["doc_id"].eqNullSafe(needed["doc_id"]))
                .select("node", "name", "text"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("node != hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"))
        pairs = staged(pairs.distinct(), "text-pairs")
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        return (pairs.join(texts.withColumnRenamed("node", "a"), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("name").alias("other"), F.col("text").alias("other_text")), "b")
                .select("name", "text", "other", "other_text")
                .mapInPandas(_verified(limit), "name string, other string"))

    def apart(members: DataFrame, parts: DataFrame) -> DataFrame:
        """Members of sets in several groups: ``node``, ``mark``, ``group`` and the set's size ``n``."""
        groups = parts.select(_node(F.split("node", ":")[1]).alias("node"), _node(F.split("component", ":")[1]).alias("group"))
        grouped = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        grouped = grouped.select("node", "group", F.explode("marks").alias("mark"))
        # Two texts have been aligned with each other already.
        several = (grouped.groupBy("mark").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
                   .where("n > 2 and low < high").select("mark", "n"))
        return staged(grouped.join(several, "mark"), "text-apart")

    marks = kinds.select("node", F.posexplode("sketches").alias("sketch", "mark"))
    turned = F.col("node").bitwiseXOR(F.xxhash64("sketch"))
    hubs = (marks.groupBy("sketch", "mark").agg(F.min(turned).alias("low"), F.max(turned).alias("high"))
            .where("low < high"))
    pairs = marks.join(hubs, ["sketch", "mark"]).select("node", F.col("low").bitwiseXOR(F.xxhash64("sketch")).alias("hub"))
    parts = staged(connected_components(linked(pairs), "name", "other"), "text-parts")

    left = apart(kinds.select("node", F.col("sketches").alias("marks")), parts)
    if not left.isEmpty():
        shared = left.groupBy("node").agg(F.sum("n").alias("shared"))
        best = left.join(shared, "node").groupBy("mark").agg(F.max(F.struct("shared", "node", "group")).alias("best"))
        pairs = left.join(best, "mark").where("group != best.group").select("node", F.col("best.node").alias("hub"))
        stars = parts.select(F.col("node").alias("name"), F.col("component").alias("other"))
        parts = staged(connected_components(stars.unionByName(linked(pairs)), "name", "other"), "text-parts")
        left = apart(left.groupBy("node").agg(F.collect_list("mark").alias("marks")), parts)
    if not left.isEmpty():
        texts = staged(texts_of(left.select("node")), "text-left")
        members = left.select("node", "group").distinct()
        runs = staged(members.join(texts, "node").select("node", "group", "text").mapInArrow(
            _runs, "node long, group long, total long, run long"), "text-runs")
        several = lambda rows, *more: (rows.groupBy("run").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"), *more)
                                       .where("low < high").drop("low", "high"))
        # Runs that occur in one group only join nothing and count as the rarest.
        shared, text = runs.join(several(runs), "run"), Window.partitionBy("node")
        needed = F.floor((1 - RUNS_ALIKE) * F.col("total")) + 1 - (F.col("total") - F.count("*").over(text))
        rare = staged(shared.withColumns({"place": F.row_number().over(text.orderBy("n", "run")), "needed": needed})
                      .where("place <= needed").select("node", "group", "run"), "text-rare")
        # Many runs are rare in the same texts; one of them is enough.
        sets = several(rare, F.bit_xor(F.xxhash64("node")).alias("texts")).groupBy("texts", "n").agg(F.min("run").alias("run"))
        blocks = F.ceil(F.col("n") / BLOCK)
        dealt = (rare.join(sets, "run").withColumn("side", F.pmod("node", blocks))
                 .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
                 .select("run", F.least("side", "with").alias("low"), F.greatest("side", "with").alias("high"), "group", "side", "node"))
        links = (dealt.join(texts, "node").select("run", "low", "high", "group", "side", "name", "text")
                 .repartition("run", "low", "high").sortWithinPartitions("run", "low", "high")
                 .mapInArrow(_joined(limit), "name string, other string"))
        stars = parts.select(F.col("node").alias("name"), F.col("component").alias("other"))
        parts = connected_components(stars.unionByName(links), "name", "other")
    groups = (kinds.select("text_key", node_name(F.col("first"), F.col("text_key")).alias("node"))
              .join(parts, "node", "left").withColumn("group", F.coalesce("component", "node")))
    return (rows.select("doc_id", "text_key").join(groups.select("text_key", "group"), "text_key")
            .select("doc_id", named_id(F.col("group")).alias("group_id"), "text_key",
                    F.split("group", ":")[1].alias("group_key"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")) & (F.col("text_key") == F.col("group_key"))))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Of rows that repeat that id and text, any one stays.
    """
    chosen = (near_duplicates(docs, doc_id, text, limit).where("kept")
              .select(F.col("text_key").alias("__key"), F.col("doc_id").alias("__id")).distinct())
    keyed = docs.withColumn("__key", F.md5(F.coalesce(column(text), F.lit("")).cast("binary")))
    same = (keyed["__key"] == chosen["__key"]) & column(doc_id).cast("long").eqNullSafe(chosen["__id"])
    return keyed.join(chosen, same, "leftsemi").dropDuplicates(["__key"]).drop("__key")
