"""Find benchmark passages in training texts with a positional inverted index.

The index stores, for every document, at which places each of its terms stands, so
one index serves every test set.  A window of ten item words is looked up from its rarest term:
that term's places, moved back by its offset, are the possible starts, and the
moved places of the other terms are intersected with them, rarer terms first.
Documents keep their own part of the index, so a search moves no postings; test
items are sent to them in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.frames import append_columns, column, in_slices, staged, without
from ratehouse.llm.words import folded, word_hashes

WINDOW = 10
# Words of test items that the driver and each task hold at a time; larger test
# sets are searched in several blocks.
BLOCK_WORDS = 500_000
# Documents whose postings a task holds in Python at a time.
DOCUMENTS = 1000
FOUND = ("n_words", "n_hit", "n_items", "item_ids", "near_ids", "contaminated")
_TERM = np.int64(1) << np.int64(38)


def item_windows(words: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """All windows of ``size`` consecutive words, one per row; a shorter item is one window."""
    size = min(size, len(words))
    return np.lib.stride_tricks.sliding_window_view(words, size) if size else np.empty((0, 0), words.dtype)


def ranked_windows(items: Sequence[np.ndarray], vocabulary: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """Windows of items by length: (terms as numbers in the vocabulary, offsets from the rarest term on, item)."""
    by_length: dict[int, list] = {}
    for k, words in enumerate(items):
        windows = item_windows(np.searchsorted(vocabulary, words).astype(np.int64))
        if len(windows):
            by_length.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), k)))
    out = []
    for parts in by_length.values():
        windows, item = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        out.append((windows, np.argsort(counts[windows], axis=1, kind="stable"), item))
    return out


def search_postings(windows_by_length: list[tuple], postings: np.ndarray, slop: int) -> list[tuple]:
    """Places where windows stand, each word at most ``slop`` from its offset: (starts, items, length).

    ``postings`` are sorted numbers ``term * 2**38 + place``.
    """
    found = []
    for windows, order, item in windows_by_length:
        rows = np.arange(len(windows))
        term = windows[rows, order[:, 0]] * _TERM
        low, high = np.searchsorted(postings, term), np.searchsorted(postings, term + _TERM)
        row = np.repeat(rows, high - low)
        before = np.cumsum(high - low) - (high - low)
        at = np.arange(len(row)) + np.repeat(low - before, high - low)
        start = postings[at] % _TERM - order[row, 0]
        for k in range(1, windows.shape[1]):
            offset = order[row, k]
            wanted = windows[row, offset] * _TERM + start + offset
            near = np.searchsorted(postings, wanted - slop)
            fits = near < len(postings)
            fits[fits] = postings[near[fits]] <= wanted[fits] + slop
            row, start = row[fits], start[fits]
        found.append((start, item[row], windows.shape[1]))
    return found


def build_index(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """Store the postings of all terms of every document.

    New columns: n_words; __terms (hashes of the distinct words, ascending), __times
    (how often each occurs) and __places (where, term by term).
    """
    def postings(texts: list) -> dict[str, list]:
        out: dict[str, list] = {"n_words": [], "__terms": [], "__times": [], "__places": []}
        for t in texts:
            words = word_hashes(folded(t))
            order = np.argsort(words, kind="stable")
            words = words[order]
            first = np.flatnonzero(np.diff(words, prepend=~words[:1]))
            out["n_words"].append(len(words))
            out["__terms"].append(words[first].view(np.int64))
            out["__times"].append(np.diff(first, append=len(words)).astype(np.int32))
            out["__places"].append(order.astype(np.int32))
        return out

    types = {"n_words": "bigint", "__terms": "array<bigint>", "__times": "array<int>", "__places": "array<int>"}
    index = append_columns(docs, text, types, postings, at_once=DOCUMENTS)
    return staged(index.drop(column(text)) if drop_text else index, "postings")


def _numbers(terms: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a batch's terms in the (sorted) vocabulary, and which of them it holds."""
    terms = terms.flatten().to_numpy().view(np.uint64)
    number = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return number, vocabulary[number] == terms


def _term_counts(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each term of the vocabulary occurs in all documents."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            number, known = _numbers(batch.column(0), shared.value)
            np.add.at(total, number[known], batch.column(1).flatten().to_numpy()[known])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    rows = (index.select("__terms", "__times").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    counts[rows["term"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", slop: int = 2, drop_text: bool = False) -> DataFrame:
    """Add to every document which test items it holds passages of.

    A passage is a window of ten consecutive words of an item, or a whole
    shorter item.  New columns: n_words; n_hit (words inside any exact passage);
    n_items and item_ids (items with exact passages, sorted as strings);
    near_ids (items with a window whose words all stand within ``slop`` places of
    where they should, exact ones included); contaminated (n_hit > 0).  A null
    text has no words, items without words match nothing, and rows of an equal
    item id count as one item.  ``drop_text`` leaves the text out of the result.
    """
    return search_index(build_index(without(docs, FOUND), text, drop_text), items, item_id, item_text, slop)


def search_index(index: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
                 slop: int = 2) -> DataFrame:
    """Search the stored postings of ``build_index`` for a test set; adds the columns of ``find_passages``."""
    named = items.select(F.coalesce(column(item_id).cast("string"), F.lit("")).alias("name"), column(item_text).alias("words"))
    size = named.agg(F.coalesce(F.sum(F.regexp_count("words", F.lit(r"\S+"))), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_WORDS) + 1
    state = {"__hits": "array<int>", "__exact": "array<string>", "__near": "array<string>"}
    found = index.select("*", *[F.array().cast(kind).alias(name) for name, kind in state.items()])
    for k in range(blocks):
        part = named.where(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == k).toLocalIterator()
        tests = [(name, words) for name, words in ((r["name"], word_hashes(folded(r["words"]))) for r in part) if len(words)]
        if tests:
            vocabulary = np.unique(np.concatenate([words for _, words in tests]))
            windows = ranked_windows([words for _, words in tests], vocabulary, _term_counts(index, vocabulary))
            found = _searched(found, ([name for name, _ in tests], vocabulary, windows), slop)
    kept = [c for c in index.columns if c not in ("__terms", "__times", "__places")]
    return found.select(
        *map(column, kept), F.size("__hits").cast("long").alias("n_hit"), F.size("__exact").cast("long").alias("n_items"),
        F.col("__exact").alias("item_ids"), F.col("__near").alias("near_ids"), (F.size("__hits") > 0).alias("contaminated"))


def _searched(index: DataFrame, block: tuple, slop: int) -> DataFrame:
    """Extend the hit places and item lists of every document by one block of test items."""
    names, items = index.columns, index.sparkSession.sparkContext.broadcast(block)

    def run(batches):
        item_names, vocabulary, windows = items.value
        for batch in in_slices(batches, DOCUMENTS):
            n, terms, times, places = (batch.column(names.index(c)) for c in ("n_words", "__terms", "__times", "__places"))
            bounds = np.cumsum(np.concatenate(([0], n.to_numpy() + 2 * slop + WINDOW))) + slop
            number, known = _numbers(terms, vocabulary)
            times = times.flatten().to_numpy()
            known = np.repeat(known, times)
            first = np.repeat(bounds[:-1], n.to_numpy())
            keys = np.repeat(number, times)[known] * _TERM + (places.flatten().to_numpy() + first)[known]
            keys.sort()
            hits, exact, near = ([set(x) for x in batch.column(names.index(c)).to_pylist()] for c in ("__hits", "__exact", "__near"))
            for start, item, length in search_postings(windows, keys, 0):
                doc = np.searchsorted(bounds, start, side="right") - 1
                for d, s, i in zip(doc.tolist(), (start - bounds[doc]).tolist(), item.tolist()):
                    hits[d].update(range(s, s + length))
                    exact[d].add(item_names[i])
            for start, item, _ in search_postings(windows, keys, slop) if slop else ():
                doc = np.searchsorted(bounds, start + slop, side="right") - 1
                for d, i in zip(doc.tolist(), item.tolist()):
                    near[d].add(item_names[i])
            new = {"__hits": pa.array([sorted(x) for x in hits], pa.list_(pa.int32())),
                   "__exact": pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
                   "__near": pa.array([sorted(x | y) for x, y in zip(near, exact)], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(k)) for k, c in enumerate(names)], names=names)

    return index.mapInArrow(run, index.schema)
