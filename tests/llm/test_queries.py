"""Every text query over small whole tables against a plain search in Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratehouse.llm import queries as L
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOLDERS = ["sf0.001", "odd"]


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{sf_dir(folder)}/{name}.parquet").select(*columns).collect()]


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def places(text, phrase):
    return [k for k in range(len(text) - len(phrase) + 1) if text[k:k + len(phrase)] == phrase]


@pytest.mark.parametrize("folder", FOLDERS)
def test_shards(spark, folder):
    docs = table(spark, folder, "documents", "doc_id", "text")
    result = L.document_shards(spark, sf_dir(folder))
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in docs)
    assert bag(result, "doc_id", "size", "text_crc32") == want
    slots = defaultdict(list)
    for r in result.collect():
        assert r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(40)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_secrets(spark, folder):
    kinds = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    want = Counter()
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        found = [(m.start(), place, m.end(), kind) for place, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "", re.A) if len(m[group]) >= least]
        n = Counter(kind for *_, kind in found)
        want[i, n["assign"], n["access"], n["hex"], sha(",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found)))] += 1
    assert bag(L.document_secrets(spark, sf_dir(folder)), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_licenses(spark, folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = Counter()
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        text = words(text)
        found = [(k, label) for phrase, label in phrases.items() for k in places(text, phrase.split())]
        starts = [k for k, _ in found]
        want[i, len(text), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))] += 1
    result = L.document_licenses(spark, sf_dir(folder))
    assert bag(result, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want
    for r in result.collect():
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


@pytest.mark.parametrize("folder", FOLDERS)
def test_verdicts(spark, folder):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    want = Counter()
    for i, url in table(spark, folder, "pages", "page_id", "url"):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate(ASCII_LOWER)
        fits = [r for r in rules if ("." + host).endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
        want[i, host, path, max(fits, key=len, default=None)] += 1
    result = L.page_verdicts(spark, sf_dir(folder))
    assert bag(result, "page_id", "host", "path", "rule") == want
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in result.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_archives(spark, folder):
    pages = [(i, (html or "").encode()) for i, html in table(spark, folder, "pages", "page_id", "html")]
    first = {}
    for i, payload in pages:
        first[payload] = min(first.get(payload, i), i)
    got = L.page_archives(spark, sf_dir(folder)).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in got) == Counter(
        (i, len(p), hashlib.sha256(p).hexdigest()) for i, p in pages)
    revisits = {i: first[p] for i, p in pages if len(p) >= 100 and first[p] != i}
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == revisits
    assert all(r.refers_to is None for r in got if r.record_type == "response")


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_passages(spark, folder):
    windows = defaultdict(set)
    for item, text in table(spark, folder, "benchmark", "item_id", "text"):
        text = words(text)
        size = min(10, len(text))
        for k in range(len(text) - size + 1 if size else 0):
            windows[tuple(text[k:k + size])].add(str(item))
    sizes, want = {len(w) for w in windows}, Counter()
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        text, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(text) - size + 1):
                if found := windows.get(tuple(text[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        want[i, len(text), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    assert bag(L.benchmark_hits(spark, sf_dir(folder)), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_copies(spark, folder):
    docs = [(i, (t or "").translate(ASCII_LOWER)) for i, t in table(spark, folder, "documents", "doc_id", "text")]
    groups = defaultdict(list)
    for i, text in docs:
        groups[text].append(i)
    result = L.document_copies(spark, sf_dir(folder))
    assert bag(result, "doc_id", "keep_id", "group_size", "text_sha256") == Counter(
        (i, max(groups[t]), len(groups[t]), sha(t)) for i, t in docs)
    assert result.where("kept").count() == len(groups)


@pytest.mark.parametrize("folder", FOLDERS)
def test_links(spark, folder):
    rows = table(spark, folder, "embeddings", "vec_id", "embedding")
    usable = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    vectors = np.array([v for _, v in usable], dtype=float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    want = dict.fromkeys([i for i, _ in rows], 0) | dict(zip([i for i, _ in usable], links.tolist()))
    assert bag(L.embedding_links(spark, sf_dir(folder)), "vec_id", "n_links") == Counter(want.items())


def test_groups_reach_every_near_copy(spark):
    """At least nine in ten pairs with 80 % of their five-word runs in common share a group, and equal texts always do."""
    runs = {}
    for i, text in table(spark, "sf0.001", "documents", "doc_id", "text"):
        text = words(text)
        runs[i] = {tuple(text[k:k + 5]) for k in range(max(len(text) - 4, 1))}
    group = {r.doc_id: r.group_id for r in L.document_groups(spark, sf_dir("sf0.001")).collect()}
    assert set(group) == set(runs)
    near = [(a, b, runs[a] == runs[b]) for a in runs for b in runs if a < b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])]
    assert near and all(group[a] == group[b] for a, b, same in near if same)
    assert sum(group[a] == group[b] for a, b, _ in near) >= 0.9 * len(near)


def test_mix_loses_nothing(spark):
    docs = table(spark, "sf0.001", "documents", "doc_id", "source", "text")
    mixed = L.source_mix(spark, sf_dir("sf0.001"))
    times = Counter(r.doc_id for r in mixed.collect())
    assert set(times) == {i for i, *_ in docs} and max(times.values()) <= 2


def test_quality_of_held_out_documents(spark):
    labels = dict(table(spark, "sf0.01", "labels", "doc_id", "quality"))
    rows = L.document_quality(spark, sf_dir("sf0.01")).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, in table(spark, "sf0.01", "documents", "doc_id"))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and sum(judged) >= 0.95 * len(judged)
