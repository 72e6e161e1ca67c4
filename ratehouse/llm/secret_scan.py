"""Find secrets in whole texts: known patterns, and strings too random for prose.

Known patterns are credential assignments, cloud access keys and long hex runs.
Beyond these, a window slides over every long unbroken string and its Shannon
entropy is kept up to date by adding one character and removing one.  Windows
above the limit of their character class are merged into spans, unless they
touch a part that is allowed (identifiers, placeholders, alphabets).
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ratehouse.llm.frames import append_columns

# Assignments need a value of 6 characters, access keys 20 in all, hex runs 24.
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random_hex", "random_text")

# Character classes searched for randomness: kind, shape of a candidate, window
# length, least entropy in bits a character.
CLASSES = (
    ("random_hex", re.compile(r"(?<![A-Za-z0-9])(?:[0-9A-F]{20,}|[0-9a-f]{20,})(?![A-Za-z0-9])"), 20, 2.9),
    ("random_text", re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 4.0),
)
# Parts of strings that are no secrets: UUIDs, placeholders, alphabets.
ALLOWED = (
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    r"example|placeholder|changeme|x{6}|0{8}",
    r"abcdefgh|0123456789",
)


def random_windows(text: str, length: int, limit: float) -> list[tuple[int, int]]:
    """Merged spans of all windows of ``length`` characters with an entropy of ``limit`` or more."""
    part = [0.0] + [c * math.log2(c) for c in range(1, length + 2)]
    least = math.log2(length) - limit + 1e-9
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, new in enumerate(text):
        c = counts.get(new, 0)
        counts[new] = c + 1
        total += part[c + 1] - part[c]
        if i >= length:
            old = text[i - length]
            c = counts[old]
            counts[old] = c - 1
            total += part[c - 1] - part[c]
        if i >= length - 1 and total / length <= least:
            start = i - length + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_secrets(text: str, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text by start, then in the order of ``KINDS``.

    Offsets count code points and ends are exclusive.  Random strings inside a
    known pattern are not reported again.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known: list[list[int]] = []
    for start, end in sorted(x[1:] for x in found):
        if known and start <= known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    for kind, shape, length, limit in CLASSES:
        for m in shape.finditer(text):
            run = m[0]
            if kind == "random_text" and not (re.search("[0-9]", run) and re.search("[A-Z]", run) and re.search("[a-z]", run)):
                continue
            if kind == "random_hex" and run.isdigit():
                continue
            fine = [a.span() for a in allowed.finditer(run)] if allowed else []
            for low, high in zip([0, *(e for _, e in fine)], [*(s for s, _ in fine), len(run)]):
                for start, end in random_windows(run[low:high], length, limit):
                    start, end = start + low + m.start(), end + low + m.start()
                    before = bisect_left(known, [end])
                    if not before or known[before - 1][1] <= start:
                        found.append((kind, start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def scan_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add the secrets of every text: counts, ``spans`` and a digest of the known-pattern spans.

    New columns: n_assign, n_access, n_hex, n_random (long), base_sha256 (lower-case
    hex over the first three kinds' spans) and spans, both as ``kind:start:end``
    joined by commas.  A null text holds nothing.  ``allowed`` lists patterns,
    matched in either case, that suppress the random windows touching them but never
    known patterns.
    """
    suppress = "|".join(f"(?:{p})" for p in allowed)

    def compute(texts: list) -> dict[str, list]:
        allow = re.compile(suppress, re.IGNORECASE) if suppress else None
        out: dict[str, list] = {n: [] for n in added}
        for t in texts:
            spans = find_secrets(t or "", allow)
            base = [x for x in spans if x[0] in KINDS[:3]]
            for kind in KINDS[:3]:
                out[f"n_{kind}"].append(sum(x[0] == kind for x in base))
            out["n_random"].append(len(spans) - len(base))
            out["base_sha256"].append(hashlib.sha256(joined(base).encode()).hexdigest())
            out["spans"].append(joined(spans))
        return out

    added = {"n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "n_random": "bigint",
             "base_sha256": "string", "spans": "string"}
    return append_columns(docs, text, added, compute)
