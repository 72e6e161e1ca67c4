"""Find licence notices in whole texts, exactly and with small errors.

Exact phrases are looked up word by word.  Longer notices are searched with up
to ``k`` character edits: a notice is cut into ``k + 1`` pieces, of which one at
least must occur unchanged (the pigeonhole principle), so plain searches for the
pieces locate all candidates; bounded-error matching then verifies each place
and gives its span and number of edits.  The words that tell one licence from
another must stand unchanged, so errors never turn one into the other.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
import regex
from pyspark.sql import DataFrame

from ratehouse.llm.frames import append_columns
from ratehouse.llm.words import folded

# Words that must stand consecutively, and the label they give.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices searched with errors, and the label they give.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2": "apache-2",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Words of notices that name a licence; they are never matched with errors.
NAMING = frozenset("mit apache 2 cc by nc gnu general lesser mozilla attribution public domain".split())


class NoticeSearch:
    """Finds one notice with a tenth of its length in edits, in texts of single-spaced words.

    Words of the notice that are in ``naming`` must stand there without an edit.
    """

    def __init__(self, notice: str, naming: Collection[str] = ()):
        self.words = notice.encode()
        self.edits = max(1, len(self.words) // 10)
        n, k = len(self.words), self.edits + 1
        cuts = [n * i // k for i in range(k + 1)]
        self.pieces = [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:])]
        parts, common = [], b""
        for k, word in enumerate(notice.split(" ")):
            common += b" " * bool(k)
            if word in naming:
                parts += [self._edited(common), rb"(?<![^ ])%s(?![^ ])" % regex.escape(word.encode())]
                common = b""
            else:
                common += word.encode()
        self.match = regex.compile(b"(?b)" + b"".join([*parts, self._edited(common)]))

    def _edited(self, part: bytes) -> bytes:
        if part in (b"", b" "):
            return part
        return rb"(?:%s){e<=%d}" % (regex.escape(part, literal_spaces=True), self.edits)

    def places(self, text: bytes) -> list[tuple[int, int, int]]:
        """Non-overlapping matches in ``text`` as (start, end, edits)."""
        starts = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                starts.add(max(0, at - offset - self.edits))
                at = text.find(piece, at + 1)
        found = []
        for start in sorted(starts):
            # The window closes at the end of a word, or within one that is too long to matter.
            last = start + len(self.words) + 2 * self.edits
            end = text.find(b" ", last, last + 64)
            m = self.match.search(text, start, end if end >= 0 else last + 64)
            edits = sum(m.fuzzy_counts) if m else self.edits + 1
            if edits > self.edits:
                continue
            if found and m.start() < found[-1][1]:
                if edits >= found[-1][2]:
                    continue
                found.pop()
            found.append((*m.span(), edits))
        return found


def phrase_places(text: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which the words of ``phrase`` start to stand consecutively."""
    padded, wanted, out = b" %s " % text, b" %s " % phrase, []
    at, word, seen = padded.find(wanted), 0, 0
    while at >= 0:
        word += padded.count(b" ", seen, at)
        seen = at
        out.append(word)
        at = padded.find(wanted, at + 1)
    return out


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add the licence notices of every text.

    New columns: n_words; n_base, first_word and last_word (number, smallest and
    largest start of the exact phrases, counted in words from 0, null without
    any); base_labels and labels (of the phrases alone, and with the notices
    found with errors, distinct, sorted, joined by commas); score (0 without a
    notice, 1 for an exact one, else 1 less the share of characters edited);
    spans (``label:first word:end word:edits`` of the notices found with errors,
    joined by commas).  A null text has no words.
    """
    added = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
             "base_labels": "string", "labels": "string", "score": "double", "spans": "string"}
    exact = [(p.encode(), label) for p, label in phrases.items()]
    fuzzy = dict(notices)

    def compute(texts: list) -> dict[str, list]:
        searches = [(NoticeSearch(n, NAMING), label) for n, label in fuzzy.items()]
        out: dict[str, list] = {n: [] for n in added}
        for t in texts:
            words = folded(t)
            places = [(label, phrase_places(words, p)) for p, label in exact]
            starts = [x for _, found in places for x in found]
            base = {label for label, found in places if found}
            labels, score, spans = set(base), float(bool(base)), []
            noticed = [(*place, search, label) for search, label in searches for place in search.places(words)]
            gaps = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32) if noticed else None
            for start, end, edits, search, label in noticed:
                labels.add(label)
                score = max(score, 1 - edits / len(search.words))
                spans.append((int(gaps.searchsorted(start)), int(gaps.searchsorted(end)) + 1, label, edits))
            for name, value in (
                    ("n_words", words.count(b" ") + bool(words)), ("n_base", len(starts)),
                    ("first_word", min(starts, default=None)), ("last_word", max(starts, default=None)),
                    ("base_labels", ",".join(sorted(base))), ("labels", ",".join(sorted(labels))),
                    ("score", score), ("spans", ",".join(f"{n}:{a}:{b}:{e}" for a, b, n, e in sorted(spans)))):
                out[name].append(value)
        return out

    return append_columns(docs, text, added, compute)
