"""Words of a text and their 64-bit hashes.

A word is a longest run of digits, letters a to z (A to Z count as lower case)
and any characters beyond ASCII.  In UTF-8 those are exactly the bytes 0-9,
a-z and 0x80 upwards, so texts are handled as bytes.
"""

from __future__ import annotations

import numpy as np

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 1 << 20


def folded(text: str | None) -> bytes:
    """The words of a text in lower case, joined by single spaces, as UTF-8."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split())


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: list[np.ndarray] = [_powers(_BASE, 4096), _powers(pow(_BASE, -1, 2**64), 4096)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: bytes) -> np.ndarray:
    """One hash per word of a ``folded`` text, in order; equal on every machine."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) > _PIECE:
        cut = words.find(b" ", _PIECE)
        if cut >= 0:
            parts = []
            while words:
                cut = words.find(b" ", _PIECE) if len(words) > _PIECE else -1
                parts.append(word_hashes(words[:cut] if cut >= 0 else words))
                words = words[cut + 1:] if cut >= 0 else b""
            return np.concatenate(parts)
    if len(words) + 1 > len(_tables[0]):
        size = 2 * len(words) + 2
        _tables[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)]
    raw = np.frombuffer(words, dtype=np.uint8)
    gaps = np.flatnonzero(raw == 32)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _tables[0][:len(raw)], out=sums[1:])
    start = np.concatenate(([0], gaps + 1))
    end = np.concatenate((gaps, [len(raw)]))
    return mixed((sums[end] - sums[start]) * _tables[1][start])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x100000001B3) + words[k:len(words) - size + 1 + k]
    return mixed(out)
