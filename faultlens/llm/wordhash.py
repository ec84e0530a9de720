"""Word and shingle hashes of whole Arrow columns of text, computed with numpy.

Python loops over words cost more than everything else in text jobs, so the helpers here work
on the bytes of a batch at once. UTF-8 makes that exact for word patterns that are stated by
ASCII characters: every byte of a non-ASCII character is 0x80 or above, so a pattern either
takes or leaves all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SLICE = 1 << 20  # bytes hashed at once; keeps the intermediate arrays in cache
_ODD = 0x9E3779B97F4A7C15  # odd multiplier, so that its powers have inverses modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_values(word_bytes: bytes | range | list[int], non_ascii: bool = True) -> np.ndarray:
    """One random 64-bit value per byte that belongs to words, 0 for the others; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    keep = np.zeros(256, bool)
    keep[list(word_bytes)] = True
    keep[128:] = non_ascii
    return np.where(keep, values, np.uint64(0))


#: Words split at white space; words of letters and digits; words of letters alone.
SPACED = byte_values([b for b in range(128) if b != 0x20 and not 0x09 <= b <= 0x0D])
ALPHANUMERIC = byte_values(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
LETTERS = byte_values(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


class WordHasher:
    """Hashes the words of text columns; one object serves all batches of a task."""

    def __init__(self, values: np.ndarray = SPACED):
        self.values = values
        self._grow(_SLICE)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_ODD, n), _powers(pow(_ODD, -1, 1 << 64), n)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, ends): text i has the words ``hashes[ends[i]:ends[i + 1]]``. Null counts as empty."""
        if texts.null_count:
            texts = texts.fill_null("")
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        if not len(texts):
            return np.empty(0, np.uint64), np.zeros(1, np.int64)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        hashes, starts, at, end = [], [], int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = self._cut(data, offsets, at, end)
            h, s = self._slice(data[at:stop], offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at)
            hashes.append(h)
            starts.append(s + at)
            at = stop
        if not hashes:
            return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    def _cut(self, data: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
        """Where the next slice ends: at a text's end or between words, beyond _SLICE only in a longer word."""
        size = _SLICE
        while at + size < end:
            boundary = int(offsets[np.searchsorted(offsets, at + size, "right") - 1])
            if boundary > at:
                return boundary
            gaps = np.flatnonzero(self.values[data[at + size // 2 : at + size]] == 0)
            if len(gaps):
                return at + size // 2 + int(gaps[-1]) + 1
            size *= 2
        return end

    def _slice(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self._grow(len(data))
        v = self.values[data]
        inside = v != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        text_starts = text_starts[text_starts < len(data)]
        first[text_starts] = inside[text_starts]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.empty(0, np.uint64), starts
        v *= self.up[: len(v)]
        return mix(np.add.reduceat(v, starts) * self.down[starts]), starts


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by the position of the first one."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_ODD)
        out += hashes[k : k + n]
    return mix(out)


def shingle_sets(hashes: np.ndarray, ends: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word runs; a shorter text is one run."""
    every, out = runs(hashes, size), []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a >= size:
            s = np.sort(every[a : b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            # salted by length: a short text never equals a full shingle
            out.append(runs(hashes[a:b] + np.uint64(b - a), b - a) if b > a else hashes[:0])
    return out
