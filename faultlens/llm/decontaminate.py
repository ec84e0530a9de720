"""Benchmark decontamination with a positional inverted index.

Every task indexes its own share of the corpus: the postings of a term are the word positions at
which it stands, sorted. A benchmark phrase is looked up from its rarest term: that term's
positions, shifted to where the phrase would begin, are intersected with the shifted positions of
the next rarest term, until none or all terms are left. What remains are exact matches. The same
lists answer proximity questions: the phrase's terms within a given distance, in any order.

The benchmark travels to the tasks in blocks of limited size, one pass over the corpus for each, so
neither side has to fit a single machine. No document leaves its task, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import free_name, parts, written
from faultlens.llm.wordhash import ALPHANUMERIC, WordHasher

#: Phrases sent to the tasks at once: 300,000 phrases of 10 words take about 30 MB.
PHRASES_PER_PASS = 300_000
#: What a document's lookup gives: its words, the hit stretches [start, end) and the items they belong to.
FOUND = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>>"
_HIT = pa.struct([("start", pa.int64()), ("end", pa.int64())])


class Phrases:
    """A block of phrases as rows of term numbers; shorter phrases are padded with -1."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        words = [np.frombuffer(w, np.uint64) for _, w in rows]
        self.items = [item for item, _ in rows]
        self.length = np.array([len(w) for w in words], np.int64)
        self.terms, numbers = np.unique(np.concatenate(words), return_inverse=True)
        self.rows = np.full((len(words), int(self.length.max())), -1, np.int64)
        self.rows[np.arange(self.rows.shape[1]) < self.length[:, None]] = numbers


class PositionalIndex:
    """Postings of the given terms over the words of some documents."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, terms: np.ndarray):
        self.ends, self.n = ends, len(words)
        number = np.searchsorted(terms, words)
        number[number == len(terms)] = 0
        at = np.flatnonzero(terms[number] == words)
        number = number[at].astype(np.uint16 if len(terms) <= 1 << 16 else np.int64)
        order = np.argsort(number, kind="stable")
        self.counts = np.bincount(number, minlength=len(terms))
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        self.positions = at[order]
        #: Postings as one sorted list of (term, position), for lookups of many terms at once.
        self.keys = number[order].astype(np.int64) * (self.n + 1) + self.positions

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first posting of each term at or after a position, as a distance; n + 1 if there is none."""
        if not len(self.keys):
            return np.full(len(term), self.n + 1)
        key = term * (self.n + 1) + position
        i = np.searchsorted(self.keys, key)
        found = self.keys[np.minimum(i, len(self.keys) - 1)]
        return np.where((i < len(self.keys)) & (found // (self.n + 1) == term), found - key, self.n + 1)

    def search(self, phrases: Phrases, near: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """(phrase, document, start, end) of every match, for a limited number of phrases at a time.

        Without ``near`` a match is the exact phrase. With it, a match has all the phrase's terms at
        most ``near`` words from its rarest term, in any order, and spans that neighbourhood.
        """
        present = np.where(phrases.rows < 0, self.n + 1, self.counts[phrases.rows])
        possible = np.flatnonzero(present.min(axis=1) > 0)
        for some in np.array_split(possible, max(1, math.ceil(len(possible) / 20_000))):
            order = np.argsort(present[some], axis=1, kind="stable")
            rarest = phrases.rows[some, order[:, 0]]
            n = self.counts[rarest]
            which = np.repeat(np.arange(len(some)), n)
            step = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            anchor = self.positions[self.first[rarest[which]] + step]
            document = np.searchsorted(self.ends, anchor, "right") - 1
            if near is None:
                start = anchor - order[which, 0]
                end = start + phrases.length[some[which]]
                keep = (start >= self.ends[document]) & (end <= self.ends[document + 1])
            else:
                start = np.maximum(anchor - near, self.ends[document])
                end = np.minimum(anchor + near + 1, self.ends[document + 1])
                keep = np.ones(len(which), bool)
            for k in range(1, order.shape[1]):
                which, start, end, document = which[keep], start[keep], end[keep], document[keep]
                if not len(which):
                    break
                offset = order[which, k]
                term = phrases.rows[some[which], offset]
                wanted = start + offset if near is None else start
                room = 0 if near is None else end - start - 1
                keep = (term < 0) | (self._next(np.maximum(term, 0), wanted) <= room)
            else:
                which, start, end, document = which[keep], start[keep], end[keep], document[keep]
            yield some[which], document, start, end


def _merged(texts: pa.Array, before: pa.Array, phrases: Phrases, hasher: WordHasher, near: int | None) -> pa.Array:
    """FOUND of each text: the matches of these phrases together with those of earlier blocks."""
    words, ends = hasher(texts)
    index = PositionalIndex(words, ends, phrases.terms)
    change = np.zeros(len(words) + 1, np.int64)
    items = [set(x or ()) for x in before.field("items").to_pylist()] if before is not None else [set() for _ in texts]
    for i, hits in enumerate(before.field("hits").to_pylist() if before is not None else ()):
        for hit in hits or ():
            change[ends[i] + hit["start"]] += 1
            change[ends[i] + hit["end"]] -= 1
    for phrase, document, start, end in index.search(phrases, near):
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
        for d, p in set(zip(document.tolist(), phrase.tolist(), strict=True)):
            items[d].add(phrases.items[p])
    inside = np.cumsum(change[:-1]) > 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    document_starts = ends[:-1][ends[:-1] < ends[1:]]
    opens[document_starts] = inside[document_starts]
    closes[document_starts[1:] - 1] = inside[document_starts[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    base = ends[np.searchsorted(ends, start, "right") - 1]
    hits = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], fields=list(_HIT))
    hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, ends), pa.int32()), hits)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(ends)), hits, pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        ["n_words", "hits", "items"],
    )


def _phrases(items: DataFrame, window: int, item_id: str, text: str) -> DataFrame:
    """One row (item, words) for every ``window`` consecutive words of an item, or for a shorter item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            words, ends = hasher(batch.column("text"))
            for i, item in enumerate(batch.column("item").to_pylist()):
                own = words[ends[i] : ends[i + 1]]
                rows = {own[k : k + window].tobytes() for k in range(max(1, len(own) - window + 1))} - {b""}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(rows), pa.string()), pa.array(sorted(rows), pa.binary())], ["item", "words"]
                )

    return items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).cast("string").alias("text")
    ).mapInArrow(cut, "item string, words binary")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    near: int | None = None,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "found",
) -> DataFrame:
    """``docs`` with a column ``into`` (FOUND): where benchmark items' phrases occur in each text.

    Words are runs of letters and digits (any non-ASCII character counts as a letter), compared
    without regard to the case of A-Z. A phrase is any ``window`` consecutive words of an item, or
    all words of a shorter one. ``near`` asks for proximity instead of exact phrases.

    Null and empty texts have no words and no hits; items without words match nothing. An item whose
    id is null counts under the id ''. Repeated items count once, repeated documents each get their
    own result. All columns of ``docs`` stay; ``into`` gains underscores if the name is taken.
    """
    into = free_name(docs, into)
    phrases = written(_phrases(items, window, item_id, item_text).distinct(), "phrases")
    blocks = max(1, math.ceil(phrases.count() / PHRASES_PER_PASS))
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    out = docs
    for k in range(blocks):
        rows = [(r.item, bytes(r.words)) for r in phrases.where(block == k).collect()]
        before = [F.col(into)] if into in out.columns else []
        out = out.withColumn(into, _lookup(docs, rows, near, F.col(text).cast("string"), *before))
        if k + 1 < blocks:
            out = written(out, "passages")
    return out


def _lookup(docs: DataFrame, rows: list[tuple[str, bytes]], near: int | None, *columns: Column) -> Column:
    # a phrase that no text can hold stands for an empty benchmark, so that words are counted all the same
    sent = docs.sparkSession.sparkContext.broadcast(Phrases(rows or [("", np.zeros(1, np.uint64).tobytes())]))

    def texts_only(texts: pa.Array) -> pa.Array:
        hasher = WordHasher(ALPHANUMERIC)
        return pa.concat_arrays([_merged(part, None, sent.value, hasher, near) for part in parts(texts)])

    def with_earlier(texts: pa.Array, before: pa.Array) -> pa.Array:
        hasher, out, at = WordHasher(ALPHANUMERIC), [], 0
        for part in parts(texts):
            out.append(_merged(part, before.slice(at, len(part)), sent.value, hasher, near))
            at += len(part)
        return pa.concat_arrays(out)

    return F.arrow_udf(with_earlier if len(columns) > 1 else texts_only, FOUND)(*columns)


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no ``window``-word phrase with a benchmark item, columns unchanged."""
    found = find_passages(docs, items, window)
    into = found.columns[-1]
    return found.where(F.size(F.col(f"`{into}`.hits")) == 0).select(docs.columns)
