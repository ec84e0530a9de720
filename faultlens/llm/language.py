"""Language identification with interpolated Kneser-Ney models of the characters within words.

Every language has a model that gives the probability of a letter after the up to three letters
before it in the word. All languages share sorted arrays of n-gram hashes, one array for each order,
with one column of log-probabilities per language, so a single lookup serves them all. The language
under which a text takes the fewest nats per character wins. How many nats are usual for a language
is measured on texts kept from learning; texts well above that are marked as rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.mixing import uniform
from faultlens.llm.tables import free_name, parts
from faultlens.llm.wordhash import mix

ORDER = 4
UNKNOWN = "und"
_DISCOUNT = 0.75


@functools.cache
def _letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for what is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(len(out)):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """([n, ORDER] letters, text): one row for each letter and each word end, with the letters before it.

    A 0 stands for a word's edge; nothing before the edge is seen.
    """
    strings = [t or "" for t in texts.to_pylist()]
    lengths = np.array([len(s) + 1 for s in strings])
    data = ("\n".join(strings) + "\n").encode("utf-32-le", "surrogatepass")
    letters = _letters()[np.frombuffer(data, np.uint32)]
    padded = np.concatenate((np.zeros(ORDER - 1, np.uint32), letters))
    rows = np.stack([padded[k : k + len(letters)] for k in range(ORDER)], axis=1)
    for k in range(ORDER - 2, 0, -1):
        rows[:, k - 1] *= rows[:, k] != 0
    keep = (rows[:, -1] != 0) | (rows[:, -2] != 0)
    return rows[keep], np.repeat(np.arange(len(strings)), lengths)[keep]


def _keys(rows: np.ndarray) -> np.ndarray:
    key = np.full(len(rows), rows.shape[1], np.uint64)
    for k in range(rows.shape[1]):
        key = (key + rows[:, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mix(key)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return i, keys[i] == wanted


@dataclass
class Models:
    """For each order from 1: n-gram hashes with log-probabilities, context hashes with log-backoffs."""

    languages: list[str]
    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    unseen: float
    usual: np.ndarray | None = None

    def log_probability(self, rows: np.ndarray) -> np.ndarray:
        """[n, languages] of each row's last letter after the others."""
        if rows.shape[1] == 0:
            return np.full((len(rows), len(self.languages)), self.unseen, np.float32)
        keys, values, contexts, backoffs = self.orders[rows.shape[1] - 1]
        at, known = _find(keys, _keys(rows))
        out = values[at]
        if not known.all():
            rest = rows[~known]
            at, seen = _find(contexts, _keys(rest[:, :-1]))
            out[~known] = self.log_probability(rest[:, 1:]) + np.where(seen[:, None], backoffs[at], np.float32(0))
        return out

    def entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """([texts, languages] nats per letter, number of letters and word ends)."""
        rows, text = ngrams(texts)
        n = np.bincount(text, minlength=len(texts))
        total = self.log_probability(rows)
        each = [np.bincount(text, total[:, k], minlength=len(texts)) for k in range(len(self.languages))]
        return -np.stack(each, axis=1) / np.maximum(n, 1)[:, None], n


def fit(languages: list[str], language: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> Models:
    """Kneser-Ney models from the distinct n-grams of highest order and their counts by language."""
    size, models = len(languages), Models(languages, [], float(-np.log(len(np.unique(rows)) + 1)))
    levels = [(language, rows, counts.astype(float))]
    for _ in range(ORDER - 1):
        language, rows, counts = levels[0]
        # below the top, an n-gram counts once for each letter seen before it; at a word's start nothing can vary
        weight = np.where(rows[:, 1] == 0, counts, 1.0) if rows.shape[1] > 2 else np.ones(len(rows))
        short, at = np.unique(np.column_stack((language, rows[:, 1:])), axis=0, return_inverse=True)
        levels.insert(0, (short[:, 0], short[:, 1:], np.bincount(at.ravel(), weight)))
    for language, rows, counts in levels:
        keys, first, number = np.unique(_keys(rows), return_index=True, return_inverse=True)
        contexts, context = np.unique(_keys(rows[:, :-1]), return_inverse=True)
        table = np.zeros((len(keys), size))
        table[number, language] = counts
        total, kinds = np.zeros((len(contexts), size)), np.zeros((len(contexts), size))
        np.add.at(total, (context, language), counts)
        np.add.at(kinds, (context, language), 1)
        backoff = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = context[first]
        lower = np.exp(models.log_probability(rows[first][:, 1:]))
        p = np.maximum(table - _DISCOUNT, 0) / np.maximum(total[own], 1) + backoff[own] * lower
        models.orders.append((keys, np.log(p).astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
    return models


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Models | None:
    """Learn from all texts with a language.

    A fifth of them, by a hash of the text, only measures the usual nats per letter, unless a language
    has no others. Rows without text or language are left out; None if nothing is left.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).cast("string").alias("text")).where("lang is not null and text is not null")
    known = known.withColumn("u", uniform(5, F.col("text")))
    least = {r["lang"]: r["u"] for r in known.groupBy("lang").agg(F.min("u").alias("u")).collect()}
    if not least:
        return None
    languages = sorted(least)
    learned = (F.col("u") < 0.8) | F.col("lang").isin([k for k in languages if least[k] >= 0.8])
    number = {k: i for i, k in enumerate(languages)}

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, at = np.array([number[k] for k in batch.column("lang").to_pylist()], np.uint32), 0
            for part in parts(batch.column("text"), 1 << 20):
                rows, text = ngrams(part)
                rows = np.column_stack((own[at : at + len(part)][text], rows))
                _, first, n = np.unique(_keys(rows), return_index=True, return_counts=True)
                rows, at = rows[first], at + len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(n, pa.int64())], ["row", "n"]
                )

    seen = known.where(learned).select("lang", "text").mapInArrow(count_rows, "row binary, n long").groupBy("row").agg(F.sum("n").alias("n")).toArrow()
    rows = np.frombuffer(b"".join(seen.column("row").to_pylist()), np.uint32).reshape(-1, ORDER + 1)
    if not len(rows):
        return None
    models = fit(languages, rows[:, 0].astype(np.int64), rows[:, 1:], seen.column("n").to_numpy())
    checked = identify(known.where("u >= 0.8"), models, "text", "found")
    usual = checked.where("found.lang = lang").groupBy("lang").agg(F.percentile_approx("found.nats", F.lit(0.99), F.lit(10_000)).alias("nats")).collect()
    usual = {r["lang"]: r["nats"] for r in usual}
    models.usual = np.array([1.25 * usual.get(k, np.inf) for k in languages])
    return models


def identify(docs: DataFrame, models: Models | None, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with ``into``: (lang, score, nats, rejected) of each whole text.

    ``score`` is the winner's share against the other languages over 20 letters' worth of evidence,
    or the text's letters if fewer; ``rejected`` marks texts that are unusual for the winner too. Null
    texts and texts without letters get ``und``, score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def best(texts: pa.Array) -> pa.Array:
        model, out = sent.value, []
        for part in parts(texts, 1 << 20):
            if model is None or not len(part):
                out.append(pa.array([(UNKNOWN, 0.0, None, False)] * len(part), kind))
                continue
            nats, n = model.entropy(part)
            winner = nats.argmin(axis=1)
            least = nats.min(axis=1)
            score = 1 / np.exp((least[:, None] - nats) * np.minimum(n, 20)[:, None]).sum(axis=1)
            rejected = least > model.usual[winner] if model.usual is not None else np.zeros(len(n), bool)
            names = np.array(model.languages, object)[winner]
            columns = [np.where(n > 0, names, UNKNOWN), np.where(n > 0, score, 0.0), least, rejected & (n > 0)]
            out.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind)))
        return pa.concat_arrays(out)

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("nats", pa.float64()), ("rejected", pa.bool_())])
    schema = "struct<lang: string, score: double, nats: double, rejected: boolean>"
    return docs.withColumn(free_name(docs, into), F.arrow_udf(best, schema)(F.col(text).cast("string")))
