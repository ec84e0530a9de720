"""Toxicity scores from a sparse linear model over hashed word n-grams, trained by FTRL-proximal.

A document is described by which words, word pairs and pairs with one word between them it holds,
each hashed to a bucket. Logistic regression learns one weight for each bucket online: every
coordinate has its own learning rate, and the L1 term keeps the weight of a bucket at exactly zero
until the evidence for it is strong. The few weights that remain are small enough to send to every
task, and only their buckets are looked at when scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import free_name, parts
from faultlens.llm.wordhash import LETTERS, WordHasher, mix

BUCKETS = 1 << 22


def features(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, document) of every word, pair and skip pair; those of one text may repeat."""
    document = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    buckets, owners = [words], [document]
    for kind, gap in ((1, 1), (2, 2)):
        inside = document[gap:] == document[:-gap]
        pair = words[:-gap] * np.uint64(2 * kind + 1) + (words[gap:] ^ np.uint64(kind))
        buckets.append(mix(pair[inside]))
        owners.append(document[gap:][inside])
    return (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression on sets of buckets; a constant feature carries the base rate."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, buckets: np.ndarray, label: int) -> None:
        """One step on a document, given its distinct buckets."""
        at = np.append(buckets, BUCKETS)
        w = self.weights(at)
        gradient = 1 / (1 + math.exp(-min(max(w.sum(), -35.0), 35.0))) - label
        n = self.n[at]
        rate = (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.alpha
        self.z[at] += gradient - rate * w
        self.n[at] = n + gradient * gradient


@dataclass
class Weights:
    """The buckets with a weight, in order, their weights, and the constant."""

    buckets: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        bucket, document = features(words, ends)
        used = np.zeros(BUCKETS, bool)
        used[self.buckets] = True
        hit = used[bucket]
        # a feature counts once for each document
        pair = np.unique(document[hit] * BUCKETS + bucket[hit])
        weight = self.weights[np.searchsorted(self.buckets, pair % BUCKETS)] if len(pair) else np.empty(0)
        total = self.constant + np.bincount(pair // BUCKETS, weight, minlength=len(ends) - 1)
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 16_000,
    steps: int = 48_000,
) -> Weights:
    """Learn from the labelled documents (``labels``: doc_id and a 0/1 label).

    At most ``max_rows`` of them are used, chosen by a hash of their ids, in as many passes as make
    about ``steps`` learning steps. Rows without id or label are left out; a document labelled twice
    counts twice. Without any labelled document every score is 0.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_rows)
    )
    # no more than max_rows ids travel
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(LETTERS)
        for batch in batches:
            at = 0
            for part in parts(batch.column("text")):
                bucket, document = features(*hasher(part))
                pair = np.unique(document * BUCKETS + bucket)
                cuts = np.searchsorted(pair, np.arange(1, len(part)) * BUCKETS)
                sets = [x.tobytes() for x in np.split((pair % BUCKETS).astype(np.int32), cuts)] if len(part) else []
                own = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays([own.column("key"), own.column("label"), pa.array(sets, pa.binary())], ["key", "label", "buckets"])
                at += len(part)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(len(b) for b in batches):
            return
        table = pa.Table.from_batches(batches)
        sets = [np.frombuffer(x, np.int32) for x in table.column("buckets").to_pylist()]
        label, key = table.column("label").to_pylist(), table.column("key").to_numpy()
        model, random = Ftrl(), np.random.default_rng(0)
        first = np.lexsort((label, key))  # the same order whatever the tasks' order
        for _ in range(max(3, math.ceil(steps / len(sets)))):
            for i in random.permutation(first).tolist():
                model.learn(sets[i], label[i])
        w = model.weights(slice(None))
        w[BUCKETS] = w[BUCKETS] or 1e-9
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["bucket", "weight"])

    described = rows.select(F.xxhash64("id").alias("key"), "label", "text").mapInArrow(describe, "key long, label int, buckets binary")
    found = described.repartition(1).mapInArrow(learn, "bucket long, weight double").toArrow()
    if not len(found):
        return Weights(np.empty(0, np.int64), np.empty(0), -math.inf)
    bucket, weight = (found.column(c).to_numpy() for c in ("bucket", "weight"))
    return Weights(bucket[:-1], weight[:-1], float(weight[-1]))


def score(docs: DataFrame, weights: Weights, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def scores(texts: pa.Array) -> pa.Array:
        hasher = WordHasher(LETTERS)
        return pa.array(np.concatenate([sent.value.score(*hasher(part)) for part in parts(texts)]))

    return docs.withColumn(free_name(docs, into), F.arrow_udf(scores, "double")(F.col(text).cast("string")))


def without_toxic(docs: DataFrame, weights: Weights, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    scored = score(docs, weights)
    return scored.where(F.col(scored.columns[-1]) < threshold).select(docs.columns)
