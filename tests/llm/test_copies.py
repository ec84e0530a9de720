"""Exact copies against grouping by text, and the index against a plain set."""

import hashlib
from collections import defaultdict

import numpy as np

from faultlens.llm import copies

SCHEMA = "doc_id long, text string, place string, digest int, size string, keep string"


def by_text(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


def sample():
    texts = ["", None, "a", "a ", "A", "é", "é", "long " * 50_000, "x\ny"]
    rows = [(i, texts[i % len(texts)]) for i in range(30)]
    rows += [(100 + i, "everywhere") for i in range(300)] + [(1000 + i, f"text {i}") for i in range(200)]
    return [(i, text, "p", 1, None, "k") for i, text in rows]


def test_equal_to_grouping_by_text(spark):
    rows = sample()
    found = copies.find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), shard_rows=64)
    assert sorted(map(tuple, found.collect())) == by_text(rows)


def test_texts_of_an_earlier_corpus_never_stay(spark):
    earlier = spark.createDataFrame([(1, "old"), (2, "old"), (3, "other")], "doc_id long, text string")
    docs = spark.createDataFrame([(10, "old"), (11, "new"), (12, "new"), (13, "own")], "doc_id long, text string")
    found = copies.find_copies(docs, earlier).drop("digest")
    assert sorted(map(tuple, found.collect())) == [(10, 2, 2, False), (11, 12, 2, False), (12, 12, 2, True), (13, 13, 1, True)]


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c")]
    found = copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (2, False), (2, True), (3, False), (3, False), (3, True)]
    assert {(r.keep_id, r.group_size) for r in found} == {(1, 3), (None, 2), (None, 1)}
    assert copies.find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_digest_has_its_own_slot():
    digests = np.frombuffer(np.random.default_rng(5).bytes(32 * 5000), np.uint64).reshape(-1, 4)
    levels = copies.build_levels(digests)
    assert sorted(copies.slots(digests, levels)) == list(range(5000))
    assert sum(map(len, levels)) < 5 * 5000
    for n in range(2000):  # few digests may meet in several levels
        few = digests[n : n + 3]
        assert sorted(copies.slots(few, copies.build_levels(few))) == [0, 1, 2]
