"""Near-duplicate documents: an exact Jaccard join over sets of word shingles, by grouped prefixes.

Two sets can only reach the similarity t if they share one of their first ``n - ceil(t * n) + 1``
shingles in a common order. Ordered from rare to frequent, most documents' prefixes hold nothing
that another document has, and only the others need a closer look:

1. Every shingle is counted once over the corpus. Only shingles that two different sets share
   travel on; the number of the others is known from the set's size.
2. A document whose prefix ends before its first shared shingle has no partner and is done.
   Documents with the same size and the same prefix form one group.
3. Groups that share a prefix shingle and have compatible sizes belong to one candidate cluster.
4. Clusters are expanded into their documents, whose overlaps are counted exactly. A cluster too
   large for one task is cut into blocks, and every pair of blocks is compared.

Equal sets count as one throughout, so thousands of copies cost no more than one document. Links
are kept as a spanning forest, never as all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.llm.components import connected_components
from faultlens.llm.tables import free_name, parts, written
from faultlens.llm.wordhash import SPACED, WordHasher, mix, shingle_sets

#: Shingles counted, and shared shingles compared, in one task: about 150 MB of arrays.
PER_TASK = 4_000_000


def _identity(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit identity of each set, from the sum of its mixed members."""
    return np.array([int(mix(s).sum(dtype=np.uint64)) ^ len(s) for s in sets], np.uint64).view(np.int64)


def shingle_identity(text: Column, size: int = 5) -> Column:
    """(n, id) of each text's shingle set: its size, and its identity, which is null if the set is empty."""

    def identify(texts: pa.Array) -> pa.Array:
        hasher, out = WordHasher(SPACED), []
        for part in parts(texts):
            sets = shingle_sets(*hasher(part), size)
            n = np.array([len(s) for s in sets], np.int64)
            out.append(pa.StructArray.from_arrays([pa.array(n), pa.array(_identity(sets), mask=n == 0)], ["n", "id"]))
        return pa.concat_arrays(out)

    return F.arrow_udf(identify, "struct<n: bigint, id: bigint>")(text.cast("string"))


def _postings(docs: DataFrame, text: str, size: int, buckets: int) -> DataFrame:
    """All shingles, packed by range of their hash: per bucket, the sets' ids and sizes and their shingles there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(SPACED), set()
        for batch in batches:
            for part in parts(batch.column(0)):
                sets = [s for s in shingle_sets(*hasher(part), size) if len(s)]
                ids = _identity(sets)
                new = [i for i, k in enumerate(ids.tolist()) if not (k in seen or seen.add(k))]
                if len(seen) > 1_000_000:  # only saves work; equal sets are also recognised later
                    seen.clear()
                if not new:
                    continue
                sets, ids = [sets[i] for i in new], ids[new]
                n = np.array([len(s) for s in sets], np.int32)
                shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
                bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                shingles, owner, bucket = shingles[order], owner[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                rows = []
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bucket)], strict=True):
                    who, count = np.unique(owner[a:b], return_counts=True)
                    rows.append(
                        (int(bucket[a]), ids[who].tobytes(), n[who].tobytes(), count.astype(np.int32).tobytes(), shingles[a:b].tobytes())
                    )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows, strict=True))],
                    ["bucket", "ids", "sizes", "counts", "shingles"],
                )

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(
        pack, "bucket int, ids binary, sizes binary, counts binary, shingles binary"
    )


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in column.to_pylist()])


def _shared(postings: DataFrame, buckets: int) -> DataFrame:
    """Shingles that two or more sets have, with the number of those sets, packed by ranges of the sets' ids."""

    def count(table: pa.Table) -> pa.Table:
        each = _joined(table.column("counts"), np.int32)
        ids, sizes = (np.repeat(_joined(table.column(c), k), each) for c, k in (("ids", np.int64), ("sizes", np.int32)))
        shingles = _joined(table.column("shingles"), np.uint64)
        order = np.argsort(shingles)
        same = np.diff(shingles[order]) == 0
        order = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        order = order[np.lexsort((ids[order], shingles[order]))]
        shingles, ids, sizes = shingles[order], ids[order], sizes[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(shingles) != 0) | (np.diff(ids) != 0)
        shingles, ids, sizes = shingles[new], ids[new], sizes[new]
        _, number, frequency = np.unique(shingles, return_inverse=True, return_counts=True)
        frequency = frequency[number].astype(np.int32)
        bucket = ((ids.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        bucket[frequency < 2] = buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(k, *(x[order[a:b]].tobytes() for x in (ids, sizes, frequency, shingles))) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        names = ["part", "ids", "sizes", "frequencies", "shingles"]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.Table.from_arrays([pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(columns)], names)

    return postings.groupBy("bucket").applyInArrow(
        count, "part int, ids binary, sizes binary, frequencies binary, shingles binary"
    )


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Sets whose prefix reaches a shared shingle: (id, n, prefix: shared shingles in it, shingles: all shared ones)."""

    def prefixes(table: pa.Table) -> pa.Table:
        ids, sizes = _joined(table.column("ids"), np.int64), _joined(table.column("sizes"), np.int32)
        frequencies, shingles = _joined(table.column("frequencies"), np.int32), _joined(table.column("shingles"), np.uint64)
        order = np.lexsort((shingles, frequencies, ids))
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        first = np.flatnonzero(np.concatenate(([True], np.diff(ids) != 0)))
        n, found = sizes[first].astype(np.int64), np.diff(np.append(first, len(ids)))
        in_prefix = n + (-percent * n) // 100 + 1 - (n - found)  # prefix length less the unshared ones, which come first
        rows = [
            (int(ids[a]), int(k), shingles[a : a + p].view(np.int64), shingles[a : a + m].tobytes())
            for a, k, p, m in zip(first.tolist(), n.tolist(), in_prefix.tolist(), found.tolist(), strict=True)
            if p > 0
        ]
        kinds = {"id": pa.int64(), "n": pa.int64(), "prefix": pa.list_(pa.int64()), "shingles": pa.binary()}
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    return shared.groupBy("part").applyInArrow(prefixes, "id long, n long, prefix array<long>, shingles binary")


def _clusters(candidates: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that may have a partner, by groups that share a prefix shingle."""
    group = candidates.groupBy("n", "prefix").agg(F.min("id").alias("g"))
    members = candidates.join(group, ["n", "prefix"]).select(F.col("id").alias("a"), F.col("g").alias("b")).where("a != b")
    by_size = Window.partitionBy("shingle").orderBy("n", "g")
    lists = group.select("g", "n", F.explode("prefix").alias("shingle"))
    # sorted by size, a list falls apart wherever the next set is too large for the one before it
    apart = F.coalesce(F.lag("n").over(by_size) * 100 < F.col("n") * percent, F.lit(True))
    lists = lists.withColumn("opens", F.when(apart, F.col("g")))
    lists = lists.withColumn("b", F.last("opens", ignorenulls=True).over(by_size))
    return connected_components(lists.select(F.col("g").alias("a"), "b").where("a != b").union(members))


def overlap_links(ids: np.ndarray, n: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets, given their full sizes and their shared shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(term, kind="stable")]
    first = np.concatenate(([0], np.cumsum(np.bincount(term))))
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    root, links = list(range(len(sets))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(sets) - 1):
        own = term[starts[i] : starts[i + 1]]
        common = np.bincount(np.concatenate([holders[first[t] : first[t + 1]] for t in own.tolist()]), minlength=len(sets))[i + 1 :]
        linked = np.flatnonzero(100 * common >= percent * (n[i] + n[i + 1 :] - common)) + i + 1
        for j in linked.tolist():
            a, b = top(i), top(j)
            if a != b:
                root[b] = a
                links.append((int(ids[i]), int(ids[j])))
    return links


def _links(candidates: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one cluster, enough to connect all that are connected."""
    candidates = candidates.join(clusters, candidates.id == clusters.node).select("id", "n", "shingles", "component")
    weight = candidates.groupBy("component").agg(
        F.ceil(F.greatest(F.sum(F.length("shingles")) / 8 / PER_TASK, F.count("*") / 20_000)).alias("blocks")
    )
    # every pair of blocks meets in one unit; most clusters are one block and one unit
    blocks = candidates.join(weight, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    units = blocks.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(table: pa.Table) -> pa.Table:
        ids, n = (table.column(c).to_numpy() for c in ("id", "n"))
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        links = overlap_links(ids, n, sets, percent) if len(sets) > 1 else []
        return pa.Table.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return units.select("component", "low", "high", "id", "n", "shingles").groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, shingles_id, component_id) of every document.

    Words are stretches without white space, compared without regard to the case of A-Z. A
    document's set has its distinct ``size``-word shingles; with fewer words, the whole sequence.
    Two documents link if ``100 * shared >= percent * all`` shingles of both. ``component_id`` is
    the smallest id that links lead to, the document's own included.

    Null texts and texts without words have no shingles, ``shingles_id`` null, and link with
    nothing. Repeated rows each get a row. A null id never becomes a component's id, unless all its
    documents have none. Sets and shingles are told apart by 64-bit hashes.
    """
    own = written(
        docs.select(F.col(doc_id).alias("doc_id"), shingle_identity(F.col(text), size).alias("shingles")).select(
            "doc_id", F.col("shingles.n").alias("n_shingles"), F.col("shingles.id").alias("shingles_id")
        ),
        "shingles",
    )
    total = own.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / PER_TASK))
    candidates = written(_candidates(_shared(_postings(docs, text, size, buckets), buckets), percent), "candidates")
    links = _links(candidates, _clusters(candidates, percent), percent)
    classes = connected_components(links).withColumnRenamed("node", "shingles_id")
    own = own.join(classes, "shingles_id", "left").withColumn("component", F.coalesce("component", "shingles_id"))
    smallest = own.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return own.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        "shingles_id",
        F.when(F.col("shingles_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each component, the document with the smallest id stays.

    Documents without words all stay. Rows that repeat both id and shingles count as one document.
    """
    classes = near_duplicate_classes(docs, doc_id, text, size, percent)
    key = free_name(docs, "key")
    kept = classes.where("shingles_id is not null and doc_id <=> component_id")
    kept = kept.select(F.struct("doc_id", "shingles_id").alias(key)).distinct()
    worded = F.coalesce(F.col(text).cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # as a struct the key may hold a null id and still equal itself
    own = F.struct(F.col(doc_id).alias("doc_id"), shingle_identity(F.col(text), size)["id"].alias("shingles_id"))
    first = docs.where(worded).withColumn(key, own).join(kept, key, "left_semi").dropDuplicates([key])
    return first.select(docs.columns).union(docs.where(~worded))
