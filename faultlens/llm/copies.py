"""Find texts that are exact copies, also of texts in an earlier corpus.

An index holds the digests of known texts. It is a minimal perfect hash: every known digest has a slot
of its own, with no empty slots, and the slot holds the full digest, the place of the row that stays
and the number of rows. To look a text up, its slot is computed and the digest there compared with its
own, so an unknown text is never taken for a known one. The index is cut into shards by digest; rows
are sent to the shard of their digest, to several copies of it if it has many rows.

The hash is built in levels. Each level has twice as many bits as digests that are left; a digest
that has a bit to itself is placed, and the others go on to the next level. A digest's slot is the
number of placed ones before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import written

_DIGEST_BYTES = 32


def _bits(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit of each digest (a row of four whole numbers) in a level.

    Only the upper half of the product counts: it depends on all of the digest's bits, so that two
    digests that meet in one level part in another.
    """
    return ((digests[:, 0] + np.uint64(level) * digests[:, 2]) * (digests[:, 1] | np.uint64(1)) >> np.uint64(32)) % np.uint64(size)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """The levels' bits for distinct digests."""
    levels = []
    while len(digests):
        size = 16 * -(-len(digests) // 8)  # whole bytes
        at = _bits(digests, len(levels), size)
        levels.append(np.bincount(at.astype(np.int64), minlength=size) == 1)
        digests = digests[~levels[-1][at]]
    return levels


def slots(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest; an unknown digest gets -1 or the slot of another."""
    slot, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, taken in enumerate(levels):
        at = _bits(digests[left], level, len(taken))
        placed = taken[at]
        slot[left[placed]] = before + np.cumsum(taken)[at[placed]] - 1
        left, before = left[~placed], before + np.count_nonzero(taken)
    return slot


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, _DIGEST_BYTES // 8)


def _build(group: pa.Table) -> pa.Table:
    """One shard of the index from its (shard, digest, keep, size)."""
    levels = build_levels(_digests(group["digest"]))
    entries = group.take(pa.array(np.argsort(slots(_digests(group["digest"]), levels)))).combine_chunks()
    lists = {name: pa.array([entries[name].to_pylist()], pa.list_(entries[name].type)) for name in ("digest", "keep", "size")}
    bits = pa.array([[np.packbits(bits).tobytes() for bits in levels]], pa.list_(pa.binary()))
    return pa.table({"shard": group["shard"][:1], "levels": bits, **lists})


def _look_up(rows: pa.Table, shard: pa.Table) -> pa.Table:
    """``rows`` (doc_id, place, digest) with the keep and size of their slots, null for unknown digests."""
    slot = np.full(len(rows), -1)
    if len(rows) and len(shard):
        digests = _digests(rows["digest"])
        levels = [np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for bits in shard["levels"][0].as_py()]
        slot = slots(digests, levels)
        held = _digests(shard["digest"].combine_chunks().flatten())
        slot[(held[slot] != digests).any(axis=1)] = -1
    found = pa.array(slot, mask=slot < 0)
    # a shard without known digests is an empty table, and its lists flatten to nothing
    taken = {name: shard[name].combine_chunks().flatten().take(found) for name in ("keep", "size")}
    return pa.table({**{name: rows[name] for name in ("doc_id", "place", "digest")}, **taken})


def _seen(rows: DataFrame) -> DataFrame:
    """The distinct digests of ``rows``, each with the row that stays and the number of its rows."""
    return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("size"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def look_up(rows: DataFrame, seen: DataFrame, shard_rows: int) -> DataFrame:
    """``rows`` (doc_id, place, digest) with keep and size from ``seen`` (digest, keep, size), null where it lacks the digest."""
    kinds = {f.name: f.dataType.simpleString() for f in (*rows.schema, *seen.schema)}
    # half full on average, so that only frequent texts fill one
    shards = max(1, -(-2 * rows.count() // shard_rows))
    index = seen.withColumn("shard", _shard(shards)).groupBy("shard")
    lists = ", ".join(f"{name} array<{kinds[name]}>" for name in ("digest", "keep", "size"))
    index = written(index.applyInArrow(_build, f"shard long, levels array<binary>, {lists}"), "copy_index")
    # a shard with a frequent text is looked up in several parts, each with the whole shard beside it
    dealt = rows.withColumn("shard", _shard(shards))
    full = dealt.groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).alias("parts")).where("parts > 1")
    full = written(full, "full_shards")
    parts = F.coalesce("parts", F.lit(1))
    dealt = dealt.join(full, "shard", "left").withColumn("part", F.pmod(F.xxhash64("place"), parts)).drop("parts")
    index = index.join(full, "shard", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    both = dealt.groupBy("shard", "part").cogroup(index.groupBy("shard", "part"))
    return both.applyInArrow(_look_up, ", ".join(f"{name} {kinds[name]}" for name in ("doc_id", "place", "digest", "keep", "size")))


def find_copies(docs: DataFrame, earlier: DataFrame | None = None, text: str = "text", doc_id: str = "doc_id", shard_rows: int = 1 << 13) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest): which row stays for each row of ``docs``.

    Texts are equal if their bytes are; null counts as empty. Of equal texts the row with the largest
    id stays, and just one of rows that share this id too. A text that an ``earlier`` corpus holds never
    stays: its ``keep_id`` is of that corpus, and ``group_size`` counts the equal texts there. All others
    are grouped among themselves. Rows with a null id come after those with one. Ids of both corpora
    must have the same type. An empty table gives an empty result.
    """

    def digested(docs: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256))
        rows = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("place"), digest.alias("digest"))
        return written(rows, "digests")

    rows = digested(docs)
    known = None
    if earlier is not None:
        checked = written(look_up(rows, _seen(digested(earlier)), shard_rows), "known_copies")
        known = checked.where("size is not null").withColumn("kept", F.lit(False))
        rows = checked.where("size is null").select("doc_id", "place", "digest")
    own = look_up(rows, _seen(rows).where("size > 1"), shard_rows)
    own = own.withColumn("kept", F.coalesce(F.col("keep.place") == F.col("place"), F.lit(True)))
    both = own if known is None else own.union(known)
    alone = F.col("size").isNull()
    return both.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("digest"),
    )
