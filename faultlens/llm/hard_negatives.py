"""Mine hard negatives: rows of another label that score close to an anchor's own positives.

Scores are inner products. Every anchor is scored against every row, block by block, but not every
score is computed. The anchors of a block form a minimum spanning tree by distance. If an anchor's
score with a row is known to lie in some range, then that of its child in the tree lies in the same
range, widened by the distance of the two anchors times the length of the row's vector. Only rows
whose range overlaps the scores that are wanted are scored exactly. So the closer the anchors, the
less is computed; among anchors far apart, most rows are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.llm.tables import written

_BLOCK_ROWS = 4096
_BLOCK_ANCHORS = 256


@dataclass
class Vectors:
    """Rows with their ids, labels (as hashes), whole-number vectors and the lengths of these."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, scale: float) -> Vectors:
        column = table["vector"].combine_chunks()
        sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(int)
        values = np.zeros((len(sizes), sizes.max(initial=0)))
        values[np.arange(values.shape[1]) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(float))
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), values, np.linalg.norm(values, axis=1))

    def part(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], self.norms[rows])

    def blocks(self, size: int) -> Iterator[Vectors]:
        for start in range(0, len(self.ids), size):
            yield self.part(slice(start, start + size))


def spanning_tree(values: np.ndarray) -> list[tuple[int, int, float]]:
    """(node, parent, distance) of a minimum spanning tree, parents first; the root's parent is -1."""
    n = len(values)
    open_, parent, nearest = np.ones(n, bool), np.full(n, -1), np.full(n, np.inf)
    edges, at = [], 0
    for _ in range(n):
        open_[at] = False
        edges.append((at, int(parent[at]), float(nearest[at])))
        distance = np.linalg.norm(values - values[at], axis=1)
        closer = open_ & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(open_, nearest, np.inf)))
    return edges


def _products(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products; components that one side lacks count as 0."""
    shared = min(rows.shape[1], len(anchor))
    return rows[:, :shared] @ anchor[:shared]


def wanted_scores(
    rows: Vectors, anchors: Vectors, tree: list[tuple[int, int, float]], wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, places of rows, their exact scores) for each anchor.

    ``wanted(anchor, low, high)`` tells from the ranges of the rows' scores which rows are needed.
    """
    ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at, parent, distance in tree:
        if parent < 0:
            low = _products(rows.values, anchors.values[at])
            high = low
            chosen = np.flatnonzero(wanted(at, low, high))
        else:
            # a little wider, for rounding
            reach = distance * rows.norms * (1 + 1e-9) + 1e-6
            low, high = ranges[parent][0] - reach, ranges[parent][1] + reach
            chosen = np.flatnonzero(wanted(at, low, high))
            low[chosen] = high[chosen] = _products(rows.values[chosen], anchors.values[at])
        ranges[at] = low, high
        yield at, chosen, low[chosen]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def _positives(rows: Vectors, anchors: Vectors, tree: list, k: int) -> Iterator[tuple]:
    """(anchor, row, score) of each anchor's ``k`` best rows of its own label in the block."""

    def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = (rows.labels == anchors.labels[at]) & (rows.ids != anchors.ids[at])
        sure = low[own]
        return own & (high >= np.partition(sure, -k)[-k]) if len(sure) > k else own

    for at, chosen, scores in wanted_scores(rows, anchors, tree, wanted):
        best = _best(rows.ids[chosen], scores, k)
        yield np.full(len(best), anchors.ids[at]), rows.ids[chosen][best], scores[best]


def _negatives(rows: Vectors, anchors: Vectors, tree: list, positives: dict, window: tuple[int, int], k: int) -> Iterator[tuple]:
    """(anchor, positive, row, positive's score, score): the ``k`` best of another label in each positive's window."""
    none = np.empty(0), np.empty(0)

    def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        scores = positives.get(anchors.ids[at], none)[1]
        inside = np.zeros(len(low), bool)
        for score in np.unique(scores):
            inside |= (100 * high >= window[0] * score) & (100 * low <= window[1] * score)
        return inside & (rows.labels != anchors.labels[at])

    for at, chosen, scores in wanted_scores(rows, anchors, tree, wanted):
        for positive, score in zip(*positives.get(anchors.ids[at], none)):
            inside = np.flatnonzero((100 * scores >= window[0] * score) & (100 * scores <= window[1] * score))
            best = inside[_best(rows.ids[chosen[inside]], scores[inside], k)]
            n = len(best)
            yield np.full(n, anchors.ids[at]), np.full(n, positive), rows.ids[chosen[best]], np.full(n, score), scores[best]


def _scan(rows: DataFrame, anchors: Vectors, scale: float, names: list[str], found: Callable) -> DataFrame:
    """``found(block of rows, block of anchors, its tree)`` for all blocks, as columns of whole numbers."""
    blocks = [(block, spanning_tree(block.values)) for block in anchors.blocks(_BLOCK_ANCHORS)]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in Vectors.of(pa.Table.from_batches([batch]), scale).blocks(_BLOCK_ROWS):
                for block, tree in blocks:
                    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found(part, block, tree))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return rows.mapInArrow(step, ", ".join(f"{name} long" for name in names))


def _first(found: DataFrame, by: list[str], score: str, row: str, k: int) -> DataFrame:
    """The ``k`` best of each group, numbered from 1 in ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: float = 256.0,
    anchors_at_once: int = 8192,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), with whole-number ids.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers (exact below
    2^53). An anchor's positives are its ``n_positives`` best other rows of its label. For each of them
    come the ``n_negatives`` best rows of other labels whose score lies within ``window``, in percent of
    the positive's score. Equal scores go by id.

    Rows without a label or vector, or with a missing or non-finite component, take no part; shorter
    vectors count as filled up with zeros. Rows that share an id count once. Anchors without positives,
    and positives without negatives, give no rows; an empty table gives none. The driver and the tasks
    hold ``anchors_at_once`` anchors at a time, and each such batch of anchors takes two scans of all rows.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(label).isNotNull() & F.col(row_id).isNotNull() & F.col(vector).isNotNull() & finite)
    plain = usable.select(F.col(row_id).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor"))
    rows = written(plain.dropDuplicates(["id"]), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    rounds = -(-anchors.count() // anchors_at_once)
    # neighbours in this order share a tree
    anchors = written(anchors.repartitionByRange(max(rounds, 1), "label", "id").withColumn("round", F.spark_partition_id()), "anchors")
    negatives = None
    for i in range(max(rounds, 1)):
        now = Vectors.of(anchors.where(F.col("round") == i).orderBy("label", "id").toArrow(), scale)
        names = ["anchor_id", "positive_id", "positive_score"]
        found = _scan(rows, now, scale, names, lambda part, block, tree: _positives(part, block, tree, n_positives))
        best = _first(found, ["anchor_id"], "positive_score", "positive_id", n_positives).toArrow()
        near: dict[int, tuple[list, list]] = {}
        for anchor, positive, score in zip(*(best[name].to_pylist() for name in names)):
            ids, scores = near.setdefault(anchor, ([], []))
            ids.append(positive)
            scores.append(score)
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        found = _scan(rows, now, scale, names, lambda part, block, tree, near=near: _negatives(part, block, tree, near, window, n_negatives))
        negatives = found if negatives is None else negatives.union(found)
    best = _first(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
