"""Hard negatives against scoring every pair, and the bounds that spare scores."""

import numpy as np
from pyspark.sql import functions as F

from faultlens.llm import hard_negatives
from faultlens.llm.hard_negatives import Vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, rank int"


def every_pair(rows, is_anchor, n_positives=5, n_negatives=10):
    usable = {r[0]: (np.floor(256.0 * np.array(r[1], dtype=np.float32).astype(float)), r[2]) for r in rows if r[1] is not None and r[2] is not None}
    usable = {i: (v, label) for i, (v, label) in usable.items() if np.isfinite(v).all()}

    def score(a, b):
        n = min(len(a), len(b))
        return int(a[:n] @ b[:n])

    out = []
    for a, (vector, label) in usable.items():
        if not is_anchor(a):
            continue
        scores = sorted((-score(vector, v), i) for i, (v, _) in usable.items() if i != a)
        for minus, positive in [(s, i) for s, i in scores if usable[i][1] == label][:n_positives]:
            near = [(s, i) for s, i in scores if usable[i][1] != label and -30 * minus <= -100 * s <= -90 * minus]
            out += [(a, positive, k + 1, i, -minus, -s) for k, (s, i) in enumerate(near[:n_negatives])]
    return sorted(out)


def sample(n, seed=3):
    """Vectors in a few tight groups, with ties, short and empty vectors and missing values."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, 8))
    rows = []
    for i in range(n):
        vector = (centres[i % 4] + 0.3 * random.normal(size=8)).round(1).tolist()
        rows.append((i, vector, int(random.integers(3)), "x", 1, 2))
    odd = [None, [], [1.0], [float("nan")] * 8, [float("inf")] * 8, [None] + [1.0] * 7]
    rows += [(n + i, v, 1, None, None, None) for i, v in enumerate(odd)]
    rows.append((n + len(odd), [1.0] * 8, None, None, None, None))
    return rows


def test_equal_to_scoring_every_pair(spark):
    rows = sample(400)
    data = spark.createDataFrame(rows + rows[:50], SCHEMA)  # fifty rows come twice
    expected = every_pair([r for r in rows if r[1] is None or None not in r[1]], lambda i: i % 10 == 0)
    found = hard_negatives.mine(data, F.col("vec_id") % 10 == 0, anchors_at_once=15)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500


def test_bounds_spare_scores_of_close_anchors():
    random = np.random.default_rng(1)
    values = np.floor(256 * random.normal(size=(1000, 8)))
    rows = Vectors(np.arange(1000), np.zeros(1000, int), values, np.linalg.norm(values, axis=1))
    anchors = rows.part(np.zeros(50, int))
    anchors.values = np.floor(anchors.values + random.normal(size=(50, 8)))
    limit = np.partition(values @ anchors.values[0], -20)[-20]
    scored = 0
    for at, chosen, scores in hard_negatives.wanted_scores(rows, anchors, hard_negatives.spanning_tree(anchors.values), lambda at, low, high: high >= limit):
        exact = values @ anchors.values[at]
        assert set(np.flatnonzero(exact >= limit)) <= set(chosen) and (exact[chosen] == scores).all()
        scored += len(chosen)
    assert scored < 50 * 100


def test_tables_without_anchors_or_rows(spark):
    rows = spark.createDataFrame(sample(20), SCHEMA)
    assert hard_negatives.mine(rows, F.lit(False)).count() == 0
    assert hard_negatives.mine(rows.limit(0), F.lit(True)).count() == 0
