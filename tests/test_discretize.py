"""Cut search, binning and information measures against plain Python versions of the same rules."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlens.operators import discretize
from faultlens.operators.ordered import positions, running_totals

FEATS = ["x", "y", "z"]


def make_rows(n=400, seed=7):
    """Labelled rows with ties, NULL and NaN values and a few NULL labels."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = ["A", "B", "C"][int(rng.integers(0, 3))]
        x = float(rng.integers(0, 12)) + (2.0 if label == "B" else 0.0)
        y = round(float(rng.normal(0, 1)) + (1.5 if label == "C" else 0.0), 1)
        z = 5.0
        if i % 37 == 0:
            x = None
        if i % 53 == 0:
            y = float("nan")
        if i % 41 == 0:
            label = None
        rows.append((i // 50, i % 50, label, x, y, z))
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "run_id long, seq long, label string, x double, y double, z double")


def entropy_bits(labels):
    n = len(labels)
    return -sum(k / n * math.log2(k / n) for k in Counter(labels).values()) if n else 0.0


def split_entropy(sample, cuts):
    bins = {}
    for v, lab in sample:
        b = 1 + sum(1 for c in cuts if c <= v)
        bins.setdefault(b, []).append(lab)
    n = len(sample)
    return sum(len(ls) / n * entropy_bits(ls) for ls in bins.values())


def brute_cuts(rows, fi, n_bins_max=5, stride=10):
    vals = [(r[3 + fi], r[0], r[1], r[2]) for r in rows if r[2] is not None and r[3 + fi] is not None and not math.isnan(r[3 + fi])]
    vals.sort(key=lambda t: (t[0], t[1], t[2]))
    sample = [(v, lab) for i, (v, _, _, lab) in enumerate(vals) if i % stride == 0]
    distinct = sorted({v for v, _ in sample})
    cands = [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]
    chosen = []
    for _ in range(n_bins_max - 1):
        left = [c for c in cands if c not in chosen]
        if not left:
            break
        best = min(left, key=lambda c: (round(split_entropy(sample, chosen + [c]), 12), c))
        chosen.append(best)
    return chosen


def test_entropy_cuts_equal_brute_force(frame, rows):
    got = discretize.entropy_cuts(frame, FEATS, n_bins_max=5, stride=10)
    for fi, f in enumerate(FEATS):
        assert got[f] == pytest.approx(brute_cuts(rows, fi)), f


def test_entropy_cuts_stride_one_and_two_bins(frame, rows):
    got = discretize.entropy_cuts(frame, FEATS, n_bins_max=2, stride=1)
    for fi, f in enumerate(FEATS):
        assert got[f] == pytest.approx(brute_cuts(rows, fi, n_bins_max=2, stride=1)), f
    assert got["z"] == []


def test_only_the_best_candidates_of_a_batch_are_compared_further(spark):
    up_to = F.array(F.col("id").cast("double"), (F.col("id") / 2).cast("long").cast("double"))
    candidates = spark.range(1, 20_000, 1, 1).select(F.lit("x").alias("feature"), (F.col("id") + 0.5).alias("cut"), up_to.alias("cum"))
    scored = discretize._scored_cuts(candidates, {"x": []}, {"x": [20_000.0, 10_000.0]})
    assert 1 <= scored.count() <= 4


def test_bin_by_cuts_edges_and_missing(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (1.5,), (2.0,), (9.0,), (None,), (float("nan"),)], "x double")
    got = [r["x"] for r in discretize.bin_by_cuts(df, {"x": [2.0, 1.0]}, ["x"]).collect()]
    assert got == [1, 2, 2, 3, 3, 4, 4]
    none = [r["x"] for r in discretize.bin_by_cuts(df, {"x": []}, ["x"]).collect()]
    assert none == [1, 1, 1, 1, 1, 2, 2]


def test_bin_equal_width_rules(spark):
    df = spark.createDataFrame([(0.0, 3.0), (2.5, 3.0), (7.5, 3.0), (10.0, 3.0), (None, None)], "x double, z double")
    got = [(r["x"], r["z"]) for r in discretize.bin_equal_width(df, ["x", "z"], 5).collect()]
    assert got == [(0, 0), (1, 0), (3, 0), (4, 0), (None, None)]


def test_split_entropy_and_label_entropy(spark, frame, rows):
    cuts = {"x": [4.5, 8.5], "y": [0.25], "z": []}
    got = {r["feature"]: r["weighted_entropy"] for r in discretize.split_entropy(frame, cuts, FEATS).collect()}
    for fi, f in enumerate(FEATS):
        vals = [(r[3 + fi], r[2]) for r in rows if r[2] is not None and r[3 + fi] is not None and not math.isnan(r[3 + fi])]
        assert got[f] == pytest.approx(split_entropy(vals, cuts[f]))
    h = discretize.label_entropy(frame).first()["entropy"]
    assert h == pytest.approx(entropy_bits([r[2] for r in rows if r[2] is not None]))


def test_mutual_information_in_nats(frame, rows):
    cuts = {"x": [4.5, 8.5], "y": [0.25], "z": []}
    binned = discretize.bin_by_cuts(frame, cuts, FEATS)
    got = {r["feature"]: r["mi"] for r in discretize.feature_mutual_info(binned, FEATS).collect()}
    for fi, f in enumerate(FEATS):
        pairs = []
        for r in rows:
            if r[2] is None:
                continue
            v = r[3 + fi]
            b = len(cuts[f]) + 2 if v is None or math.isnan(v) else 1 + sum(1 for c in cuts[f] if c <= v)
            pairs.append((b, r[2]))
        n = len(pairs)
        pb, pc, pj = Counter(b for b, _ in pairs), Counter(c for _, c in pairs), Counter(pairs)
        mi = sum(k / n * math.log(k * n / (pb[b] * pc[c])) for (b, c), k in pj.items())
        assert got[f] == pytest.approx(mi, abs=1e-12)
    assert got["z"] == pytest.approx(0.0, abs=1e-12)
    top = discretize.top_features(discretize.feature_mutual_info(binned, FEATS), 2)
    assert [f for f, _ in top] == sorted(got, key=lambda f: (-round(got[f], 12), f))[:2]


def test_sliced_positions_match_a_window(spark):
    rng = np.random.default_rng(3)
    data = [(["a", "b", "c"][int(rng.integers(0, 3))], float(rng.integers(0, 50)), i) for i in range(600)]
    df = spark.createDataFrame(data, "g string, v double, k long")
    sliced = positions(df, ["g"], ["v", "k"], "pos", slices=7)
    got = {(r["g"], r["k"]): r["pos"] for r in sliced.collect()}
    for g in "abc":
        members = sorted((v, k) for gg, v, k in data if gg == g)
        for i, (_, k) in enumerate(members):
            assert got[(g, k)] == i
    sums = running_totals(df, ["g"], ["v", "k"], {"s": F.col("v")}, slices=5)
    got_s = {r["k"]: r["s"] for r in sums.collect()}
    for g in "abc":
        acc = 0.0
        for v, k in sorted((v, k) for gg, v, k in data if gg == g):
            acc += v
            assert got_s[k] == pytest.approx(acc)
