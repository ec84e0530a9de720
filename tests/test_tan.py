"""The cost-sensitive TAN classifier against a plain Python fit of the same rules."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlens.operators import tan

FEATS = ["f0", "f1", "f2", "f3"]
CLASSES = ["Fault_A", "Fault_B", "Normal"]


def make_rows(n=360, seed=11):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = CLASSES[int(rng.integers(0, 3))]
        base = CLASSES.index(c)
        f0 = int((base + rng.integers(0, 2)) % 3) + 1
        f1 = f0 if rng.random() < 0.7 else int(rng.integers(1, 4))
        f2 = int(rng.integers(1, 3)) + (1 if c == "Normal" else 0)
        f3 = int(rng.integers(1, 3))
        rows.append((i // 40, i % 40, c, f0, f1, f2, f3))
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def train_df(spark, rows):
    return spark.createDataFrame(rows, "run_id long, seq long, label string, f0 int, f1 int, f2 int, f3 int")


COSTS = {"Fault_A": 0.5, "Fault_B": 0.3, "Normal": 0.2}


def python_fit(rows, costs, parents):
    n_c = Counter(r[2] for r in rows)
    n = sum(n_c.values())
    denom = sum(n_c[c] * costs[c] for c in n_c)
    w = {c: costs[c] * n / denom for c in n_c}
    classes = sorted(n_c)
    wn = sum(w[c] * n_c[c] for c in classes)
    prior = {c: (w[c] * n_c[c] + 1) / (wn + len(classes)) for c in classes}
    col = {f: 3 + i for i, f in enumerate(FEATS)}
    bins = {f: sorted({r[col[f]] for r in rows}) for f in FEATS}
    cpt = {}
    for f in FEATS:
        p = parents[f]
        v_n = len(bins[f])
        if p is None:
            cnt = Counter((r[2], r[col[f]]) for r in rows)
            for c in classes:
                for v in bins[f]:
                    cpt[(f, c, None, v)] = (w[c] * cnt[(c, v)] + 1) / (w[c] * n_c[c] + v_n)
        else:
            cnt = Counter((r[2], r[col[p]], r[col[f]]) for r in rows)
            par = Counter((r[2], r[col[p]]) for r in rows)
            for c in classes:
                for u in bins[p]:
                    for v in bins[f]:
                        cpt[(f, c, u, v)] = (w[c] * cnt[(c, u, v)] + 1) / (w[c] * par[(c, u)] + v_n)
    return w, prior, cpt


def python_cmi(rows, w, a, b):
    col = {f: 3 + i for i, f in enumerate(FEATS)}
    total = 0.0
    by_class = defaultdict(list)
    for r in rows:
        by_class[r[2]].append((r[col[a]], r[col[b]]))
    for c, pairs in by_class.items():
        n = len(pairs)
        pa, pb, pj = Counter(x for x, _ in pairs), Counter(y for _, y in pairs), Counter(pairs)
        mi = sum(k / n * math.log(k * n / (pa[x] * pb[y])) for (x, y), k in pj.items())
        total += w[c] * mi
    return total


def test_fit_matches_python(train_df, rows):
    model = tan.fit_tan(train_df, FEATS, COSTS)
    assert model.classes == CLASSES
    w, prior, cpt = python_fit(rows, COSTS, model.parents)
    assert sum(w[c] * k for c, k in Counter(r[2] for r in rows).items()) == pytest.approx(len(rows))
    for c in CLASSES:
        assert model.weights[c] == pytest.approx(w[c])
    got_prior = {r["label"]: r["prior"] for r in model.priors.collect()}
    assert got_prior == pytest.approx(prior)
    for f_a, f_b, v in model.cmi:
        assert v == pytest.approx(python_cmi(rows, w, f_a, f_b), abs=1e-12)
    root = model.root
    assert root == FEATS[0]
    for r in model.root_cpt.collect():
        assert r["prob"] == pytest.approx(cpt[(root, r["label"], None, r["bin"])])
    for r in model.child_cpts.collect():
        assert r["prob"] == pytest.approx(cpt[(r["feature"], r["label"], r["parent_bin"], r["bin"])])


def test_tree_spans_features_and_is_maximal(train_df, rows):
    model = tan.fit_tan(train_df, FEATS, COSTS)
    edges = [(f, p) for f, p in model.parents.items() if p is not None]
    assert len(edges) == len(FEATS) - 1
    weight = {frozenset((a, b)): v for a, b, v in model.cmi}
    got = sum(weight[frozenset(e)] for e in edges)
    best = 0.0
    import itertools

    pairs = list(weight)
    for combo in itertools.combinations(pairs, len(FEATS) - 1):
        nodes = {FEATS[0]}
        left = list(combo)
        changed = True
        while changed:
            changed = False
            for e in list(left):
                if nodes & e and not e <= nodes:
                    nodes |= e
                    left.remove(e)
                    changed = True
        if len(nodes) == len(FEATS):
            best = max(best, sum(weight[e] for e in combo))
    assert got == pytest.approx(best)


def test_probabilities_sum_to_one_and_costs_scale_free(train_df):
    model = tan.fit_tan(train_df, FEATS, COSTS)
    assert sum(r["prior"] for r in model.priors.collect()) == pytest.approx(1.0)
    for r in model.root_cpt.groupBy("label").agg(F.sum("prob").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)
    for r in model.child_cpts.groupBy("feature", "label", "parent_bin").agg(F.sum("prob").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)
    scaled = tan.fit_tan(train_df, FEATS, {c: 7.0 * v for c, v in COSTS.items()})
    assert scaled.weights == pytest.approx(model.weights)


def test_predictions_match_python(spark, train_df, rows):
    model = tan.fit_tan(train_df, FEATS, COSTS)
    _, prior, cpt = python_fit(rows, COSTS, model.parents)
    test_rows = [(100, i, CLASSES[i % 3], 1 + i % 3, 1 + (i // 3) % 3, 1 + i % 2, 2 - i % 2) for i in range(30)]
    test = spark.createDataFrame(test_rows, "run_id long, seq long, label string, f0 int, f1 int, f2 int, f3 int")
    got = {r["seq"]: r["prediction"] for r in tan.tan_predict(test, model).collect()}
    col = {f: 3 + i for i, f in enumerate(FEATS)}
    for r in test_rows:
        scores = []
        for c in CLASSES:
            s = math.log(prior[c])
            for f in FEATS:
                p = model.parents[f]
                s += math.log(cpt[(f, c, None if p is None else r[col[p]], r[col[f]])])
            scores.append(s)
        assert got[r[1]] == CLASSES[int(np.argmax(scores))]


def test_unseen_bin_fails_or_is_skipped(spark, train_df):
    model = tan.fit_tan(train_df, FEATS, COSTS)
    test = spark.createDataFrame(
        [(200, 0, "Normal", 9, 1, 2, 1), (200, 1, "Normal", 1, 1, 2, 1)],
        "run_id long, seq long, label string, f0 int, f1 int, f2 int, f3 int",
    )
    with pytest.raises(Exception, match="not seen in training"):
        tan.tan_predict(test, model).collect()
    skipped = tan.tan_predict(test, model, on_unseen="skip").collect()
    assert len(skipped) == 2 and all(r["prediction"] in CLASSES for r in skipped)


def test_quotas_and_split(spark, train_df, rows):
    quotas = tan.largest_remainder_quotas({"a": 7, "b": 2, "c": 1}, 0.2)
    assert sum(quotas.values()) == 2 and quotas["c"] == 0
    split = tan.stratified_split(train_df.select("run_id", "seq", "label"), 0.2, 42)
    assert split.columns == ["run_id", "seq", "label", "part"]
    counts = Counter((r["label"], r["part"]) for r in split.collect())
    assert sum(v for (_, p), v in counts.items() if p == "test") == math.ceil(0.2 * len(rows))
    again = tan.stratified_split(train_df.select("run_id", "seq", "label").repartition(5), 0.2, 42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_class_costs_need_a_ranking_row(spark):
    ranking = spark.createDataFrame(
        [("winter", "Normal", 0.6), ("winter", "Fault_A", 0.4), ("summer", "Fault_B", 1.0)],
        "season string, label string, exp_weight double",
    )
    assert tan.class_costs(["Fault_A", "Normal"], ranking, "winter") == {"Fault_A": 0.4, "Normal": 0.6}
    assert tan.class_costs(["Fault_B"], ranking, "winter", "equal") == {"Fault_B": 1.0}
    with pytest.raises(ValueError):
        tan.class_costs(["Fault_B", "Normal"], ranking, "winter")
