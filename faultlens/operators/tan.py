"""Cost-sensitive tree-augmented naive Bayes (TAN) classifier.

Training reads the binned training rows once: one aggregation counts, per class, every selected
feature's bins and every pair of features' bin pairs (105 pairs for 15 features). The counts are
bounded by classes x pairs x bins^2 whatever the number of rows; structure learning, priors and
conditional probability tables (CPTs) all derive from them on the driver. Scoring joins the test rows to a
one-row model (log-probability arrays over the sorted classes), so it needs no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators.discretize import TIE_DECIMALS
from faultlens.operators.ordered import positions
from faultlens.session import collected, written

ROOT_PARENT = -1


def _col(x: Column | int) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _cell(f_idx: Column | int, parent_bin: Column | int, bin_: Column | int, width: int) -> Column:
    """Place of a CPT cell in the model's array, by feature index, parent bin (-1 for the root) and bin.

    Bins below ``width`` have a place; any other bin gives -1, where no array has an element.
    """
    parent, own = _col(parent_bin).cast("int"), _col(bin_).cast("int")
    place = (_col(f_idx).cast("int") * (width + 1) + parent + 1) * width + own
    return F.when(parent.between(-1, width - 1) & own.between(0, width - 1), place).otherwise(-1)


def largest_remainder_quotas(counts: dict[str, int], share: float) -> dict[str, int]:
    """Test rows per class: ceil(share x N) shared in proportion to class size by largest remainder.

    Remainders are compared exactly in integers; ties go to the smaller class name. A class with
    two or more rows keeps at least one for training.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    # the share as the decimal it is written as (0.2 is 1/5, not the nearest binary double)
    exact = Fraction(str(share))
    num, den = exact.numerator, exact.denominator
    total = -((-num * n) // den)
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return {c: (min(q, counts[c] - 1) if counts[c] >= 2 else q) for c, q in base.items()}


def stratified_split(labelled: DataFrame, share: float = 0.2, seed: int = 42, label: str = "label") -> DataFrame:
    """Adds ``part`` ('train' or 'test'): per class, the first quota rows in a seeded hash order.

    The order key hashes (seed, run_id, seq), so membership depends on the rows only, not on how
    they are partitioned; numbering within a class uses balanced range slices, not one task per class.
    """
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = largest_remainder_quotas(counts, share)
    spark = labelled.sparkSession
    qdf = spark.createDataFrame(list(quotas.items()), f"{label} string, _q long")
    keyed = labelled.withColumn("_h", F.xxhash64(F.lit(seed), F.col("run_id"), F.col("seq")))
    numbered = positions(keyed, [label], ["_h", "run_id", "seq"], "_pos")
    return (
        numbered.join(F.broadcast(qdf), label)
        .withColumn("part", F.when(F.col("_pos") < F.col("_q"), F.lit("test")).otherwise(F.lit("train")))
        .select(*labelled.columns, "part")
    )


def class_costs(classes: list[str], rankings: DataFrame | None, season: str, scheme: str = "ranked") -> dict[str, float]:
    """Cost per present class: 1 for all (``equal``) or the saved ranking's weight (``ranked``).

    Fails when a present class has no ranking row for the season; unused ranking rows are ignored.
    """
    if scheme == "equal":
        return {c: 1.0 for c in classes}
    if scheme != "ranked":
        raise ValueError(f"unknown cost scheme {scheme!r}")
    rows = (
        rankings.filter(F.col("season") == F.lit(season))
        .filter(F.col("label").isin(classes))
        .select("label", "exp_weight")
        .dropDuplicates()
        .collect()
    )
    costs = {r["label"]: r["exp_weight"] for r in rows}
    missing = [c for c in classes if c not in costs]
    if missing:
        raise ValueError(f"no {season} ranking weight for class(es) {missing}")
    return {c: costs[c] for c in classes}


def class_weights(train_counts: dict[str, int], costs: dict[str, float]) -> dict[str, float]:
    """w(c) = cost(c) N / sum_j n(j) cost(j), so that sum_c w(c) n(c) = N."""
    n = sum(train_counts.values())
    denom = sum(k * costs[c] for c, k in train_counts.items())
    return {c: costs[c] * n / denom for c in train_counts}


@dataclass
class TanModel:
    """A fitted network: features in selection order, each one's parent, classes and the model row."""

    features: list[str]
    parents: dict[str, str | None]
    classes: list[str]
    weights: dict[str, float]
    counts: dict[str, int]
    cmi: list[tuple[str, str, float]] = field(default_factory=list)
    priors: DataFrame | None = None
    root_cpt: DataFrame | None = None
    child_cpts: DataFrame | None = None
    model: DataFrame | None = None
    width: int = 1

    @property
    def root(self) -> str:
        return next(f for f, p in self.parents.items() if p is None)


def bin_counts(train: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Class counts of every feature's bins (b = -1) and every feature pair's bin pairs (a < b).

    Built from one pass: equal rows are counted first, then each distinct row contributes its count
    to k singles and k(k-1)/2 pairs.
    """
    items = []
    for i, f in enumerate(features):
        items.append(F.struct(F.lit(i).alias("a"), F.lit(-1).alias("b"), F.col(f).alias("u"), F.lit(0).alias("v")))
    for i in range(len(features)):
        for j in range(i + 1, len(features)):
            items.append(
                F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(features[i]).alias("u"), F.col(features[j]).alias("v"))
            )
    return (
        train.groupBy(F.col(label).alias("label"), *features)
        .agg(F.count(F.lit(1)).alias("_same"))
        .select("label", "_same", F.inline(F.array(*items)))
        .groupBy("label", "a", "b", "u", "v")
        .agg(F.sum("_same").cast("double").alias("n"))
    )


def pairwise_cmi(pair: np.ndarray, weights: np.ndarray) -> float:
    """sum over classes of w(c) x MI(a; b | class c) in nats (no P(c) factor), from counts by class, bin of a and bin of b."""
    of_a, of_b = pair.sum(axis=2, keepdims=True), pair.sum(axis=1, keepdims=True)
    total = of_a.sum(axis=1, keepdims=True)
    seen = pair > 0
    ratio = np.divide(pair * total, of_a * of_b, out=np.ones_like(pair), where=seen)
    mi = np.divide(pair, total, out=np.zeros_like(pair), where=seen) * np.log(ratio)
    return float(weights @ mi.sum(axis=(1, 2)))


def max_spanning_tree(features: list[str], edges: list[tuple[int, int, float]], root: int = 0) -> dict[str, str | None]:
    """Parents of a maximum-weight spanning tree directed away from ``root``.

    Kruskal over (cmi desc, position of a, position of b); equal weights prefer the earlier pair.
    Zero-weight edges count, so the tree always spans all features.
    """
    parent = list(range(len(features)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    adj: dict[int, list[int]] = {i: [] for i in range(len(features))}
    for a, b, _w in sorted(edges, key=lambda e: (-round(e[2], TIE_DECIMALS), e[0], e[1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            adj[a].append(b)
            adj[b].append(a)
    parents: dict[str, str | None] = {features[root]: None}
    frontier = [root]
    while frontier:
        node = frontier.pop(0)
        for nxt in sorted(adj[node]):
            if features[nxt] not in parents:
                parents[features[nxt]] = features[node]
                frontier.append(nxt)
    return {f: parents[f] for f in features}


def fit_tan(train: DataFrame, features: list[str], costs: dict[str, float], label: str = "label", root: str | None = None) -> TanModel:
    """Fit structure, priors and CPTs on training rows whose features hold bin numbers."""
    # as small as the model, however many rows there are
    return fit_counts(written(bin_counts(train, features, label), "bin_counts"), features, costs, root)


def fit_counts(counts: DataFrame, features: list[str], costs: dict[str, float], root: str | None = None) -> TanModel:
    """Fit structure, priors and CPTs on what :func:`bin_counts` found.

    The counts have at most one row for each class and pair of bins of two features, whatever the
    number of training rows, so they are worked out on the driver.
    """
    spark, cells = counts.sparkSession, counts.toArrow()
    labels = cells["label"].to_pylist()
    classes = sorted(set(labels))
    place = {c: i for i, c in enumerate(classes)}
    c = np.array([place[label] for label in labels], int)
    a, b, u, v, n = (cells[name].to_numpy() for name in ("a", "b", "u", "v", "n"))
    k, width = len(features), 1 + int(max(u.max(initial=0), v.max(initial=0)))
    one, two = b < 0, b >= 0
    ones, pairs = np.zeros((k, len(classes), width)), np.zeros((k, k, len(classes), width, width))
    ones[a[one], c[one], u[one]] = n[one]
    pairs[a[two], b[two], c[two], u[two], v[two]] = n[two]
    pairs[b[two], a[two], c[two], v[two], u[two]] = n[two]
    class_n = ones[0].sum(axis=1)

    sizes = {label: int(class_n[i]) for label, i in place.items()}
    model = TanModel(features=list(features), parents={}, classes=classes, weights=class_weights(sizes, costs), counts=sizes, width=width)
    w = np.array([model.weights[label] for label in classes])
    edges = [(i, j, pairwise_cmi(pairs[i, j], w)) for i in range(k) for j in range(i + 1, k)]
    model.cmi = [(features[i], features[j], cmi) for i, j, cmi in edges]
    model.parents = max_spanning_tree(features, edges, features.index(root) if root else 0)

    prior = (w * class_n + 1) / (w @ class_n + len(classes))
    priors = [(label, i, float(prior[i])) for label, i in place.items()]
    model.priors = spark.createDataFrame(priors, "label string, class_no int, prior double")
    bins = [np.flatnonzero(own.any(axis=0)) for own in ones]
    log_cpt: list[list[float] | None] = [None] * (k * (width + 1) * width)
    root_rows, child_rows = [], []
    for f, (name, parent) in enumerate(model.parents.items()):
        if parent is None:
            above, joint, of_parent = np.array([ROOT_PARENT]), ones[f][:, None, bins[f]], class_n[:, None]
        else:
            g = features.index(parent)
            above, joint, of_parent = bins[g], pairs[g, f][:, bins[g]][:, :, bins[f]], ones[g][:, bins[g]]
        prob = (w[:, None, None] * joint + 1) / (w[:, None] * of_parent + len(bins[f]))[:, :, None]
        logs = np.log(prob)
        for i, parent_bin in enumerate(above.tolist()):
            for j, own_bin in enumerate(bins[f].tolist()):
                log_cpt[(f * (width + 1) + parent_bin + 1) * width + own_bin] = logs[:, i, j].tolist()
                for label, p, count in zip(classes, prob[:, i, j].tolist(), joint[:, i, j].tolist()):
                    row = (label, own_bin, int(count), p)
                    root_rows.append(row) if parent is None else child_rows.append((name, parent_bin, *row))
    model.root_cpt = spark.createDataFrame(root_rows, "label string, bin int, n long, prob double")
    if child_rows:
        model.child_cpts = spark.createDataFrame(child_rows, "feature string, parent_bin int, label string, bin int, n long, prob double")
    model.model = spark.createDataFrame([(np.log(prior).tolist(), 1, log_cpt)], "prior array<double>, _m int, cpt array<array<double>>")
    return model


def save_classifier(model: TanModel, cuts: dict[str, list[float]], path: str) -> None:
    """Write what scoring needs, the features' cut points included, as a one-row table that replaces an earlier one."""
    about = {"features": model.features, "parents": model.parents, "classes": model.classes, "width": model.width, "cuts": cuts}
    model.model.select("prior", "cpt", F.lit(json.dumps(about)).alias("about")).write.mode("overwrite").parquet(path)


def load_classifier(spark: SparkSession, path: str) -> tuple[TanModel, dict[str, list[float]]]:
    """(model, cut points) as :func:`save_classifier` wrote them; the model can score but has no probability tables."""
    saved = spark.read.parquet(path)
    about = json.loads(saved.first()["about"])
    cuts = about.pop("cuts")
    return TanModel(**about, weights={}, counts={}, model=collected(saved.select("prior", F.lit(1).alias("_m"), "cpt"))), cuts


def _scored(test: DataFrame, model: TanModel, on_unseen: str) -> DataFrame:
    """Adds ``_s``: each class's log prior + root + child log-probabilities, classes in byte order."""
    if on_unseen not in ("fail", "skip"):
        raise ValueError("on_unseen must be 'fail' or 'skip'")
    feats = model.features
    keys = []
    for i, f in enumerate(feats):
        p = model.parents[f]
        if p is None:
            keys.append(_cell(i, ROOT_PARENT, F.col(f), model.width))
        else:
            keys.append(_cell(i, F.col(p), F.col(f), model.width))
    k = len(model.classes)
    zeros = F.array_repeat(F.lit(0.0), k)
    staged = test.withColumn("_keys", F.array(*keys)).withColumn("_m", F.lit(1))
    joined = staged.join(F.broadcast(model.model), "_m")

    def lookup(key: Column) -> Column:
        return F.coalesce(F.get("cpt", key), zeros)

    scores = F.aggregate("_keys", F.col("prior"), lambda acc, key: F.zip_with(acc, lookup(key), lambda a, b: a + b))
    if on_unseen == "fail":
        unseen = F.exists("_keys", lambda key: F.get("cpt", key).isNull())
        failure = F.raise_error(F.lit("a test bin was not seen in training")).cast("array<double>")
        scores = F.when(unseen, failure).otherwise(scores)
    return joined.withColumn("_s", scores).drop("_keys", "_m", "prior", "cpt")


def _labels(model: TanModel) -> Column:
    return F.array(*[F.lit(c) for c in model.classes])


def tan_predict(test: DataFrame, model: TanModel, on_unseen: str = "fail", scores: str | None = None) -> DataFrame:
    """Adds ``prediction``: the class maximising log prior + root + child log-probabilities.

    With ``scores``, that column holds these sums for all classes of the model, in its order.

    Ties go to the first class in byte order. A bin (or parent bin) never seen in training fails
    the job, or with ``on_unseen='skip'`` drops only that factor; no row is ever dropped.
    """
    best = F.array_position("_s", F.array_max("_s"))
    scored = _scored(test, model, on_unseen).withColumn("prediction", F.get(_labels(model), best - 1))
    return scored.withColumnRenamed("_s", scores) if scores else scored.drop("_s")


def prediction_confidence(test: DataFrame, model: TanModel, on_unseen: str = "fail", margin: float = 0.1) -> DataFrame:
    """Adds ``prediction`` and ``runner_up`` with their posterior shares, and ``near_tie`` if these differ by less than ``margin``.

    The shares of all classes sum to 1. With a single class there is no runner-up, and its share is 0.
    """
    scored = _scored(test, model, on_unseen).withColumn("_top", F.array_max("_s"))
    total = F.aggregate("_s", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_top")))
    scored = scored.withColumn("_best", F.array_position("_s", F.col("_top"))).withColumn("share", F.lit(1.0) / total)
    others = F.transform("_s", lambda s, i: F.when(i != F.col("_best") - 1, s))
    scored = scored.withColumn("_others", others).withColumn("_next", F.array_max("_others"))
    second = F.coalesce(F.exp(F.col("_next") - F.col("_top")) * F.col("share"), F.lit(0.0))
    scored = scored.withColumns(
        {
            "prediction": F.get(_labels(model), F.col("_best") - 1),
            "runner_up": F.get(_labels(model), F.array_position("_others", F.col("_next")) - 1),
            "runner_up_share": second,
            "near_tie": F.col("share") - second < margin,
        }
    )
    return scored.drop("_s", "_top", "_best", "_others", "_next")

