"""Folds of whole runs, and smoothed diagnoses against trying every sequence."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from faultlens.operators import discretize
from faultlens.operators.smoothing import likeliest_sequence, smooth_runs
from faultlens.plans import validation


def by_trial(scores, penalty):
    """The best of all sequences; the first in order among equals."""
    rows, classes = scores.shape

    def value(way):
        return sum(scores[i][c] for i, c in enumerate(way)) - penalty * sum(a != b for a, b in zip(way, way[1:]))

    return max(itertools.product(range(classes), repeat=rows), key=lambda way: (value(way), [-c for c in way]))


def test_sequence_equals_the_best_of_all():
    draw = np.random.default_rng(2)
    for _ in range(200):
        scores = draw.integers(-6, 1, size=(draw.integers(1, 6), draw.integers(1, 4))).astype(float)
        for penalty in (0.0, 2.0, 5.0):
            assert tuple(likeliest_sequence(scores, penalty)) == by_trial(scores, penalty)


def test_without_penalty_every_row_keeps_its_own_class():
    scores = np.random.default_rng(3).normal(-1e6, 1e-3, size=(3000, 34))
    assert (likeliest_sequence(scores, 0.0) == scores.argmax(axis=1)).all()


def test_runs_are_smoothed_apart(spark):
    rows = [(1, i, [0.0, -1.0] if i != 2 else [-1.0, 0.0], ["a", "b"]) for i in range(5)]
    rows += [(2, 0, [-1.0, 0.0], ["a", "c"]), (3, 0, None, None)]
    data = spark.createDataFrame(rows, "run_id long, seq long, scores array<double>, classes array<string>")
    found = {(r.run_id, r.seq): r.smoothed for r in smooth_runs(data, 5.0).collect()}
    assert found == {**{(1, i): "a" for i in range(5)}, (2, 0): "c", (3, 0): None}


def test_folds_hold_whole_runs_of_balanced_size(spark):
    draw = random.Random(6)
    sizes = {i: draw.choice([1, 5, 40, 200]) for i in range(43)}
    rows = spark.createDataFrame([(i,) for i, n in sizes.items() for _ in range(n)], "run_id long")
    dealt = [tuple(r) for r in validation.deal_runs(rows).collect()]
    folds = {k: sum(sizes[i] for i, fold in dealt if fold == k) for k in range(1, 6)}
    assert sorted(i for i, _ in dealt) == sorted(sizes)
    assert max(folds.values()) - min(folds.values()) <= max(sizes.values())
    assert sorted(dealt) == sorted(map(tuple, validation.deal_runs(rows.repartition(3)).collect()))


def test_one_sort_samples_the_values_without_each_fold(spark):
    draw = random.Random(8)
    data = [(draw.choice("ab"), float(draw.randint(0, 20)), i % 7, i, draw.randint(1, 3), "x") for i in range(400)]
    values = spark.createDataFrame(data, "feature string, value double, run_id long, seq long, fold int, label string")
    found = discretize.stride_samples_without(values, 3, "fold", 4)
    expected = []
    for k in (1, 2, 3):
        part = discretize.stride_sample(values.filter(F.col("fold") != k).drop("fold"), 4)
        expected += [(f"{k}/{r.feature}", r.value, r.run_id, r.seq, r.label) for r in part.collect()]
    assert sorted(map(tuple, found.select("feature", "value", "run_id", "seq", "label").collect())) == sorted(expected)


def test_jobs_judge_every_labelled_row(spark, small_dir, monkeypatch):
    diagnosed = validation.diagnosed_folds(spark, small_dir)
    monkeypatch.setattr(validation, "diagnosed_folds", lambda *args: diagnosed)
    runs = validation.grouped_cross_validation(spark, small_dir).collect()
    assert len({(r.season, r.run_id) for r in runs}) == len(runs) and all(1 <= r.fold <= 5 and 0 <= r.hits <= r.rows for r in runs)
    smoothed = validation.smoothed_diagnosis(spark, small_dir).orderBy("season", "run_id", "seq").collect()
    assert len(smoothed) == sum(r.rows for r in runs)

    def changes(column):
        pairs = zip(smoothed, smoothed[1:])
        return sum((a.season, a.run_id) == (b.season, b.run_id) and a[column] != b[column] for a, b in pairs)

    assert changes("smoothed") < changes("prediction")
