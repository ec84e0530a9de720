"""Calibrated confidences and drift of features, against plain Python."""

import math
import os
import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from faultlens.columns import FEATURES, SEASON_MONTHS
from faultlens.operators.calibration import apply_steps, fit_steps
from faultlens.operators.drift import bin_shift
from faultlens.plans import upkeep, validation
from tests.brute import binned


def rising_fit(pairs):
    """{share: confidence} of (share, hit) pairs: neighbours are pooled until no value is below the one before."""
    groups = defaultdict(list)
    for share, hit in pairs:
        groups[share].append(float(hit))
    blocks = []
    for share in sorted(groups):
        blocks.append([[share], groups[share]])
        while len(blocks) > 1 and sum(blocks[-2][1]) / len(blocks[-2][1]) >= sum(blocks[-1][1]) / len(blocks[-1][1]):
            shares, hits = blocks.pop()
            blocks[-1][0] += shares
            blocks[-1][1] += hits
    return {share: sum(hits) / len(hits) for shares, hits in blocks for share in shares}


def expected(fitted, share):
    known = sorted(fitted)
    return fitted[known[max(0, bisect_right(known, share) - 1)]]


@pytest.mark.parametrize("n", [1, 2, 7, 400])
def test_confidences_equal_pooling_neighbours(spark, n):
    draw = random.Random(n)
    pairs = [(s, draw.random() < s) for s in (draw.randint(1, 60) / 60 for _ in range(n))]
    steps = fit_steps(spark.createDataFrame(pairs, "share double, hit boolean").repartition(5))
    fitted = rising_fit(pairs)
    asked = spark.createDataFrame([(i / 97,) for i in range(98)] + [(s,) for s in fitted], "share double")
    for r in apply_steps(asked, steps).collect():
        assert r.calibrated == pytest.approx(expected(fitted, r.share), abs=1e-9)


def test_no_rows_give_no_confidence(spark):
    none = spark.createDataFrame([], "share double, hit boolean")
    assert fit_steps(none) == []
    assert apply_steps(spark.createDataFrame([(0.5,)], "share double"), []).first().calibrated is None


def test_job_calibrates_each_season_by_half_of_its_rows(spark, small_dir):
    rows = validation.calibrated_confidence(spark, small_dir).collect()
    assert len({(r.run_id, r.seq) for r in rows}) == len(rows)
    assert {r.season for r in rows} == {"winter", "summer"}
    for season in ("winter", "summer"):
        own = [r for r in rows if r.season == season]
        fit = [r for r in own if r.part == "fit"]
        assert len(fit) == (len(own) + 1) // 2
        fitted = rising_fit((r.share, r.hit) for r in fit)
        assert all(r.calibrated == pytest.approx(expected(fitted, r.share), abs=1e-6) for r in own)


def shift(known, new, cuts):
    """The drift between two lists of values."""
    bins = range(1, len(cuts) + 3)
    p, q = (Counter(binned(v, cuts) for v in side) for side in (known, new))
    shares = [((p[b] + 1) / (len(known) + len(bins)), (q[b] + 1) / (len(new) + len(bins))) for b in bins]
    return sum((b - a) * math.log(b / a) for a, b in shares) if known and new else None


def test_drift_equals_comparing_bins(spark):
    draw = random.Random(4)
    side = lambda mean: [(draw.choice([1, 7, 4, None]), draw.choice([None, float("nan"), *[draw.gauss(mean, 1)] * 8]), 1.0) for _ in range(300)]
    known, new = side(0.0), side(0.7)
    cuts = {"winter": {"x": [1.5, -0.5, 0.2], "y": []}, "summer": {"x": [0.0], "y": [1.0]}, "other": {"x": [0.0], "y": []}}
    months = {"winter": (1, 2), "summer": (7,), "other": (10,)}
    shape = "Month int, x double, y double"
    found = bin_shift(spark.createDataFrame(known, shape), spark.createDataFrame(new, shape), cuts, months).collect()
    assert len(found) == 6
    for r in found:
        column = 1 if r.feature == "x" else 2
        a, b = ([row[column] for row in rows if row[0] in months[r.season]] for rows in (known, new))
        assert (r.known_rows, r.new_rows) == (len(a), len(b))
        assert r.drift == (None if r.season == "other" else pytest.approx(shift(a, b, cuts[r.season][r.feature])))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_job_covers_every_feature(spark, data_root, folder):
    found = upkeep.telemetry_drift(spark, os.path.join(data_root, folder)).collect()
    assert {(r.season, r.feature) for r in found} == {(s, f) for s in SEASON_MONTHS for f in FEATURES} and len(found) == 38
    assert all(r.known_rows > 0 and r.new_rows > 0 and r.drift >= 0 for r in found)
