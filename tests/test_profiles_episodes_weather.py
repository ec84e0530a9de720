"""Sensor profiles, coinciding episodes and weather matches against plain Python on made-up and given rows."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pandas as pd
import pytest

from faultlens.columns import KPIS
from faultlens.operators import profiles
from faultlens.operators.episodes import coinciding_modes, mode_episodes
from faultlens.operators.weather import weather_matched_excess

START = dt.datetime(2023, 7, 1)


def within_error(values, found):
    """Each quantile misses its share by a hundredth of the values at most."""
    values = sorted(values)
    assert (found["n"], found["low"], found["high"]) == (len(values), values[0], values[-1])
    line = [found["low"], *[found[name] for name in profiles.SHARES], found["high"]]
    assert line == sorted(line)
    for name, p in profiles.SHARES.items():
        smaller = sum(v < found[name] for v in values) / len(values)
        upto = sum(v <= found[name] for v in values) / len(values)
        assert smaller <= p + 0.01 and upto >= p - 0.01, (name, smaller, upto)


def test_profiles_stay_exact_enough_over_many_large_months(spark):
    rows = spark.range(600_000).selectExpr(
        "'a' AS scenario",
        "timestamp_ntz'2020-01-01 05:00:00' + make_ym_interval(0, CAST(id % 30 AS int)) AS Datetime",
        "CASE WHEN id % 1000 = 0 THEN double('NaN') ELSE pow(id % 30, 2) * 100 + (id * 7919) % 100003 / 50 END AS FCU_OAT",
    )
    months = profiles.monthly_summaries(rows, ["FCU_OAT"])
    assert months.count() == 30
    (found,) = profiles.merged_profiles(months).collect()
    within_error([r[0] for r in rows.select("FCU_OAT").collect() if not math.isnan(r[0])], found)


def test_episodes_end_at_pauses_changes_and_missing_modes(spark):
    minutes = [(0, "on"), (10, "on"), (25, "on"), (45, "on"), (60, None), (70, "on"), (70, "off"), (80, "off")]
    rows = [(1, "a", i, START + dt.timedelta(minutes=m), mode) for i, (m, mode) in enumerate(minutes)] + [(1, "a", 9, None, "on")]
    readings = spark.createDataFrame(rows, "run_id long, scenario string, seq long, Datetime timestamp_ntz, Operational_mode string")
    found = sorted((r["mode"], *[(r[c] - START).total_seconds() / 60 for c in ("start", "end")]) for r in mode_episodes(readings).collect())
    assert found == [("off", 70, 95), ("on", 0, 40), ("on", 45, 60), ("on", 70, 70)]


def test_coinciding_time_equals_all_pairs(spark):
    draw = random.Random(3)

    def some(scenario, n):
        starts = [START + dt.timedelta(minutes=7 * draw.randrange(900)) for _ in range(n)]
        lengths = [draw.choice([0, 7, 30, 600, 1440, 4000]) for _ in range(n)]
        return [(scenario, draw.choice("xyz"), s, s + dt.timedelta(minutes=m, microseconds=m)) for s, m in zip(starts, lengths)]

    faults, usual = some("a", 60) + some("b", 30), some("free", 70)
    expected = defaultdict(lambda: [0, 0.0])
    for scenario, mode, s, e in faults:
        for _, other, s2, e2 in usual:
            shared = (min(e, e2) - max(s, s2)).total_seconds()
            if shared > 0:
                expected[scenario, mode, other][0] += 1
                expected[scenario, mode, other][1] += shared / 3600
    shape = "scenario string, mode string, start timestamp_ntz, end timestamp_ntz"
    found = coinciding_modes(spark.createDataFrame(faults, shape), spark.createDataFrame(usual, shape)).collect()
    assert {tuple(r)[:3]: r["overlaps"] for r in found} == {k: n for k, (n, _) in expected.items()}
    assert all(math.isclose(r["hours"], expected[tuple(r)[:3]][1], rel_tol=1e-9) for r in found)


def test_weather_matches_are_the_nearest_days(spark):
    draw = random.Random(5)
    days = []
    for run in range(400):
        weather = None if run % 50 == 0 else draw.randrange(0, 200) / 10 + (30 if run % 40 == 1 else 0)
        kpis = [None if draw.random() < 0.1 else float(draw.randrange(100)) for _ in KPIS]
        days.append((run, START.date() + dt.timedelta(days=draw.randrange(20)), draw.choice(["FCU_FaultFree", "a", "b"]), weather, *kpis))
    usual = [d for d in days if d[2] == "FCU_FaultFree" and d[3] is not None]
    expected = {}
    for scenario in "ab":
        own, matched, excess = [d for d in days if d[2] == scenario], 0, [[] for _ in KPIS]
        for d in own:
            like = [u for u in usual if d[3] is not None and (u[1].weekday() >= 5) == (d[1].weekday() >= 5)]
            gap = lambda u: round(abs(u[3] - d[3]), 9)
            near = sorted((u for u in like if gap(u) <= 2), key=lambda u: (gap(u), u[1], u[0]))[:5]
            matched += bool(near)
            for i, values in enumerate(excess, 4):
                known = [u[i] for u in near if u[i] is not None]
                if known and d[i] is not None:
                    values.append(d[i] - sum(known) / len(known))
        expected[scenario] = [len(own), matched, *[sum(v) / len(v) for v in excess]]
    daily = spark.createDataFrame(days, "run_id long, day date, scenario string, weather double, " + ", ".join(f"{k} double" for k in KPIS))
    found = {r["scenario"]: list(r)[1:] for r in weather_matched_excess(daily).collect()}
    assert found.keys() == expected.keys()
    for scenario, values in expected.items():
        assert found[scenario] == pytest.approx(values, rel=1e-9)
        assert values[1] < values[0]
