"""Sequence steps spread over balanced slices give the same rows as plain windows, and empty buckets fill gaps."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from faultlens.columns import SENSORS
from faultlens.operators import prepare
from faultlens.operators.ordered import along_groups, positions, within_groups
from faultlens.sources import tables


def _norm(x):
    return round(x, 9) if isinstance(x, float) else x


def rows_of(df, cols):
    return sorted(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


def test_along_groups_matches_windows_for_any_slice_count(spark):
    rnd = random.Random(7)
    data = []
    # group 1 holds most rows; keys and values have NULLs, as the telemetry does
    for g, n in [(1, 300), (2, 3), (3, 1), (4, 40), (5, 2)]:
        for s in range(n):
            t = None if rnd.random() < 0.05 else rnd.randint(0, 500)
            v = None if rnd.random() < 0.3 else rnd.random()
            ev = rnd.choice([None, None, None, 0, 1])
            data.append((g, s, t, v, ev))
    df = spark.createDataFrame(data, "g long, seq long, t long, v double, ev int").withColumn("tm", F.col("t").isNull())
    steps = dict(
        prev=("v", "ev"),
        following=("v",),
        carry={"c": F.col("ev")},
        prior_max={"m": F.col("v")},
        running_sum={"s": F.col("ev")},
        edges=True,
    )
    cols = ["g", "seq", "prev_v", "prev_ev", "next_v", "c", "m", "s", "_is_first", "_is_last"]
    expected = rows_of(within_groups(df, "g", ["tm", "t", "seq"], **steps), cols)
    for n in (2, 5, 16, 64):
        got = rows_of(along_groups(df, "g", ["tm", "t", "seq"], slices=n, **steps), cols)
        assert got == expected, n


def test_positions_over_two_group_columns(spark):
    data = [(a, b, k) for a in range(3) for b in range(2) for k in range(50 if (a, b) == (0, 0) else 4)]
    df = spark.createDataFrame(data, "a int, b int, k int")
    got = rows_of(positions(df, ["a", "b"], ["k"], "pos", slices=6), ["a", "b", "k", "pos"])
    assert got == sorted((a, b, k, k) for a, b, k in data)


def test_buckets_over_several_days_have_no_gap(spark):
    start = dt.datetime(2020, 2, 28, 23, 30)
    times = [start, start + dt.timedelta(minutes=15), start + dt.timedelta(days=3, minutes=45)]
    far = [dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)]
    rows = [(1, "a", t, 1.0) for t in times] + [(2, "b", t, 2.0) for t in far] + [(3, None, start, None)]
    df = spark.createDataFrame(rows, "run_id long, scenario string, ts timestamp_ntz, v double")
    got = prepare.resample_mean(df, columns=("v",), keep=("scenario",)).collect()
    for run, scenario, lo, hi, filled in [(1, "a", times[0], times[2], 3), (2, "b", *far, 2), (3, None, start, start, 0)]:
        own = sorted((r for r in got if r.run_id == run), key=lambda r: r.bucket_start)
        assert [r.bucket_start for r in own] == [lo + i * dt.timedelta(minutes=15) for i in range((hi - lo) // dt.timedelta(minutes=15) + 1)]
        assert {r.scenario for r in own} == {scenario} and sum(r.v is not None for r in own) == filled


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_prepared_runs_are_whole_and_read_once(spark, data_root, name):
    valid, _ = prepare.ingest(tables.raw_readings(spark, os.path.join(data_root, name)), whole_runs=True)
    series = prepare.prepare_raw(valid)
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1
    # imputed values averaged per bucket, straight from the rows
    rows = valid.toPandas()
    rows["RM_TEMP"] = rows["RM_TEMP"].fillna(rows.groupby("run_id")["RM_TEMP"].transform("mean"))
    means = rows.groupby(["run_id", rows["ts"].dt.floor("15min")])["RM_TEMP"].mean()
    got = series.select("run_id", "seq", "Datetime", "RM_TEMP", F.coalesce(*SENSORS).isNull().alias("empty")).toPandas()
    for run, own in got.sort_values("Datetime").groupby("run_id"):
        assert list(own["seq"]) == list(range(len(own)))
        assert (own["Datetime"].diff().dropna() == dt.timedelta(minutes=15)).all()
        expected = (means[run].reindex(own["Datetime"]) - 32) * 5 / 9
        assert (own["RM_TEMP"].isna().to_numpy() == expected.isna().to_numpy()).all()
        assert own["RM_TEMP"].to_numpy() == pytest.approx(expected.to_numpy(), nan_ok=True)
