"""Preparation steps on small hand-built runs: latches, modes, slopes, transitions, resampling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultlens.columns import SENSORS
from faultlens.functions.timeparse import parse_time_column
from faultlens.operators import prepare

T0 = dt.datetime(2023, 1, 2, 0, 0)  # a Monday


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def readings(spark, rows):
    """rows: dicts with run_id, seq, ts and any sensor values (others NULL)."""
    cols = ["run_id", "scenario", "seq", "ts", *SENSORS]
    data = [tuple(r.get(c, "FCU_FaultFree" if c == "scenario" else None) for c in cols) for r in rows]
    schema = "run_id long, scenario string, seq long, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in SENSORS)
    return spark.createDataFrame(data, schema)


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("run_id", "seq").collect()]


def test_cooling_latch_sets_holds_and_resets(spark):
    # cooling setpoint 75 degF, band 1: set above 76, reset below 74, hold in between and at 76 exactly
    rooms = [75.0, 76.5, 76.0, 75.0, 73.9, 76.0, 77.0, None, 75.0]
    rows = [dict(run_id=1, seq=i, ts=at(15 * i), RM_TEMP=r, RMCLGSPT=75.0, RMHTGSPT=60.0) for i, r in enumerate(rooms)]
    out = prepare.control_latches(readings(spark, rows))
    assert [r[0] for r in by_seq(out, "Cooling_state")] == [0, 1, 1, 1, 0, 0, 1, 0, 0]


def test_heating_latch_and_missing_setpoint(spark):
    # heating setpoint 68 degF: set below 67, reset above 69; a missing setpoint resets
    rooms = [68.0, 66.0, 68.5, 69.5, 66.0, 66.0]
    hsp = [68.0, 68.0, 68.0, 68.0, 68.0, None]
    rows = [dict(run_id=1, seq=i, ts=at(15 * i), RM_TEMP=r, RMCLGSPT=80.0, RMHTGSPT=h) for i, (r, h) in enumerate(zip(rooms, hsp))]
    out = prepare.control_latches(readings(spark, rows))
    assert [r[0] for r in by_seq(out, "Heating_state")] == [0, 1, 1, 0, 1, 0]


def test_latch_follows_time_not_delivery_order(spark):
    # the late row (seq 2) is earliest in time; latches run in time order per run
    rows = [
        dict(run_id=1, seq=0, ts=at(15), RM_TEMP=77.0, RMCLGSPT=75.0, RMHTGSPT=60.0),
        dict(run_id=1, seq=1, ts=at(30), RM_TEMP=75.0, RMCLGSPT=75.0, RMHTGSPT=60.0),
        dict(run_id=1, seq=2, ts=at(0), RM_TEMP=73.0, RMCLGSPT=75.0, RMHTGSPT=60.0),
        dict(run_id=2, seq=0, ts=at(0), RM_TEMP=75.0, RMCLGSPT=75.0, RMHTGSPT=60.0),
    ]
    out = prepare.control_latches(readings(spark, rows))
    assert by_seq(out, "run_id", "seq", "Cooling_state") == [(1, 0, 1), (1, 1, 1), (1, 2, 0), (2, 0, 0)]


def test_state_on_off(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (None,), (float("nan"),), (1.0,)], "Cooling_state double")
    df = df.withColumn("Heating_state", F.col("Cooling_state"))
    assert [r[0] for r in prepare.state_on_off(df).collect()] == ["Off", "On", "Off", "Off", "On"]
    with pytest.raises(ValueError):
        prepare.state_on_off(df.drop("Heating_state"))


def test_operational_modes(spark):
    rows = [
        (0.5, "On", "On"),
        (1.0, "On", "Off"),
        (1.5, "Off", "On"),
        (1.9, "Off", "Off"),
        (1.0, "On", "On"),
        (2.0, "On", "Off"),
        (2.0, "Off", "On"),
        (2.0, "Off", "Off"),
        (2.0, "On", "On"),
        (2.5, "On", "Off"),
        (None, "On", "Off"),
    ]
    df = spark.createDataFrame(rows, "fcu_mode double, Cooling_state string, Heating_state string")
    got = [r["Operational_mode"] for r in prepare.operational_mode(df).collect()]
    assert got == [
        "Shutdown mode",
        "Cooling mode",
        "Heating mode",
        "Off mode",
        "Simultaneous cc/hc",
        "Setback cooling mode",
        "Setback heating mode",
        "Setback off mode",
        "Setback simultaneous cc/hc",
        None,
        None,
    ]


def test_slopes_interior_ends_and_one_row_run(spark):
    cmds = [0.0, 0.1, 0.5, 0.5]
    rows = [dict(run_id=1, seq=i, ts=at(15 * i), FCU_CVLV_DM=c, FCU_HVLV_DM=0.0, FCU_DMPR_DM=0.0) for i, c in enumerate(cmds)]
    rows.append(dict(run_id=2, seq=0, ts=at(0), FCU_CVLV_DM=0.3, FCU_HVLV_DM=0.0, FCU_DMPR_DM=0.0))
    out = prepare.steady_flags(readings(spark, rows), cutoff=0.1)
    got = by_seq(out, "slope_cooling", "slope")
    expected = [(0.1, "steady"), (0.25, "transient"), (0.2, "transient"), (0.0, "steady"), (None, "steady")]
    for (g, gflag), (e, eflag) in zip(got, expected):
        assert gflag == eflag
        assert (g is None and e is None) or abs(g - e) < 1e-12


def test_drop_transitions_compares_with_dropped_rows_and_null_mode(spark):
    modes = ["Off mode", "Cooling mode", "Cooling mode", None, "Cooling mode", "Cooling mode"]
    rows = [(1, i, at(15 * i), m) for i, m in enumerate(modes)]
    df = spark.createDataFrame(rows, "run_id long, seq long, Datetime timestamp_ntz, Operational_mode string")
    kept = sorted(r["seq"] for r in prepare.drop_transitions(df).collect())
    assert kept == [0, 2, 5]


def test_drop_transitions_keeps_the_place_of_a_row_without_time(spark):
    # by time the third row would stand last and the fifth first
    times = [at(0), at(15), None, at(45), at(-60)]
    modes = ["Off mode", "Cooling mode", "Cooling mode", "Cooling mode", "Off mode"]
    df = spark.createDataFrame([(1, i, t, m) for i, (t, m) in enumerate(zip(times, modes))], "run_id long, seq long, Datetime timestamp_ntz, Operational_mode string")
    assert sorted(r["seq"] for r in prepare.drop_transitions(df).collect()) == [0, 2, 3]


def test_filter_operating_null_rules(spark):
    rows = [
        (0, "steady", 5.0, "Cooling mode"),
        (1, "transient", 5.0, "Cooling mode"),
        (2, None, 5.0, None),
        (3, "steady", None, "Cooling mode"),
        (4, "steady", 0.1, "Cooling mode"),
        (5, "steady", 5.0, "Shutdown mode"),
    ]
    df = spark.createDataFrame(rows, "seq long, slope string, FCU_WAT double, Operational_mode string")
    assert sorted(r["seq"] for r in prepare.filter_operating(df).collect()) == [0, 2]


def test_resample_fills_gaps_and_counts_late_rows(spark):
    rows = [
        dict(run_id=1, seq=0, ts=at(0), RM_TEMP=70.0),
        dict(run_id=1, seq=1, ts=at(5), RM_TEMP=72.0),
        dict(run_id=1, seq=2, ts=at(50), RM_TEMP=80.0),
        dict(run_id=1, seq=3, ts=at(10), RM_TEMP=74.0),  # late, still in the first bucket
    ]
    out = prepare.resample_mean(readings(spark, rows), columns=("RM_TEMP",))
    got = [(r["bucket_start"], r["RM_TEMP"]) for r in out.orderBy("bucket_start").collect()]
    assert got == [(at(0), 72.0), (at(15), None), (at(30), None), (at(45), 80.0)]


def test_calendar_parts_weekday_monday_zero(spark):
    df = spark.createDataFrame([(at(0),), (at(60 * 24 * 6 + 61),), (None,)], "ts timestamp_ntz")
    got = [tuple(r) for r in prepare.calendar_parts(df).select("Year", "Month", "Day", "Hour", "DayOfWeek").collect()]
    assert got == [(2023, 1, 2, 0, 0), (2023, 1, 8, 1, 6), (None, None, None, None, None)]


def test_time_parsing_accepts_two_layouts_only(spark):
    texts = ["2023-01-02 03:04:05", " 2023-01-02T03:04:05 ", "2023-02-30 00:00:00", "n/a", "#VALUE!", "", None, "2023-01-02"]
    df = spark.createDataFrame([(t,) for t in texts], "Datetime string")
    got = [r[0] for r in df.select(parse_time_column("Datetime")).collect()]
    assert got == [dt.datetime(2023, 1, 2, 3, 4, 5), dt.datetime(2023, 1, 2, 3, 4, 5), None, None, None, None, None, None]


def test_units_and_coil_power(spark):
    row = {c: None for c in SENSORS}
    row.update(RM_TEMP=212.0, FCU_CLG_GPM=10.0, FCU_DA_CFM=100.0, FCU_SPD=2.0, FCU_CLG_EWT=32.0, FCU_CLG_RWT=50.0)
    row.update(FCU_HTG_GPM=None, FCU_HTG_EWT=100.0, FCU_HTG_RWT=90.0)
    df = readings(spark, [dict(run_id=1, seq=0, ts=at(0), **row)])
    out = prepare.coil_power(prepare.convert_units(df)).first()
    assert out["RM_TEMP"] == pytest.approx(100.0)
    assert out["FCU_CLG_GPM"] == pytest.approx(0.63)
    assert out["FCU_DA_CFM"] == pytest.approx(169.90107955)
    assert out["FCU_SPD"] == pytest.approx(120.0)
    assert out["P_cooling"] == pytest.approx(0.63 * 4186 * 10.0)
    assert out["P_heating"] is None


def test_impute_mean_per_run(spark):
    rows = [
        dict(run_id=1, seq=0, ts=at(0), RM_TEMP=70.0),
        dict(run_id=1, seq=1, ts=at(15), RM_TEMP=None),
        dict(run_id=1, seq=2, ts=at(30), RM_TEMP=74.0),
        dict(run_id=2, seq=0, ts=at(0), RM_TEMP=None),
    ]
    out = prepare.impute_mean(readings(spark, rows), columns=("RM_TEMP",))
    assert by_seq(out, "RM_TEMP") == [(70.0,), (72.0,), (74.0,), (None,)]


def test_latches_resumed_from_carried_state_match_the_whole_run(spark):
    # cooling sets, holds, resets and sets again; heating sets and is reset by a missing room value
    rooms = [75.0, 76.5, 75.0, 73.9, 75.0, 76.2, 66.0, None, 67.5, 75.0]
    rows = [dict(run_id=1, seq=i, ts=at(15 * i), RM_TEMP=r, RMCLGSPT=75.0, RMHTGSPT=68.0) for i, r in enumerate(rooms)]
    rows += [dict(run_id=2, seq=i, ts=at(15 * i), RM_TEMP=r, RMCLGSPT=75.0, RMHTGSPT=68.0) for i, r in enumerate([66.0, 68.0])]
    df = readings(spark, rows)
    whole = by_seq(prepare.control_latches(df), "run_id", "seq", "Cooling_state", "Heating_state")
    for cut in range(0, len(rooms) + 1):
        head = df.filter((df.run_id == 1) & (df.seq < cut))
        tail = df.filter((df.run_id == 2) | (df.seq >= cut))
        carry = prepare.latch_carry(head)
        resumed = by_seq(prepare.control_latches(tail, initial=carry), "run_id", "seq", "Cooling_state", "Heating_state")
        assert resumed == [r for r in whole if r[0] == 2 or r[1] >= cut], cut
