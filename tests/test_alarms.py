"""Alarms along runs, by a plain walk and through a stream with late readings."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

from faultlens.columns import SENSORS
from faultlens.operators import alarms, discretize, tan
from faultlens.sources.tables import RAW_SCHEMA
from faultlens.streaming import jobs

START = dt.datetime(2023, 1, 5)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def by_walking(readings):
    """readings: (run, seq, ts, prediction) -> all alarms, following each run reading by reading."""
    runs = defaultdict(list)
    for run, seq, ts, prediction in readings:
        runs[run].append((ts, seq, prediction))
    now, out = max(ts for _, _, ts, _ in readings), []
    hour = dt.timedelta(minutes=60)
    for run, rows in runs.items():
        rows.sort(key=lambda r: r[:2])
        for (ts, seq, _), after in zip(rows, [*rows[1:], None]):
            if (after[0] if after else now) - ts > hour:
                out.append((run, "silent", seq, ts, after[0] if after else None, None))
        classed, stretch = [r for r in rows if r[2] is not None], []
        for i, row in enumerate([*classed, None]):
            recent = classed[i - 7 : i + 1] if row and i >= 7 else []
            if sum(r[2] != "Normal" for r in recent) > 4:
                stretch.append(row)
            elif stretch:
                faults = Counter(r[2] for r in stretch if r[2] != "Normal")
                top = min(faults, key=lambda f: (-faults[f], f)) if faults else None
                out.append((run, "faulty", stretch[0][1], stretch[0][0], stretch[-1][0], top))
                stretch = []
    return sorted(out, key=str)


def test_alarms_equal_a_walk_along_each_run(spark):
    draw, rows = random.Random(8), []
    for run in range(12):
        minute, kind = draw.randint(0, 300), "Normal"
        for seq in range(draw.choice([1, 7, 8, 120])):
            minute += draw.choice([0, 15, 15, 15, 60, 75])
            kind = draw.choice([kind, kind, kind, kind, "Normal", "b", "a", None])
            rows.append((run, seq, at(minute), kind))
    data = spark.createDataFrame(rows, "run_id long, seq long, ts timestamp_ntz, prediction string")
    found = sorted(map(tuple, alarms.raised(alarms.run_states(data)).collect()), key=str)
    assert found == by_walking(rows) and {a[1] for a in found} == {"silent", "faulty"}


def test_late_readings_withdraw_alarms(spark, tmp_path):
    """A classifier that knows hot rooms as faulty follows a stream that is stopped and taken up again."""
    learned = spark.createDataFrame([(i, "Normal" if i % 2 else "FCU_Hot", 20.0 if i % 2 else 30.0) for i in range(40)], "run_id long, label string, RM_TEMP double")
    cuts = {"RM_TEMP": [25.0]}
    model = tan.fit_tan(discretize.bin_by_cuts(learned, cuts, ["RM_TEMP"]), ["RM_TEMP"], {"Normal": 1.0, "FCU_Hot": 1.0})
    tan.save_classifier(model, cuts, str(tmp_path / "winter"))
    models = {"winter": str(tmp_path / "winter")}
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def deliver(readings):
        fan, room = SENSORS.index("FCU_WAT"), SENSORS.index("RM_TEMP")
        rows = [(1, "FCU_Run", seq, str(at(minute)), *(hot if i == room else 5.0 if i == fan else 50.0 for i in range(len(SENSORS)))) for seq, minute, hot in readings]
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{source}/fcu_raw_readings.parquet")
        jobs.ingest_stream(spark, source, out)
        jobs.alarm_stream(spark, out, models)
        states = jobs.latest(spark, f"{out}/alarms", ["run_id"])
        return sorted((a.kind, a.seq, a.start, a.end, a.top_fault) for a in alarms.raised(states).collect())

    hot, fine = 95.0, 68.0
    assert deliver([(i, 15 * i, hot) for i in range(8)] + [(20, 300, fine)]) == [
        ("faulty", 7, at(105), at(300), "FCU_Hot"), ("silent", 7, at(105), at(300), None),
    ]
    # what was missing arrives late: no silence, and the faulty stretch ends sooner
    late = [(i, 15 * i, fine) for i in range(8, 20)]
    assert deliver(late) == [("faulty", 7, at(105), at(150), "FCU_Hot")]
    assert deliver(late[:2]) == [("faulty", 7, at(105), at(150), "FCU_Hot")]
