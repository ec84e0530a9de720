"""Stream ingest across a stop and restart, and keyed batch merges, against batch results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from faultlens.columns import SENSORS
from faultlens.operators import merge, prepare
from faultlens.sources.tables import RAW_SCHEMA
from faultlens.streaming import jobs
from faultlens.streaming.common import append_new, stored_rows


def raw_rows(run_id, seqs, time_of=None):
    out = []
    for s in seqs:
        text = time_of(s) if time_of else f"2023-01-02 {s // 4:02d}:{15 * (s % 4):02d}:00"
        values = [float(s + i) for i in range(len(SENSORS))]
        values[1] = float("nan") if s % 5 == 0 else values[1]
        out.append((run_id, "FCU_FaultFree", s, text, *values))
    return out


def append(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/fcu_raw_readings.parquet")


def collected(df):
    return sorted(tuple(None if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_stream_ingest_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append(spark, src, raw_rows(1, range(0, 6)))
    append(spark, src, raw_rows(2, range(0, 4)) + raw_rows(1, [3]))  # a repeat of run 1, seq 3 in a later file
    jobs.ingest_stream(spark, src, out, max_files=1)
    first = jobs.ingested_readings(spark, out).count()
    assert first == 10

    # rows arriving after the restart: repeats, a late row, unreadable times
    bad = {7: "n/a", 8: "#VALUE!", 9: "2023-02-30 00:00:00"}
    late = raw_rows(1, [6], lambda s: "2023-01-01T23:00:00")
    append(spark, src, raw_rows(1, [7, 8, 9], lambda s: bad[s]) + late + raw_rows(2, [0, 1]))
    jobs.ingest_stream(spark, src, out, max_files=1)
    jobs.ingest_stream(spark, src, out, max_files=1)  # nothing new: no change

    streamed = jobs.ingested_readings(spark, out)
    valid, quarantine = prepare.ingest(spark.read.schema(RAW_SCHEMA).parquet(f"{src}/fcu_raw_readings.parquet"))
    assert collected(streamed) == collected(valid.select(*jobs.INGEST_COLUMNS))
    assert streamed.count() == 11
    q = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r["seq"] for r in q.collect()) == [7, 8, 9] == sorted(r["seq"] for r in quarantine.collect())


@pytest.mark.parametrize("rereadable", [False, True])
def test_rows_are_stored_once_each_also_without_keys(spark, tmp_path, rereadable):
    schema, table = "run_id long, scenario string, seq long, v double", str(tmp_path / "rows")
    first = [(1, "a", 0, 1.0), (1, "a", 0, 1.0), (1, "b", 0, 2.0), (1, None, 1, None), (None, "a", 3, 4.0), (None, "a", 3, 4.0), (2, "a", None, 5.0)]
    later = [(1, "c", 0, 9.0), (None, "a", 3, 4.0), (2, "a", None, 5.0), (None, None, None, 6.0), (None, None, None, 6.0), (2, "a", 0, 7.0)]
    for batch_id, rows in ((0, first), (1, later), (1, later), (2, [])):
        added = append_new(spark.createDataFrame(rows, schema), table, batch_id, rereadable)
        expected = {0: set(first), 1: {later[3], later[5]}, 2: set()}[batch_id]
        assert sorted(map(tuple, added.collect()), key=str) == sorted(expected, key=str)
    stored = stored_rows(spark, table, added.schema).select(*added.columns)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted({*first, later[3], later[5]}, key=str)


def test_rows_to_store_are_shuffled_and_sorted_once(spark, capsys):
    rows = spark.range(1000).selectExpr("cast(id % 4 as int) part", "id % 20 run_id", "id % 500 seq", "'a' scenario", "1.0d v")
    once = prepare.distinct_by_run(rows, ("part", "run_id", "seq"), tasks=3, ranges=True)
    assert once.count() == 500
    once.sortWithinPartitions("part").explain()  # the order in which rows are written to a folder for each part
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_merge_is_idempotent_and_latest_wins(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/merged"
    schema = "run_id long, seq long, v double"
    b0 = spark.createDataFrame([(1, 0, 1.0), (1, 1, 1.0), (1, 1, 1.0)], schema)
    b1 = spark.createDataFrame([(1, 1, 2.0), (2, 0, 2.0)], schema)
    merge.apply_batch(b0, table, 0)
    merge.apply_batch(b1, table, 1)
    merge.apply_batch(b1, table, 1)  # a rerun of the same batch
    got = sorted(tuple(r) for r in merge.read_merged(spark, table).select("run_id", "seq", "v").collect())
    assert got == [(1, 0, 1.0), (1, 1, 2.0), (2, 0, 2.0)]


def test_ingest_turns_nan_into_null_and_drops_repeats(spark):
    rows = raw_rows(1, [0, 1, 1]) + raw_rows(1, [2], lambda s: " 2023-01-02T00:30:00 ")
    valid, quarantine = prepare.ingest(spark.createDataFrame(rows, RAW_SCHEMA))
    got = valid.orderBy("seq").collect()
    assert [r["seq"] for r in got] == [0, 1, 2]
    assert got[0]["RM_TEMP"] is None and got[1]["RM_TEMP"] == 2.0
    assert got[2]["ts"] == dt.datetime(2023, 1, 2, 0, 30)
    assert quarantine.count() == 0


def sensor_row(run_id, seq, text, room, csp=75.0, hsp=68.0):
    values = {"RM_TEMP": room, "RMCLGSPT": csp, "RMHTGSPT": hsp}
    return (run_id, "FCU_FaultFree", seq, text, *[values.get(c) for c in SENSORS])


def test_stream_control_state_restates_rows_after_a_late_row(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = lambda m: f"2023-01-02 {m // 60:02d}:{m % 60:02d}:00"
    # run 1: cooling sets at 15 min and holds; run 2: heating sets and resets
    first = [sensor_row(1, s, at(15 * s), r) for s, r in enumerate([75.0, 77.0, 75.0, 75.5, 75.0, 77.0])]
    first += [sensor_row(2, s, at(15 * s), r) for s, r in enumerate([66.0, 68.0, 70.0])]
    append(spark, src, first)
    jobs.ingest_stream(spark, src, out)
    jobs.control_state_stream(spark, out)
    # a late row of run 1 at 20 min resets cooling, so the rows at 30 to 60 min turn Off;
    # run 2 gains a later row and run 3 is new
    later = [sensor_row(1, 6, at(20), 73.0), sensor_row(2, 3, at(45), 66.5), sensor_row(3, 0, at(0), 80.0)]
    append(spark, src, later)
    jobs.ingest_stream(spark, src, out)
    jobs.control_state_stream(spark, out)

    streamed = jobs.latest(spark, f"{out}/states", ["run_id", "seq"])
    batch = prepare.control_state(jobs.ingested_readings(spark, out)).select("run_id", "seq", "Cooling_state", "Heating_state")
    assert collected(streamed) == collected(batch)
    run1 = {r["seq"]: r["Cooling_state"] for r in streamed.filter("run_id = 1").collect()}
    assert [run1[s] for s in (0, 1, 6, 2, 3, 4, 5)] == ["Off", "On", "Off", "Off", "Off", "Off", "On"]


def test_stream_control_state_reads_each_batch_once(spark, monkeypatch):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append(spark, src, raw_rows(1, range(6)) + raw_rows(2, range(4)))
    jobs.ingest_stream(spark, src, out)
    read, stream = spark.sparkContext.accumulator(0), jobs._readings_stream

    def counted(run_id):
        read.add(1)
        return run_id

    monkeypatch.setattr(jobs, "_readings_stream", lambda *args: stream(*args).withColumn("run_id", F.udf(counted, "long")("run_id")))
    jobs.control_state_stream(spark, out)
    assert jobs.latest(spark, f"{out}/states", ["run_id", "seq"]).count() == 10 == read.value
