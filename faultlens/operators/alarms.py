"""Alarms along a run: stretches of readings that look faulty, and silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.columns import NORMAL
from faultlens.operators.ordered import within_groups

FAULTY, SILENT = "faulty", "silent"
ALARM = "struct<kind: string, seq: long, start: timestamp_ntz, end: timestamp_ntz, top_fault: string>"


def silences(readings: DataFrame, longest: str = "60 minutes") -> DataFrame:
    """(run_id, alarm) for each reading whose next one comes more than ``longest`` later."""
    gaps = within_groups(readings.select("run_id", "seq", "ts"), "run_id", ["ts", "seq"], following=("ts",))
    gaps = gaps.filter(F.col("next_ts") > F.col("ts") + F.expr(f"INTERVAL {longest}"))
    return gaps.select("run_id", F.struct(F.lit(SILENT).alias("kind"), "seq", F.col("ts").alias("start"), F.col("next_ts").alias("end"), F.lit(None).cast("string").alias("top_fault")).alias("alarm"))


def faulty_stretches(classed: DataFrame, latest: int = 8) -> DataFrame:
    """(run_id, alarm) for each unbroken stretch of alarming readings among the ``classed`` (run_id, seq, ts, prediction).

    A reading is alarming if more than half of the ``latest`` ones, itself included, are not Normal; the
    first readings of a run, with fewer before them, never are. ``top_fault`` is the class predicted most
    often in the stretch besides Normal, equal ones in byte order.
    """
    order = Window.partitionBy("run_id").orderBy("ts", "seq")
    near = order.rowsBetween(1 - latest, 0)
    faulty = F.col("prediction") != NORMAL
    alarming = (F.count(F.lit(1)).over(near) == latest) & (2 * F.count_if(faulty).over(near) > latest)
    marked = classed.withColumn("_alarming", alarming)
    # stretches are told apart by the number of calm readings before them
    marked = marked.withColumn("_stretch", F.count_if(~F.col("_alarming")).over(order.rowsBetween(Window.unboundedPreceding, 0))).filter("_alarming")
    counts = marked.groupBy("run_id", "_stretch", "prediction").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("ts", "seq")).alias("_first"), F.max("ts").alias("_last")
    )
    most = F.min(F.when(faulty, F.struct((-F.col("_n")).alias("less"), F.col("prediction").alias("fault"))))
    stretches = counts.groupBy("run_id", "_stretch").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), most.alias("_most"))
    alarm = F.struct(
        F.lit(FAULTY).alias("kind"), F.col("_first.seq").alias("seq"), F.col("_first.ts").alias("start"), F.col("_last").alias("end"), F.col("_most.fault").alias("top_fault")
    )
    return stretches.select("run_id", alarm.alias("alarm"))


def run_states(classed: DataFrame) -> DataFrame:
    """(run_id, last, alarms): each run's last reading and the alarms within the run, from all of its readings.

    ``prediction`` is NULL for readings that were not classed.
    """
    runs = classed.groupBy("run_id").agg(F.max(F.struct("ts", "seq")).alias("last"))
    alarms = silences(classed).unionByName(faulty_stretches(classed.filter(F.col("prediction").isNotNull())))
    alarms = alarms.groupBy("run_id").agg(F.collect_list("alarm").alias("alarms"))
    return runs.join(alarms, "run_id", "left").withColumn("alarms", F.coalesce("alarms", F.array().cast(f"array<{ALARM}>")))


def raised(states: DataFrame, longest: str = "60 minutes") -> DataFrame:
    """All alarms of the :func:`run_states`, with one more for each run that has been silent since its last reading."""
    within = states.select("run_id", F.inline("alarms"))
    now = states.agg(F.max("last.ts").alias("now"))
    # one row joins all
    over = states.join(F.broadcast(now)).filter(F.col("now") > F.col("last.ts") + F.expr(f"INTERVAL {longest}"))
    silent = over.select(
        "run_id", F.lit(SILENT).alias("kind"), F.col("last.seq").alias("seq"), F.col("last.ts").alias("start"), F.lit(None).cast("timestamp_ntz").alias("end"), F.lit(None).cast("string").alias("top_fault")
    )
    return within.unionByName(silent)
