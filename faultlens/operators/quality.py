"""Delivery quality of raw runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.columns import SENSORS
from faultlens.functions.timeparse import parse_time_column
from faultlens.operators.ordered import within_groups
from faultlens.operators.prepare import distinct_by_run


def run_quality_report(raw: DataFrame) -> DataFrame:
    """Per run: delivered rows, repeated deliveries, unreadable times, late rows, dead sensors and
    the longest gap in minutes between consecutive distinct sample times.

    A row is late when an earlier delivered row of its run has a later time: the running maximum
    of time in delivery order.
    """
    delivered = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_delivered"))
    distinct = distinct_by_run(raw, whole_runs=True).withColumn("ts", parse_time_column("Datetime"))
    running = within_groups(distinct, "run_id", ["seq"], prior_max={"_seen": F.col("ts")})
    flagged = running.withColumn("_late", F.when(F.col("ts").isNotNull(), F.col("ts") < F.col("_seen")))
    per_run = flagged.groupBy("run_id", "scenario").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("ts").isNull()).alias("bad_time_rows"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late_rows"),
        *[F.count_if(F.col(c).isNotNull() & ~F.isnan(c)).alias(f"_ok_{c}") for c in SENSORS],
    )
    dead = sum((F.col(f"_ok_{c}") == 0).cast("int") for c in SENSORS)
    times = distinct.filter(F.col("ts").isNotNull()).select("run_id", "ts").distinct()
    times = within_groups(times, "run_id", ["ts"], prev=("ts",))
    prev = F.col("prev_ts")
    gaps = times.withColumn("_gap", (F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))) / F.lit(60_000_000.0))
    longest = gaps.groupBy("run_id").agg(F.max("_gap").alias("max_gap_minutes"))
    return (
        per_run.join(delivered, "run_id")
        .join(longest, "run_id", "left")
        .select(
            "run_id",
            "scenario",
            F.col("rows_delivered").cast("long"),
            (F.col("rows_delivered") - F.col("n_distinct")).cast("long").alias("repeated_rows"),
            F.col("bad_time_rows").cast("long"),
            F.col("late_rows").cast("long"),
            dead.cast("int").alias("dead_sensors"),
            "max_gap_minutes",
        )
    )
