"""Jobs over delivered raw readings: ingest, per-row preparation steps, inventories and quality.

Every job starts from :func:`ingested` (or from the raw rows where every delivered row counts).
Jobs with per-run steps ask for whole runs, so that ingest's shuffle already partitions by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.columns import CONVERTED, SENSORS, SLOPE_NAMES
from faultlens.operators import labels, prepare, quality
from faultlens.operators.prepare import distinct_by_run
from faultlens.session import source_dir
from faultlens.sources import tables

INGEST_COLUMNS = ("run_id", "scenario", "seq", "ts", *SENSORS)


def ingested(spark: SparkSession, data_dir: str, whole_runs: bool = False) -> DataFrame:
    valid, _ = prepare.ingest(tables.raw_readings(spark, data_dir), whole_runs)
    return valid


def raw_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct raw rows written as a Parquet table; unreadable times written to quarantine."""
    valid, quarantine = prepare.ingest(tables.raw_readings(spark, data_dir))
    out = source_dir(spark, "ingest", data_dir)
    valid.write.mode("overwrite").parquet(f"{out}/readings")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings").select(*INGEST_COLUMNS)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed time and calendar parts of every distinct raw row (unreadable times give NULLs)."""
    raw = distinct_by_run(tables.raw_readings(spark, data_dir))
    timed = prepare.with_sample_time(raw)
    return prepare.calendar_parts(timed).select("run_id", "seq", "ts", "Year", "Month", "Day", "Hour", "DayOfWeek")


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested rows in degC, kg/s, m3/h and rpm."""
    return prepare.convert_units(ingested(spark, data_dir)).select("run_id", "seq", *CONVERTED)


def coil_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling and heating coil power in W of each ingested row."""
    conv = prepare.convert_units(ingested(spark, data_dir))
    return prepare.coil_power(conv).select("run_id", "seq", "P_cooling", "P_heating")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per scenario and column of the raw readings."""
    return prepare.missing_counts(tables.raw_readings(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested rows with missing sensor values filled by their run's mean."""
    valid = ingested(spark, data_dir, whole_runs=True)
    return prepare.impute_mean(valid).select("run_id", "seq", *SENSORS)


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute bucket means per run, empty buckets inside each run's span included."""
    return prepare.resample_mean(ingested(spark, data_dir, whole_runs=True))


def control_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling and heating hysteresis states (On/Off) of each ingested row, degF band of 1."""
    valid = ingested(spark, data_dir, whole_runs=True)
    return prepare.control_state(valid).select("run_id", "seq", "Cooling_state", "Heating_state")


def operational_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating mode of each ingested row from control mode and rebuilt states."""
    valid = ingested(spark, data_dir, whole_runs=True)
    states = prepare.control_state(valid)
    return prepare.operational_mode(states).select("run_id", "seq", "Operational_mode")


def steady_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command gradients and steady/transient flag of each ingested row (cutoff 0.1)."""
    valid = ingested(spark, data_dir, whole_runs=True)
    return prepare.steady_flags(valid, 0.1).select("run_id", "seq", *SLOPE_NAMES, "slope")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    conv = prepare.coil_power(prepare.convert_units(ingested(spark, data_dir)))
    return labels.with_labels(conv)


def label_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection label of each ingested row."""
    return _labelled(spark, data_dir).select("run_id", "seq", "label_detection")


def label_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation label (component group) of each ingested row."""
    return _labelled(spark, data_dir).select("run_id", "seq", "label_isolation")


def label_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis label (scenario of a visible fault) of each ingested row."""
    return _labelled(spark, data_dir).select("run_id", "seq", "label_diagnosis")


def scan_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, delivered rows and distinct rows per scenario name."""
    return labels.scan_scenarios(tables.raw_readings(spark, data_dir))


def scenario_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios found in the telemetry with the rule and group their names match."""
    return labels.scenario_rules(tables.raw_readings(spark, data_dir))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery quality per raw run."""
    return quality.run_quality_report(tables.raw_readings(spark, data_dir))


def union_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and prepared rows stacked by column name, every row kept."""
    cols = ["run_id", "scenario", "seq", "RM_TEMP", "FCU_WAT"]
    raw = tables.raw_readings(spark, data_dir).select(*cols).withColumn("source", F.lit("raw"))
    prep = tables.prepared_readings(spark, data_dir).select(*cols).withColumn("source", F.lit("prepared"))
    return raw.unionByName(prep, allowMissingColumns=True).select("source", *cols)


def raw_telemetry_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings turned into prepared telemetry (the layout of the prepared table)."""
    return prepared_from_raw(spark, data_dir)


def prepared_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_raw(ingested(spark, data_dir, whole_runs=True))
