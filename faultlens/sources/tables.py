"""Readers of the four input tables, each with an explicit schema.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Reading with a fixed
schema means a missing or retyped column fails at once instead of being inferred differently
per file, and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faultlens.columns import SENSORS

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()

RAW_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("scenario", _S),
        T.StructField("seq", _L),
        T.StructField("Datetime", _S),
    ]
    + [T.StructField(c, _D) for c in SENSORS]
)

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("scenario", _S),
        T.StructField("seq", _L),
        T.StructField("Datetime", T.TimestampNTZType()),
    ]
    + [T.StructField(c, _D) for c in SENSORS]
    + [T.StructField("P_cooling", _D), T.StructField("P_heating", _D)]
    + [T.StructField(c, _I) for c in ("Year", "Month", "Day", "Hour", "DayOfWeek")]
    + [
        T.StructField(c, _S)
        for c in (
            "Cooling_state",
            "Heating_state",
            "Operational_mode",
            "slope",
            "label_detection",
            "label_isolation",
            "label_diagnosis",
        )
    ]
)

RANKING_SCHEMA = T.StructType(
    [
        T.StructField("season", _S),
        T.StructField("label", _S),
        T.StructField("score", _D),
        T.StructField("rank", _D),
        T.StructField("exp_weight", _D),
    ]
)

WEIGHTS_SCHEMA = T.StructType(
    [T.StructField("season", _S), T.StructField("criterion", _S), T.StructField("weight", _D)]
)


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered raw readings: one row per delivered sample, repeats and bad times included."""
    return _read(spark, data_dir, "fcu_raw_readings", RAW_SCHEMA)


def prepared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared telemetry (SI units, states, modes, slopes, labels); may hold exact repeats."""
    return _read(spark, data_dir, "fcu_prepared_readings", PREPARED_SCHEMA)


def saved_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fault ranking saved by an earlier ranking job, one row per season and class."""
    return _read(spark, data_dir, "saved_rankings", RANKING_SCHEMA)


def criterion_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit criterion weights per season for impact scoring."""
    return _read(spark, data_dir, "criterion_weights", WEIGHTS_SCHEMA)
