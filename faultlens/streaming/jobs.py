"""Streaming versions of ingest, daily energy, 15-minute means and hysteresis states."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultlens.columns import FAN_POWER, P_COOLING, P_HEATING, SEASON_MONTHS, SENSORS
from faultlens.functions import units
from faultlens.functions.timeparse import parse_time_column
from faultlens.operators import alarms, discretize, prepare, tan
from faultlens.operators.kpis import STEPS_PER_HOUR
from faultlens.plans.diagnosis import JOB_ON_UNSEEN, save_classifiers
from faultlens.session import cached
from faultlens.sources.tables import PREPARED_SCHEMA, RAW_SCHEMA
from faultlens.streaming.common import (
    MAX_FILE_AGE,
    append_new,
    latest,
    run_to_end,
    stored_rows,
    stored_schema,
    stream_dir,
    stream_table,
    touched_parts,
    write_batch,
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        *(T.StructField(c, T.DoubleType()) for c in SENSORS),
    ]
)
INGEST_COLUMNS = tuple(READINGS_SCHEMA.names)
ENERGY_COLUMNS = ("run_id", "seq", "scenario", "Datetime", P_HEATING, P_COOLING, FAN_POWER)


def _run_stream(rows: DataFrame, sink: Callable[[DataFrame, int], None], progress: str) -> None:
    """Hand every micro-batch of ``rows`` to ``sink`` until the input is used up."""
    stream = rows.writeStream.foreachBatch(sink).option("checkpointLocation", progress)
    run_to_end(stream.trigger(availableNow=True).start())


def ingest_stream(spark: SparkSession, data_dir: str, out: str, max_files: int | None = None) -> None:
    """Stream raw readings into ``out/readings`` (valid, distinct) and ``out/quarantine``.

    A copy arriving in a later batch adds nothing; late rows are kept as they come.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("_ts", parse_time_column("Datetime"))) as timed:
            valid = timed.filter(F.col("_ts").isNotNull()).select(
                "run_id", "scenario", "seq", F.col("_ts").alias("ts"), *[units.nan_to_null(F.col(c)).alias(c) for c in SENSORS]
            )
            append_new(valid, f"{out}/readings", batch_id, rereadable=True)
            write_batch(timed.filter(F.col("_ts").isNull()).drop("_ts"), f"{out}/quarantine", batch_id)

    _run_stream(stream_table(spark, data_dir, "fcu_raw_readings", RAW_SCHEMA, max_files), sink, f"{out}/_progress")


def ingested_readings(spark: SparkSession, out: str, parts: list[int] | None = None) -> DataFrame:
    return stored_rows(spark, f"{out}/readings", READINGS_SCHEMA, parts).select(*INGEST_COLUMNS)


def raw_telemetry_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-ingested raw readings: one row per distinct (run_id, seq) with a readable time."""
    out = stream_dir(spark, "ingest", data_dir)
    ingest_stream(spark, data_dir, out)
    return ingested_readings(spark, out)


def _readings_stream(spark: SparkSession, out: str) -> DataFrame:
    schema = stored_schema(READINGS_SCHEMA)
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(f"{out}/readings")


def daily_energy_stream(spark: SparkSession, data_dir: str, out: str, max_files: int | None = None) -> None:
    """Stream prepared readings into energy sums per run and day, one row for each batch that adds to a day."""
    step = F.lit(STEPS_PER_HOUR)

    def sink(batch: DataFrame, batch_id: int) -> None:
        timed = batch.filter(F.col("Datetime").isNotNull()).select(*ENERGY_COLUMNS)
        new = append_new(timed, f"{out}/readings", batch_id)
        sums = new.groupBy("run_id", F.to_date("Datetime").alias("day"), "scenario").agg(
            F.sum(F.col(P_HEATING) / step).alias("heat"),
            F.sum(F.col(P_COOLING) / step).alias("cool"),
            F.sum(F.col(FAN_POWER) / step).alias("fan"),
        )
        write_batch(sums, f"{out}/days", batch_id)

    _run_stream(stream_table(spark, data_dir, "fcu_prepared_readings", PREPARED_SCHEMA, max_files), sink, f"{out}/_progress")


def stream_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heating and cooling kWh and fan Wh per run and day, maintained by a stream."""
    out = stream_dir(spark, "daily_energy", data_dir)
    daily_energy_stream(spark, data_dir, out)
    days = spark.read.parquet(f"{out}/days").groupBy("run_id", "day", "scenario")
    days = days.agg(*[F.sum(c).alias(c) for c in ("heat", "cool", "fan")])
    return days.select(
        "run_id",
        "day",
        "scenario",
        (F.coalesce("heat", F.lit(0.0)) / F.lit(1000.0)).alias("heating_kwh"),
        (F.coalesce("cool", F.lit(0.0)) / F.lit(1000.0)).alias("cooling_kwh"),
        F.coalesce("fan", F.lit(0.0)).alias("fan_wh"),
    )


def bucket_sums_stream(spark: SparkSession, out: str) -> None:
    """Stream the ingested readings into sums and counts of every sensor per run and bucket, one row for each batch that adds to a bucket."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("run_id", F.window("ts", prepare.BUCKET).start.alias("bucket_start")).agg(
            *[F.sum(c).alias(f"s_{c}") for c in SENSORS], *[F.count(c).alias(f"n_{c}") for c in SENSORS]
        )
        write_batch(sums, f"{out}/buckets", batch_id)

    _run_stream(_readings_stream(spark, out), sink, f"{out}/_bucket_progress")


def stream_resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute means per run from a stream of readings, late rows in their own bucket."""
    out = stream_dir(spark, "resample", data_dir)
    ingest_stream(spark, data_dir, out)
    bucket_sums_stream(spark, out)
    buckets = spark.read.parquet(f"{out}/buckets").groupBy("run_id", "bucket_start")
    means = buckets.agg(*[F.try_divide(F.sum(f"s_{c}"), F.sum(f"n_{c}")).alias(c) for c in SENSORS])
    return prepare.with_empty_buckets(means, SENSORS)


def control_state_stream(spark: SparkSession, out: str) -> None:
    """For each batch of new readings, restate the latch states of the rows they can change.

    The states of a run depend on its rows in time order, so a new (possibly late) row can change
    the states of the rows after it, never before. Per touched run, rows from the earliest new row
    on are recomputed, starting from the latch states after the rows before it (one partial
    aggregation over those rows); earlier rows keep the states written by earlier batches.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as keys:
            starts = keys.groupBy("run_id").agg(F.min(prepare.run_key()).alias("_start"))
            history = ingested_readings(spark, out, touched_parts(keys)).join(starts, "run_id")
            later = prepare.run_key() >= F.col("_start")
            tail = history.filter(later).drop("_start")
            carry = prepare.latch_carry(history.filter(~later).drop("_start"))
            latched = prepare.control_latches(tail, initial=carry)
            states = prepare.state_on_off(latched).select("run_id", "seq", "Cooling_state", "Heating_state")
            write_batch(states, f"{out}/states", batch_id)

    # Spark reads all columns of a stream for each batch, so only those that place a row in its run are kept
    _run_stream(_readings_stream(spark, out).select("run_id", "seq", "ts"), sink, f"{out}/_state_progress")


def stream_control_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling and heating states per reading, maintained per run as readings stream in."""
    out = stream_dir(spark, "control_state", data_dir)
    ingest_stream(spark, data_dir, out)
    control_state_stream(spark, out)
    return latest(spark, f"{out}/states", ["run_id", "seq"])


def classed_readings(readings: DataFrame, models: dict[str, str]) -> DataFrame:
    """(run_id, seq, ts, prediction) of ingested readings, by the saved classifier of each one's season.

    Readings with the fan off, or of a season without a classifier, have no prediction.
    """
    spark = readings.sparkSession
    converted = prepare.coil_power(prepare.convert_units(readings))
    running = F.coalesce(F.col(FAN_POWER) > 0.1, F.lit(False))
    season = F.lit(None).cast("string")
    for name in models:
        season = F.when(F.month("ts").isin(list(SEASON_MONTHS[name])) & running, F.lit(name)).otherwise(season)
    rows = converted.withColumn("_season", season)
    out = rows.filter(F.col("_season").isNull()).select("run_id", "seq", "ts", F.lit(None).cast("string").alias("prediction"))
    for name, path in models.items():
        model, cuts = tan.load_classifier(spark, path)
        own = discretize.bin_by_cuts(rows.filter(F.col("_season") == name), cuts, model.features)
        out = out.unionByName(tan.tan_predict(own, model, JOB_ON_UNSEEN).select("run_id", "seq", "ts", "prediction"))
    return out


def alarm_stream(spark: SparkSession, out: str, models: dict[str, str]) -> None:
    """For each batch of new readings, class them and restate the alarms of their runs.

    A late reading can disprove an alarm, so a run's alarms are found anew from all of its readings,
    which are classed only once. A run lasts a month at most.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        own = classed_readings(batch.select(*INGEST_COLUMNS), models)
        append_new(own, f"{out}/classed", batch_id)
        runs = batch.select("run_id").distinct()
        known = stored_rows(spark, f"{out}/classed", own.schema, touched_parts(batch)).select(*own.columns)
        write_batch(alarms.run_states(known.join(runs, "run_id", "left_semi")), f"{out}/alarms", batch_id)

    _run_stream(_readings_stream(spark, out), sink, f"{out}/_alarm_progress")


def live_fault_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms of runs that look faulty or fell silent, kept up to date as raw readings stream in.

    The season classifiers are trained and saved before the stream starts; the stream only scores.
    """
    out = stream_dir(spark, "alarms", data_dir)
    models = save_classifiers(spark, data_dir)
    ingest_stream(spark, data_dir, out)
    alarm_stream(spark, out, models)
    return alarms.raised(latest(spark, f"{out}/alarms", ["run_id"]))
