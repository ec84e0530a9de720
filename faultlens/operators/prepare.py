"""Preparation of telemetry series: ingest, units, calendar, resampling, control states, modes, slopes.

Series are keyed by ``run_id``; a run is one source file of one scenario and lasts from a day to
a month, so per-run windows hold a bounded number of rows. Row order inside a run is the sample
time, with the delivery position ``seq`` breaking ties, unless a step says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultlens.columns import (
    COMMANDS,
    CONTROL_MODE,
    COOLING_SP,
    FAN_SPEEDS,
    FEATURES,
    HEATING_SP,
    ROOM,
    SENSORS,
    SLOPE_NAMES,
    TEMPERATURES,
    WATER_FLOWS,
    AIR_FLOWS,
)
from faultlens.functions import units
from faultlens.functions.timeparse import parse_time_column
from faultlens.operators.ordered import within_groups
from faultlens.session import tasks_for

BUCKET = "15 minutes"
FAHRENHEIT_BAND = 1.0
CELSIUS_BAND = 5.0 / 9.0


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_by_run(
    df: DataFrame, keys=("run_id", "seq"), whole_runs: bool = False, tasks: int | None = None, ranges: bool = False
) -> DataFrame:
    """One row per (run_id, seq).

    Rows sharing the key are exact copies, so text columns can join the grouping key and only
    fixed-width columns need ``first``; that keeps the step a hash aggregation instead of a sort
    of every row (``first`` of a text column would force sort-based aggregation). Text columns are
    read even if nothing uses them later, so select the needed ones first. With ``whole_runs`` rows
    are partitioned by run, and the per-run windows after this step reuse that shuffle. There are
    ``tasks`` partitions, by default as many as :func:`faultlens.session.tasks_for` finds for ``df``.

    With ``ranges`` each partition is a sorted range of the keys, so the rows can be written to a folder
    per leading key without another shuffle or sort. Finding the ranges reads ``df`` once more.
    """
    keys = list(keys)
    text = [f.name for f in df.schema.fields if f.name not in keys and not isinstance(f.dataType, _FIXED_WIDTH)]
    fixed = [f.name for f in df.schema.fields if f.name not in keys and f.name not in text]
    if ranges:
        copies = Window.partitionBy(*keys, *text).orderBy(*keys)
        numbered = df.repartitionByRange(tasks or tasks_for(df), *keys).withColumn("_copy", F.row_number().over(copies))
        return numbered.filter(F.col("_copy") == 1).drop("_copy")
    source = df.repartition(tasks or tasks_for(df), *(keys[:1] if whole_runs else keys))
    grouped = source.groupBy(*keys, *text)
    out = grouped.agg(*[F.first(c).alias(c) for c in fixed]) if fixed else grouped.agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    return out.select(*df.columns)


def with_sample_time(raw: DataFrame, out: str = "ts") -> DataFrame:
    return raw.withColumn(out, parse_time_column("Datetime"))


def ingest(raw: DataFrame, whole_runs: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split delivered raw rows into (valid, quarantine).

    Valid rows have a readable sample time; they are reduced to one row per (run_id, seq), get
    ``ts`` and have NaN sensor values turned into NULL. Quarantine keeps every unreadable row with
    its original columns, so nothing is lost silently.
    """
    timed = with_sample_time(raw, "_ts")
    quarantine = timed.filter(F.col("_ts").isNull()).drop("_ts")
    # counted before the times are read
    valid = distinct_by_run(timed.filter(F.col("_ts").isNotNull()), whole_runs=whole_runs, tasks=tasks_for(raw)).select(
        "run_id",
        "scenario",
        "seq",
        F.col("_ts").alias("ts"),
        *[units.nan_to_null(F.col(c)).alias(c) for c in SENSORS],
    )
    return valid, quarantine


def missing_counts(raw: DataFrame) -> DataFrame:
    """Missing values per scenario and column over distinct rows: Datetime (NULL only) and the
    24 sensors (NULL or NaN). Every (scenario, column) pair appears, zero counts included."""
    rows = distinct_by_run(raw.select("run_id", "seq", "scenario", "Datetime", *SENSORS))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Datetime").isNull()).alias("m_Datetime")]
    aggs += [F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(f"m_{c}") for c in SENSORS]
    per_scenario = rows.groupBy("scenario").agg(*aggs)
    names = ("Datetime",) + SENSORS
    stacked = F.inline(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"m_{n}").alias("n_missing")) for n in names])
    )
    return per_scenario.select("scenario", "n_rows", stacked).select(
        "scenario", "column_name", "n_rows", F.col("n_missing").cast("long")
    )


def impute_mean(df: DataFrame, columns=SENSORS) -> DataFrame:
    """Fill NULL sensor values with that sensor's mean over the same run; all-NULL stays NULL."""
    run = Window.partitionBy("run_id")
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(run)) for c in columns})


def convert_units(df: DataFrame) -> DataFrame:
    """degF -> degC, gal/min -> kg/s, ft3/min -> m3/h, rev/s -> rpm; column names are kept."""
    exprs = {}
    exprs.update({c: units.fahrenheit_to_celsius(F.col(c)) for c in TEMPERATURES if c in df.columns})
    exprs.update({c: units.gpm_to_kgs(F.col(c)) for c in WATER_FLOWS if c in df.columns})
    exprs.update({c: units.cfm_to_m3h(F.col(c)) for c in AIR_FLOWS if c in df.columns})
    exprs.update({c: units.revs_to_rpm(F.col(c)) for c in FAN_SPEEDS if c in df.columns})
    return df.withColumns(exprs)


def coil_power(df: DataFrame) -> DataFrame:
    """Adds ``P_cooling`` and ``P_heating`` in W from converted water flow and temperatures."""
    return df.withColumns(
        {
            "P_cooling": units.coil_power(F.col("FCU_CLG_GPM"), F.col("FCU_CLG_EWT"), F.col("FCU_CLG_RWT")),
            "P_heating": units.coil_power(F.col("FCU_HTG_GPM"), F.col("FCU_HTG_EWT"), F.col("FCU_HTG_RWT")),
        }
    )


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds Year, Month, Day, Hour and DayOfWeek (Monday 0) of ``ts``; NULL time gives NULL parts."""
    t = F.col(ts)
    return df.withColumns(
        {
            "Year": F.year(t),
            "Month": F.month(t),
            "Day": F.dayofmonth(t),
            "Hour": F.hour(t),
            "DayOfWeek": F.weekday(t),
        }
    )


def with_empty_buckets(buckets: DataFrame, columns, every: str = BUCKET) -> DataFrame:
    """Adds the buckets missing inside each run's span, with ``columns`` NULL and all others as in the bucket before.

    Each bucket brings the empty ones up to the next bucket of its run, day by day, so no array is
    longer than a day's buckets or the number of days. ``every`` must divide a day.
    """
    at, step = F.col("_at"), F.expr(f"INTERVAL {every}")
    kind = buckets.schema["bucket_start"].dataType
    staged = buckets.withColumnRenamed("bucket_start", "_at").withColumn(
        "_last", F.coalesce(F.lead("_at").over(Window.partitionBy("run_id").orderBy("_at")) - step, at)
    )
    staged = staged.withColumn("_day", F.explode(F.sequence(F.to_date("_at"), F.to_date("_last"))))
    midnight = F.col("_day").cast(kind)
    first, last = F.greatest(at, midnight), F.least(F.col("_last"), midnight + F.expr("INTERVAL 1 day") - step)
    staged = staged.withColumn("bucket_start", F.explode(F.sequence(first, last, step)))
    return staged.withColumns({c: F.when(F.col("bucket_start") == at, F.col(c)) for c in columns}).select(*buckets.columns)


def resample_mean(df: DataFrame, columns=SENSORS, ts: str = "ts", every: str = BUCKET, keep=()) -> DataFrame:
    """Mean of each column per run and time bucket, with empty buckets inside each run's span.

    Buckets are left-closed, labelled by their start and aligned to midnight (any length that
    divides a day aligns with the epoch). A late row counts in the bucket of its own time.
    ``keep`` names columns that are the same throughout a run and stay.
    """
    bucketed = df.withColumn("bucket_start", F.window(F.col(ts), every).start)
    means = bucketed.groupBy("run_id", *keep, "bucket_start").agg(*[F.avg(c).alias(c) for c in columns])
    return with_empty_buckets(means, columns, every)


def along_runs(df: DataFrame, ts: str, **steps) -> DataFrame:
    """Sequence steps of :func:`faultlens.operators.ordered.within_groups` per run, rows in
    sample-time order with the delivery position breaking ties and rows without a time last
    (a missing-time flag leads the order)."""
    staged = df.withColumn("_no_time", F.col(ts).isNull())
    return within_groups(staged, "run_id", ["_no_time", ts, "seq"], **steps).drop("_no_time")


def latch_events(band: float = FAHRENHEIT_BAND) -> dict[str, Column]:
    """Per row, the event each latch sees: 1 (set), 0 (reset) or NULL (hold).

    Cooling sets when the room is above the cooling setpoint + band and resets below setpoint -
    band or when a value is missing; heating mirrors this around the heating setpoint. A value
    exactly on a threshold holds the latch.
    """
    room, csp, hsp = F.col(ROOM), F.col(COOLING_SP), F.col(HEATING_SP)
    b = F.lit(band)
    missing_c = room.isNull() | csp.isNull()
    missing_h = room.isNull() | hsp.isNull()
    return {
        "Cooling_state": F.when(room > csp + b, F.lit(1)).when((room < csp - b) | missing_c, F.lit(0)),
        "Heating_state": F.when(room < hsp - b, F.lit(1)).when((room > hsp + b) | missing_h, F.lit(0)),
    }


def run_key(ts: str = "ts") -> Column:
    """A comparable key of a row's place in its run: missing time last, then time, then seq.

    The missing-time flag leads, so a NULL time is only ever compared with another NULL time.
    """
    t = F.col(ts)
    return F.struct(t.isNull().alias("no_time"), t.alias("t"), F.col("seq").alias("seq"))


def latch_carry(df: DataFrame, band: float = FAHRENHEIT_BAND, ts: str = "ts") -> DataFrame:
    """Per run, both latch states (0/1) after its last row: the run's last set or reset event.

    A partial aggregation per run, so it reads a run's rows without sorting them or putting the
    run in one task.
    """
    key = run_key(ts)
    events = latch_events(band)
    return df.groupBy("run_id").agg(
        *[F.coalesce(F.max_by(e, F.when(e.isNotNull(), key)), F.lit(0)).alias(c) for c, e in events.items()]
    )


def control_latches(
    df: DataFrame, band: float = FAHRENHEIT_BAND, ts: str = "ts", initial: DataFrame | None = None
) -> DataFrame:
    """Numeric cooling and heating latch states (0/1) per row, rebuilt per run in time order.

    A latch is the last set or reset event (:func:`latch_events`) up to the row, carried forward
    along the run. Both latches start at 0, or, for runs listed in ``initial`` (run_id and both
    states), at the states given there, as when a run's later rows are recomputed on their own.
    """
    events = latch_events(band)
    base = df.drop(*[c for c in events if c in df.columns])
    if initial is None:
        held = along_runs(base, ts, carry=events)
    else:
        seeds = initial.select(
            "run_id",
            *[F.col(c).cast("int").alias(f"_seed_{c}") for c in events],
            F.lit(True).alias("_seed"),
        )
        rows = base.withColumn("_seed", F.lit(False)).unionByName(seeds, allowMissingColumns=True)
        seeded = {c: F.when(F.col("_seed"), F.col(f"_seed_{c}")).otherwise(e) for c, e in events.items()}
        # seed rows sort first in their run: the order starts with "not a seed"
        staged = rows.withColumns({"_real": ~F.col("_seed"), "_no_time": F.col(ts).isNull()})
        held = within_groups(staged, "run_id", ["_real", "_no_time", ts, "seq"], carry=seeded)
        held = held.filter(F.col("_real")).drop("_real", "_no_time", "_seed", *[f"_seed_{c}" for c in events])
    return held.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in events})


def state_on_off(df: DataFrame, columns=("Cooling_state", "Heating_state")) -> DataFrame:
    """Numeric states >= 0.5 become ``On``; below, NULL or NaN become ``Off``."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"state column(s) missing: {absent}")
    exprs = {}
    for c in columns:
        v = F.col(c).cast("double")
        exprs[c] = F.when(v.isNotNull() & ~F.isnan(v) & (v >= F.lit(0.5)), F.lit("On")).otherwise(F.lit("Off"))
    return df.withColumns(exprs)


def control_state(df: DataFrame, band: float = FAHRENHEIT_BAND, ts: str = "ts") -> DataFrame:
    """On/Off cooling and heating states per row (latches followed by the On/Off mapping)."""
    return state_on_off(control_latches(df, band, ts))


# Operating modes by (cooling, heating) state; the setback forms apply at control mode 2.
MODES = {
    ("On", "Off"): ("Cooling mode", "Setback cooling mode"),
    ("Off", "On"): ("Heating mode", "Setback heating mode"),
    ("Off", "Off"): ("Off mode", "Setback off mode"),
    ("On", "On"): ("Simultaneous cc/hc", "Setback simultaneous cc/hc"),
}
SHUTDOWN = "Shutdown mode"


def operational_mode(df: DataFrame, mode_col: str = CONTROL_MODE) -> DataFrame:
    """One of nine modes from the control mode and the On/Off states; NULL above 2 or when missing."""
    m = F.col(mode_col)
    cs, hs = F.col("Cooling_state"), F.col("Heating_state")
    normal = (m >= F.lit(1.0)) & (m < F.lit(2.0))
    setback = m == F.lit(2.0)
    chain = F.when(m < F.lit(1.0), F.lit(SHUTDOWN))
    for (c, h), (plain, sb) in MODES.items():
        both = (cs == F.lit(c)) & (hs == F.lit(h))
        chain = chain.when(normal & both, F.lit(plain)).when(setback & both, F.lit(sb))
    return df.withColumn("Operational_mode", chain)


def steady_flags(df: DataFrame, cutoff: float = 0.1, ts: str = "ts") -> DataFrame:
    """Per-row command gradients and a ``steady``/``transient`` flag.

    Gradients are per row position, not per unit of time: interior rows use (next - previous) / 2,
    the first row second - first, the last row last - second-to-last; a one-row run gives NULL.
    ``transient`` when the largest absolute non-NULL gradient exceeds ``cutoff``.
    """
    staged = along_runs(df, ts, prev=tuple(COMMANDS), following=tuple(COMMANDS), edges=True)
    first, last = F.col("_is_first"), F.col("_is_last")
    exprs = {}
    for cmd, out in zip(COMMANDS, SLOPE_NAMES):
        c, prev, nxt = F.col(cmd), F.col(f"prev_{cmd}"), F.col(f"next_{cmd}")
        exprs[out] = (
            F.when(first & last, F.lit(None).cast("double"))
            .when(first, nxt - c)
            .when(last, c - prev)
            .otherwise((nxt - prev) / F.lit(2.0))
        )
    staged = staged.withColumns(exprs)
    largest = F.greatest(*[F.abs(F.col(s)) for s in SLOPE_NAMES])
    flag = F.when(largest > F.lit(cutoff), F.lit("transient")).otherwise(F.lit("steady"))
    helper = ["_is_first", "_is_last"] + [f"{d}_{c}" for c in COMMANDS for d in ("prev", "next")]
    return staged.withColumn("slope", flag).drop(*helper)


def drop_transitions(df: DataFrame, order=("seq",)) -> DataFrame:
    """Drop each row whose mode differs from that of the row just before it in its run.

    Runs are taken in file order unless ``order`` names other columns, so a row without a sample
    time keeps its place. The first row of a run is kept; the comparison is with the preceding input
    row whether or not that row is kept, and a NULL mode equals nothing.
    """
    mode = "Operational_mode"
    staged = within_groups(df, "run_id", list(order), prev=(mode,), edges=True)
    same = F.col(mode) == F.col(f"prev_{mode}")
    keep = F.col("_is_first") | F.coalesce(same, F.lit(False))
    return staged.filter(keep).drop(f"prev_{mode}", "_is_first", "_is_last")


def filter_operating(df: DataFrame, min_fan_power: float = 0.1) -> DataFrame:
    """Keep steady rows with the fan running (power > 0.1 W) and the unit not shut down.

    A NULL slope or mode passes its test; a NULL fan power fails.
    """
    not_transient = ~F.col("slope").eqNullSafe(F.lit("transient"))
    running = F.coalesce(F.col("FCU_WAT") > F.lit(min_fan_power), F.lit(False))
    not_shutdown = ~F.col("Operational_mode").eqNullSafe(F.lit(SHUTDOWN))
    return df.filter(not_transient & running & not_shutdown)


def select_period(df: DataFrame, months) -> DataFrame:
    """Keep rows whose Month is in ``months``; a NULL month is dropped."""
    return df.filter(F.col("Month").isin(list(months)))


def project_features(
    df: DataFrame, features=FEATURES, target: str = "label_diagnosis", keys=("run_id", "seq")
) -> DataFrame:
    """Row key, the listed features in order and the target renamed ``label``; fails on an absent column."""
    absent = [c for c in (*keys, *features, target) if c not in df.columns]
    if absent:
        raise ValueError(f"column(s) missing: {absent}")
    return df.select(*keys, *features, F.col(target).alias("label"))


def prepare_raw(valid: DataFrame, cutoff: float = 0.1, every: str = BUCKET) -> DataFrame:
    """Raw valid readings -> prepared telemetry with the layout of the prepared table.

    Steps per run: impute means; rebuild the latches in the raw degF band; resample to buckets
    (averaging the 0/1 latches); convert units; coil power; calendar parts; On/Off states; mode;
    slopes; then the three fault labels. ``seq`` numbers the buckets of a run from 0.
    All of it works within runs, so rows partitioned by run are never shuffled again.
    """
    from faultlens.operators.labels import with_labels

    latched = control_latches(impute_mean(valid), FAHRENHEIT_BAND)
    numeric = list(SENSORS) + ["Cooling_state", "Heating_state"]
    series = resample_mean(latched, numeric, every=every, keep=("scenario",)).withColumnRenamed("bucket_start", "Datetime")
    series = series.withColumn("seq", F.row_number().over(Window.partitionBy("run_id").orderBy("Datetime")).cast("long") - 1)
    series = coil_power(convert_units(series))
    series = calendar_parts(series, "Datetime")
    series = state_on_off(series)
    series = operational_mode(series)
    series = steady_flags(series, cutoff, "Datetime").drop(*SLOPE_NAMES)
    return with_labels(series)
