"""Daily and monthly key performance indicators (KPIs) of prepared telemetry.

Daily values are aggregated per (run_id, day) after the repeat removal; the daily aggregation is
partial before its shuffle, so it moves one row per run-day and task. Monthly values then
average a small table of run-days per scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.columns import BASELINE_SCENARIO, KPIS
from faultlens.operators.prepare import distinct_by_run
from faultlens.session import collected

# Each row stands for one 15-minute step: energy = power x (1/4) h.
STEPS_PER_HOUR = 4.0
COMFORT_BAND = 5.0 / 9.0
COMFORT_FIRST_HOUR = 6
COMFORT_LAST_HOUR = 18
MIN_DISCHARGE_FLOW = 10.0
# The values that the daily figures are computed from.
READ = ("P_heating", "P_cooling", "FCU_WAT", "RM_TEMP", "RMHTGSPT", "RMCLGSPT", "FCU_DA_CFM", "FCU_OA_CFM")


def daily_kpis(
    prepared: DataFrame, steps_per_hour: float = STEPS_PER_HOUR, months=None, sensor_means: dict[str, str] | None = None
) -> DataFrame:
    """One row per run and calendar day: energy (kWh, kWh, Wh), comfort degree-hours and air ratio.

    Comfort covers rows with hour 6 to 18: the degrees below heating setpoint - 5/9 plus those above
    cooling setpoint + 5/9, summed and divided by 4; one missing value in those hours makes the
    day's comfort NULL; a day with no such rows has comfort 0. The air ratio is the mean of
    outdoor / discharge flow over rows whose discharge flow exceeds 10.

    ``months`` keeps only days of those months. The test runs before repeated rows are removed
    (copies share their time), so other months never reach the shuffle. ``sensor_means`` adds plain
    daily means of sensors, as new column name -> sensor.
    """
    sensor_means = sensor_means or {}
    timed = prepared.filter(F.col("Datetime").isNotNull())
    if months is not None:
        timed = timed.filter(F.month("Datetime").isin([int(m) for m in months]))
    rows = distinct_by_run(timed.select("run_id", "seq", "scenario", "Datetime", *dict.fromkeys([*READ, *sensor_means.values()])))
    hour = F.hour("Datetime")
    in_hours = hour.between(COMFORT_FIRST_HOUR, COMFORT_LAST_HOUR)
    room, hsp, csp = F.col("RM_TEMP"), F.col("RMHTGSPT"), F.col("RMCLGSPT")
    band = F.lit(COMFORT_BAND)
    below = F.greatest(F.lit(0.0), (hsp - band) - room)
    above = F.greatest(F.lit(0.0), room - (csp + band))
    gaps = F.count_if(in_hours & (room.isNull() | hsp.isNull() | csp.isNull()))
    comfort_sum = F.coalesce(F.sum(F.when(in_hours, below)), F.lit(0.0)) + F.coalesce(
        F.sum(F.when(in_hours, above)), F.lit(0.0)
    )
    comfort = F.when(gaps > 0, F.lit(None).cast("double")).otherwise(comfort_sum / F.lit(steps_per_hour))
    da, oa = F.col("FCU_DA_CFM"), F.col("FCU_OA_CFM")
    ratio = F.avg(F.when((da > F.lit(MIN_DISCHARGE_FLOW)) & oa.isNotNull(), oa / da))
    step = F.lit(steps_per_hour)
    # a run has one scenario, so grouping by it as well keeps this a hash aggregation
    return rows.groupBy("run_id", F.to_date("Datetime").alias("day"), "scenario").agg(
        (F.coalesce(F.sum(F.col("P_heating") / step), F.lit(0.0)) / F.lit(1000.0)).alias("heating_kwh"),
        (F.coalesce(F.sum(F.col("P_cooling") / step), F.lit(0.0)) / F.lit(1000.0)).alias("cooling_kwh"),
        F.coalesce(F.sum(F.col("FCU_WAT") / step), F.lit(0.0)).alias("fan_wh"),
        comfort.alias("comfort_dt"),
        ratio.alias("iaq_ratio"),
        *[F.avg(sensor).alias(name) for name, sensor in sensor_means.items()],
    )


def kpi_trend(prepared: DataFrame) -> DataFrame:
    """Mean daily KPIs of every scenario in every calendar month with readings, all years together.

    Each scenario of the table has a row in each of these months, with ``run_days`` 0 and NULL KPIs
    where it has no readings.
    """
    month = F.month("day").alias("month")
    means = daily_kpis(prepared).groupBy(month, "scenario").agg(F.count(F.lit(1)).alias("run_days"), *[F.avg(k).alias(k) for k in KPIS])
    means = collected(means)
    # at most 12 months
    months = F.array(*[F.lit(r["month"]) for r in means.select("month").distinct().collect()]).cast("array<int>")
    grid = prepared.select("scenario").distinct().select(F.explode(months).alias("month"), "scenario")
    same = (grid["month"] == means["month"]) & grid["scenario"].eqNullSafe(means["scenario"])
    return grid.join(means, same, "left").select(
        grid["month"], grid["scenario"], F.coalesce("run_days", F.lit(0)).cast("long").alias("run_days"), *KPIS
    )


def same_day_excess(daily: DataFrame, baseline: str = BASELINE_SCENARIO) -> DataFrame:
    """Per fault scenario, its mean daily energy beyond that of the ``baseline`` runs on the same date.

    Comparing equal dates takes the weather out. Run-days whose date has no baseline count in
    ``run_days`` only; without any matched day the means are NULL.
    """
    energy = KPIS[:3]
    own = F.col("scenario") == F.lit(baseline)
    usual = daily.filter(own).groupBy("day").agg(*[F.avg(k).alias(f"usual_{k}") for k in energy], F.lit(True).alias("matched"))
    faults = daily.filter(~own | F.col("scenario").isNull()).join(usual, "day", "left")
    return faults.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("run_days"),
        F.count("matched").alias("matched_days"),
        *[F.avg(F.col(k) - F.col(f"usual_{k}")).alias(k) for k in energy],
    )


def monthly_kpis(prepared: DataFrame, months: dict[str, int], daily: DataFrame | None = None) -> DataFrame:
    """Per season and scenario, the mean of daily KPIs over run-days of that season's month.

    ``months`` maps a season name to a month number; every year counts. Every distinct scenario of
    the table gets a row per season, with NULL KPIs and ``days`` 0 when it has no rows in the month.
    """
    daily = daily_kpis(prepared, months=sorted(set(months.values()))) if daily is None else daily
    season_of_month = F.create_map(*[x for s, m in months.items() for x in (F.lit(m), F.lit(s))])
    tagged = daily.withColumn("season", season_of_month[F.month("day")]).filter(F.col("season").isNotNull())
    means = tagged.groupBy("season", "scenario").agg(
        F.count(F.lit(1)).alias("days"), *[F.avg(k).alias(k) for k in KPIS]
    )
    scenarios = prepared.select("scenario").distinct()
    grid = scenarios.select(F.explode(F.array(*[F.lit(s) for s in months])).alias("season"), "scenario")
    return grid.join(means, ["season", "scenario"], "left").select(
        "season", "scenario", F.coalesce("days", F.lit(0)).alias("days"), *KPIS
    )
