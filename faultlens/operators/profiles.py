"""Typical ranges of sensors from monthly summaries that merge, so that old months are never read again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.columns import P_COOLING, P_HEATING, SENSORS
from faultlens.functions.units import nan_to_null

SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A sketch of this size misplaces a quantile by 0.3 % of the values at 99 % confidence, merged or not.
SKETCH_SIZE = 1000


def monthly_summaries(readings: DataFrame, sensors=(*SENSORS, P_COOLING, P_HEATING), size: int = SKETCH_SIZE) -> DataFrame:
    """(month, scenario, sensor, hour, n, low, high, sketch) for every calendar month, such as 2023-07.

    Missing and NaN values count as none; a sensor without values has no row. Rows without a time are left out.
    """
    t = F.col("Datetime")
    moment = [F.date_format(t, "yyyy-MM").alias("month"), "scenario", F.hour(t).alias("hour")]
    figures = []
    for c in sensors:
        v = nan_to_null(F.col(c))
        sketch = F.kll_sketch_agg_double(v, size)
        figures.append(F.struct(F.lit(c).alias("sensor"), F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"), sketch.alias("sketch")))
    # one row per month, scenario and hour is shuffled, not one per reading and sensor
    wide = readings.filter(t.isNotNull()).groupBy(*moment).agg(F.array(*figures).alias("figures"))
    return wide.select("month", "scenario", "hour", F.inline("figures")).filter(F.col("n") > 0)


def merged_profiles(summaries: DataFrame) -> DataFrame:
    """Count, exact lowest and highest value, and approximate quantiles over all months of ``summaries``."""
    merged = summaries.groupBy("scenario", "sensor", "hour").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(p) for p in SHARES.values()]))
    merged = merged.withColumn("found", found)
    return merged.select("scenario", "sensor", "hour", "n", "low", "high", *[F.col("found")[i].alias(name) for i, name in enumerate(SHARES)])
