"""When a sensor left its usual level: cumulative sums of its deviation, which start again at zero."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.columns import BASELINE_SCENARIO, FEATURES
from faultlens.functions.units import nan_to_null

UP, DOWN = "up", "down"


def first_drift(deviations: np.ndarray, slack: float, limit: float) -> list[tuple[str, int, int] | None]:
    """Per column of ``deviations`` (rows in order x sensors), (direction, onset row, detection row), or None.

    ``up`` grows by each deviation less ``slack`` and ``down`` by its opposite less ``slack``; neither
    falls below 0, and missing values leave both as they are. Detection is where one first exceeds
    ``limit``; the onset is the first value after that sum was last 0.
    """
    sensors = deviations.shape[1]
    found: list[tuple[str, int, int] | None] = [None] * sensors
    for direction, sign in ((UP, 1.0), (DOWN, -1.0)):
        total, start = np.zeros(sensors), np.full(sensors, -1)
        open_ = np.ones(sensors, bool)
        for row, step in enumerate(sign * deviations - slack):
            known = ~np.isnan(step)
            start = np.where(known & (total == 0), row, start)
            total = np.where(known, np.maximum(0.0, total + step), total)
            for sensor in np.flatnonzero(open_ & (total > limit)):
                open_[sensor] = False
                earlier = found[sensor]
                if earlier is None or row < earlier[2]:
                    found[sensor] = direction, int(start[sensor]), row
    return found


def usual_levels(baseline: DataFrame, by: dict[str, Column], sensors=FEATURES) -> DataFrame:
    """Mean and standard deviation of each sensor for each group ``by``; NULL where it has under two different values."""
    levels = []
    for c in sensors:
        v = nan_to_null(F.col(c))
        varied = F.min(v) < F.max(v)
        levels += [F.when(varied, F.avg(v)).alias(f"mean_{c}"), F.when(varied, F.stddev_samp(v)).alias(f"dev_{c}")]
    return baseline.groupBy(*[v.alias(k) for k, v in by.items()]).agg(*levels)


def fault_onsets(readings: DataFrame, slack: float = 2.0, limit: float = 20.0, sensors=FEATURES) -> DataFrame:
    """(run_id, scenario, sensor, direction, onset, detected) for each run and sensor with a usual level.

    Readings without a time are left out. A sensor's usual level is that of the fault-free runs in the
    same month, hour and kind of day. A run is followed in one task; it lasts a month at most.
    """
    t = F.col("Datetime")
    readings = readings.filter(t.isNotNull())
    moment = {"_month": F.month(t), "_hour": F.hour(t), "_weekend": F.weekday(t) >= 5}
    # at most 12 months x 24 hours x 2 kinds of day
    levels = F.broadcast(usual_levels(readings.filter(F.col("scenario") == BASELINE_SCENARIO), moment, sensors))
    compared = readings.withColumns(moment).join(levels, list(moment), "left")
    deviations = [((nan_to_null(F.col(c)) - F.col(f"mean_{c}")) / F.col(f"dev_{c}")).alias(c) for c in sensors]
    return compared.select("run_id", "scenario", "seq", "Datetime", *deviations).groupBy("run_id", "scenario").applyInPandas(
        _follow(list(sensors), slack, limit),
        "run_id long, scenario string, sensor string, direction string, onset timestamp_ntz, detected timestamp_ntz",
    )


def _follow(sensors: list[str], slack: float, limit: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def follow(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values(["Datetime", "seq"])
        deviations = run[sensors].to_numpy(dtype=float, na_value=np.nan)
        times = list(run["Datetime"])
        rows = []
        for sensor, known, drift in zip(sensors, (~np.isnan(deviations)).any(axis=0), first_drift(deviations, slack, limit)):
            if known:
                direction, onset, detected = drift or (None, None, None)
                rows.append((sensor, direction, None if drift is None else times[onset], None if drift is None else times[detected]))
        out = pd.DataFrame(rows, columns=["sensor", "direction", "onset", "detected"])
        out = out.astype({"onset": "datetime64[us]", "detected": "datetime64[us]"})
        out.insert(0, "scenario", run["scenario"].iloc[0])
        out.insert(0, "run_id", run["run_id"].iloc[0])
        return out

    return follow
