"""Compare fault days with the fault-free days whose weather was most like theirs.

Fault-free days are numbered in order of their weather, so the nearest ones of a day are its neighbours
by number. No day is compared with all days of similar weather, whose number grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.columns import BASELINE_SCENARIO, KPIS
from faultlens.operators.ordered import running_totals
from faultlens.session import written

MAX_DIFFERENCE = 2.0
MOST_MATCHES = 5
# Weather is compared in whole billionths of a degree: days with the same readings are then equal,
# whatever order these were added up in.
_UNITS = 1e9


def _neighbours(asked: DataFrame, usual: DataFrame, most: int, colder: bool) -> DataFrame:
    """Each ``asked`` weather with its next ``most`` rows of ``usual`` to one side; equal ones count as warmer."""
    sign = -1 if colder else 1
    place = {"at": F.lit(sign) * F.col("weather"), "turn": F.lit(1)}
    both = usual.withColumns(place).unionByName(
        asked.withColumns(place | {"turn": F.lit(2 if colder else 0)}), allowMissingColumns=True
    )
    both = running_totals(both, ["weekend"], ["at", "turn", "day", "run_id"], {"passed": (F.col("turn") == 1).cast("long")})
    numbered = both.filter(F.col("turn") == 1).select("weekend", F.col("passed").alias("no"), F.col("weather").alias("usual_weather"), "day", "run_id", *KPIS)
    first = F.col("passed") + 1
    wanted = both.filter(F.col("turn") != 1).select("weekend", "weather", F.explode(F.sequence(first, first + most - 1)).alias("no"))
    return wanted.join(numbered, ["weekend", "no"])


def usual_by_weather(asked: DataFrame, usual: DataFrame, max_difference: float = MAX_DIFFERENCE, most: int = MOST_MATCHES) -> DataFrame:
    """Mean KPIs of the up to ``most`` nearest ``usual`` days for each distinct (weekend, weather) of ``asked``.

    Equally near days are taken by date, then run. Weathers without a day within ``max_difference`` have no row.
    """
    near = _neighbours(asked, usual, most, colder=False).unionByName(_neighbours(asked, usual, most, colder=True))
    distance = F.abs(F.col("weather") - F.col("usual_weather"))
    near = near.withColumn("distance", distance).filter(F.col("distance") <= round(max_difference * _UNITS))
    nearest = Window.partitionBy("weekend", "weather").orderBy("distance", "day", "run_id")
    chosen = near.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= most)
    return chosen.groupBy("weekend", "weather").agg(*[F.avg(k).alias(f"usual_{k}") for k in KPIS], F.lit(True).alias("matched"))


def weather_matched_excess(
    daily: DataFrame, max_difference: float = MAX_DIFFERENCE, most: int = MOST_MATCHES, baseline: str = BASELINE_SCENARIO
) -> DataFrame:
    """Per fault scenario, its mean daily KPIs beyond those of ``baseline`` days of the most similar weather.

    ``daily`` holds the daily KPIs and each run-day's mean outdoor temperature ``weather``. Weekend days are
    compared with weekend days only. Days without weather or a similar day count in ``run_days`` only.
    """
    alike = {"weather": F.round(F.col("weather") * _UNITS).cast("long"), "weekend": F.weekday("day") >= 5}
    days = written(daily.withColumns(alike), "run_days")
    own = F.col("scenario").eqNullSafe(F.lit(baseline))
    faults, known = days.filter(~own), F.col("weather").isNotNull()
    asked = faults.filter(known).select("weekend", "weather").distinct()
    usual = usual_by_weather(asked, days.filter(own & known).drop("scenario"), max_difference, most)
    return faults.join(usual, ["weekend", "weather"], "left").groupBy("scenario").agg(
        F.count(F.lit(1)).alias("run_days"),
        F.count("matched").alias("matched_days"),
        *[F.avg(F.col(k) - F.col(f"usual_{k}")).alias(k) for k in KPIS],
    )
