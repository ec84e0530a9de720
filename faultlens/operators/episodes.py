"""Stretches of one operating mode, and how long two sets of them coincide.

Coinciding time is worked out from running totals over each day's times, never from pairs of episodes:
with thousands of units observed at once, the pairs would outgrow the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.operators.ordered import within_groups

LONGEST_STEP = "15 minutes"
_SECOND = 1_000_000
_DAY = 24 * 3600 * _SECOND


def mode_episodes(readings: DataFrame, longest_step: str = LONGEST_STEP) -> DataFrame:
    """(run_id, scenario, mode, start, end): the longest stretches of rows with one mode and no pause.

    A row lasts until its run's next row, but ``longest_step`` at most. Rows without a time are left
    out; rows without a mode belong to no episode and part their neighbours.
    """
    timed = readings.filter(F.col("Datetime").isNotNull()).select(
        "run_id", "scenario", "seq", F.col("Datetime").alias("start"), F.col("Operational_mode").alias("mode")
    )
    order = ["start", "seq"]
    rows = within_groups(timed, "run_id", order, following=("start",))
    rows = rows.withColumn("end", F.least("next_start", F.col("start") + F.expr(f"INTERVAL {longest_step}")))
    rows = within_groups(rows, "run_id", order, prev=("mode", "end"))
    goes_on = F.coalesce((F.col("prev_mode") == F.col("mode")) & (F.col("prev_end") == F.col("start")), F.lit(False))
    rows = within_groups(rows, "run_id", order, running_sum={"no": F.when(goes_on, 0).otherwise(1)})
    stretches = rows.filter(F.col("mode").isNotNull()).groupBy("run_id", "scenario", "mode", "no")
    return stretches.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("no")


def _of_day(t: Column) -> Column:
    """Microseconds since midnight."""
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)
    return (seconds * _SECOND).cast("long")


def _turns(episodes: DataFrame, by: list[str]) -> DataFrame:
    """How many episodes begin and end at each time ``at`` of each ``day``, cut at midnight.

    ``carried`` counts those among the beginnings that only go on from the day before.
    """
    first, last = F.to_date("start"), F.to_date("end")
    pieces = episodes.select("*", F.explode(F.sequence(first, last)).alias("day")).select(
        *by,
        "day",
        F.when(F.col("day") == first, _of_day(F.col("start"))).otherwise(0).alias("from"),
        F.when(F.col("day") == last, _of_day(F.col("end"))).otherwise(_DAY).alias("to"),
        (F.col("day") > first).cast("long").alias("carried"),
    )
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    begin = F.struct(F.col("from").alias("at"), one.alias("began"), none.alias("ended"), "carried")
    end = F.struct(F.col("to").alias("at"), none.alias("began"), one.alias("ended"), none.alias("carried"))
    turns = pieces.filter(F.col("from") < F.col("to")).select(*by, "day", F.inline(F.array(begin, end)))
    return turns.groupBy(*by, "day", "at").agg(*[F.sum(c).alias(c) for c in ("began", "ended", "carried")])


def coinciding_modes(episodes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per scenario, its ``mode`` and the ``baseline_mode`` meanwhile: pairs of episodes that share time, and the hours.

    For an episode from s to e, the baseline episodes that share time with it are those begun before e less
    those ended by s. The time that it shares is the baseline time run up by e less that by s. A pair that
    goes on past midnight is counted on its first day only.
    """
    own = _turns(episodes, ["scenario", "mode"])
    other = _turns(baseline, ["mode"]).withColumnRenamed("mode", "baseline_mode")
    # the baseline's totals are needed at its own times and at those of ``episodes``
    asked = own.select("day", "at").distinct().join(other.select("day", "baseline_mode").distinct(), "day")
    times = other.unionByName(asked, allowMissingColumns=True).groupBy("day", "baseline_mode", "at")
    turns = ("began", "ended", "carried")
    times = times.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in turns])
    upto = Window.partitionBy("day", "baseline_mode").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.col("at").cast("double")
    totals = times.select(
        "day",
        "baseline_mode",
        "at",
        (F.sum("began").over(upto) - F.col("began")).alias("begun_before"),
        F.sum("ended").over(upto).alias("ended_by"),
        F.sum("carried").over(upto).alias("carried_over"),
        (at * F.sum(F.col("began") - F.col("ended")).over(upto) - F.sum(at * (F.col("began") - F.col("ended"))).over(upto)).alias("run_up"),
    )
    pairs = F.col("ended") * F.col("begun_before") - F.col("began") * F.col("ended_by") - F.col("carried") * F.col("carried_over")
    shared = F.sum((F.col("ended") - F.col("began")) * F.col("run_up")) / F.lit(3600.0 * _SECOND)
    both = own.join(totals, ["day", "at"]).groupBy("scenario", "mode", "baseline_mode")
    return both.agg(F.sum(pairs).alias("overlaps"), shared.alias("hours")).filter(F.col("overlaps") > 0)
