"""How far new readings have moved from those a classifier learned from, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.operators.discretize import cut_bin

Cuts = dict[str, dict[str, list[float]]]


def bin_shift(known: DataFrame, new: DataFrame, cuts: Cuts, months: dict[str, tuple[int, ...]]) -> DataFrame:
    """(season, feature, known_rows, new_rows, drift) for the features that ``cuts`` names in each season.

    ``drift`` compares the shares of both sides' rows in each bin, missing values having a bin of their
    own: the sum of (q - p) ln(q / p), with one row added to every bin so that none is empty. It is 0 for
    equal shares and NULL if a side has no rows. Rows outside every season's ``months`` play no part.
    """

    def bins(season: str) -> Column:
        own = cuts[season].items()
        return F.array(*[F.struct(F.lit(season).alias("season"), F.lit(f).alias("feature"), cut_bin(F.col(f), c).alias("bin")) for f, c in own])

    both = known.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    # one look at each row, whatever its season
    placed = F.coalesce(*[F.when(F.col("Month").isin(list(months[season])), bins(season)) for season in cuts])
    counts = both.select("_new", F.inline(placed)).groupBy("season", "feature", "bin").agg(
        F.count_if(F.col("_new") == 0).alias("known"), F.count_if(F.col("_new") == 1).alias("new")
    )
    every = [(season, f, b, len(c) + 2) for season, own in cuts.items() for f, c in own.items() for b in range(1, len(c) + 3)]
    every = known.sparkSession.createDataFrame(every, "season string, feature string, bin int, bins int")
    filled = every.join(counts, ["season", "feature", "bin"], "left").fillna(0, ["known", "new"])
    totals = filled.groupBy("season", "feature").agg(
        F.sum("known").alias("known_rows"), F.sum("new").alias("new_rows"), F.first("bins").alias("bins"), F.collect_list(F.struct("known", "new")).alias("in_bins")
    )

    def term(b: Column) -> Column:
        p = (b["known"] + 1) / (F.col("known_rows") + F.col("bins"))
        q = (b["new"] + 1) / (F.col("new_rows") + F.col("bins"))
        return (q - p) * F.log(q / p)

    drift = F.aggregate("in_bins", F.lit(0.0), lambda total, b: total + term(b))
    drift = F.when((F.col("known_rows") > 0) & (F.col("new_rows") > 0), drift)
    return totals.select("season", "feature", "known_rows", "new_rows", drift.alias("drift"))
