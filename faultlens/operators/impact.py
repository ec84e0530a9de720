"""Fault impact against the fault-free baseline, normalisation, weighted scores and ranking.

All tables here have one row per (season, scenario), a few dozen rows per season, so windows
partitioned by season and joins on season stay small however large the telemetry is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.columns import BASELINE_SCENARIO, CRITERIA, KPI_OF_CRITERION, NORMAL

NORMAL_SCORE = 100.0
RANK_POWER = 2


def fault_impact_ratio(monthly: DataFrame, seasons, baseline: str = BASELINE_SCENARIO) -> DataFrame:
    """(fault - baseline) / baseline per KPI and season; the raw fault value when the baseline is 0.

    The air-quality ratio is negated so that less fresh air counts as harm. Fails when a season
    has no baseline row; a baseline without readings in the month gives null ratios.
    """
    base = monthly.filter(F.col("scenario") == F.lit(baseline))
    present = {r["season"] for r in base.select("season").collect()}
    missing = [s for s in seasons if s not in present]
    if missing:
        raise ValueError(f"baseline scenario {baseline} has no row for season(s) {missing}")
    base = base.select("season", *[F.col(k).alias(f"b_{k}") for k in KPI_OF_CRITERION.values()])
    faults = monthly.filter(F.col("scenario") != F.lit(baseline))
    joined = faults.join(F.broadcast(base), "season", "left")
    exprs = []
    for crit in CRITERIA:
        kpi = KPI_OF_CRITERION[crit]
        f, b = F.col(kpi), F.col(f"b_{kpi}")
        ratio = (
            F.when(f.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when((b == 0) & (f == 0), F.lit(0.0))
            .when(b == 0, f)
            .otherwise((f - b) / b)
        )
        if crit == "iaq":
            ratio = -ratio + F.lit(0.0)
        exprs.append(ratio.alias(crit))
    return joined.select("season", "scenario", *exprs)


def normalize_impact(fir: DataFrame) -> DataFrame:
    """Clip negatives to 0, then scale each criterion to 0..100 within its season.

    A constant criterion becomes 0 on every row (NULL rows included); an all-NULL one stays NULL.
    """
    season = Window.partitionBy("season")
    clipped = fir.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in CRITERIA})
    exprs = []
    for c in CRITERIA:
        lo, hi = F.min(c).over(season), F.max(c).over(season)
        scaled = (
            F.when(hi.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise(F.lit(100.0) * (F.col(c) - lo) / (hi - lo))
        )
        exprs.append(scaled.alias(c))
    return clipped.select("season", "scenario", *exprs)


def weights_wide(weights: DataFrame) -> DataFrame:
    """(season, criterion, weight) rows -> one row per season with one column per criterion."""
    return weights.groupBy("season").pivot("criterion", list(CRITERIA)).agg(F.first("weight"))


def weighted_score(norm: DataFrame, weights: DataFrame) -> DataFrame:
    """score = sum of weight x normalised value over the five criteria; NULL if any value is NULL.

    ``weights`` has one row per season and a column per criterion.
    """
    w = weights.select("season", *[F.col(c).alias(f"w_{c}") for c in CRITERIA])
    joined = norm.join(F.broadcast(w), "season", "left")
    score = None
    for c in CRITERIA:
        term = F.col(f"w_{c}") * F.col(c)
        score = term if score is None else score + term
    return joined.select("season", "scenario", score.alias("score"))


def expected_weights(spark: SparkSession, seasons, share: float = 0.2) -> DataFrame:
    """Equal weights per criterion: the expectation of a flat Dirichlet draw over five criteria."""
    return spark.createDataFrame([(s, *([share] * len(CRITERIA))) for s in seasons], ["season", *CRITERIA])


def weighted_score_expected(norm: DataFrame, share: float = 0.2) -> DataFrame:
    """score = 0.2 x (sum of the five normalised values); NULL if any is NULL."""
    total = None
    for c in CRITERIA:
        total = F.col(c) if total is None else total + F.col(c)
    return norm.select("season", "scenario", (F.lit(share) * total).alias("score"))


def sampled_weights(spark: SparkSession, seasons, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Mean weight vector of ``n`` draws from a flat Dirichlet over the criteria, per season.

    A flat Dirichlet draw is a vector of independent Exp(1) variates divided by their sum. Each
    uniform variate is hashed from (seed, season, draw, criterion), so the draws do not depend
    on how Spark partitions the range, and the same seed gives the same weights.
    """
    draws = spark.range(n).select(F.col("id").alias("draw"))
    draws = draws.select("draw", F.explode(F.array(*[F.lit(s) for s in seasons])).alias("season"))
    two53 = float(2**53)
    expo = {}
    for i, c in enumerate(CRITERIA):
        h = F.xxhash64(F.lit(seed), F.col("season"), F.col("draw"), F.lit(i))
        u = (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(two53)
        expo[c] = -F.log(u)
    total = None
    for c in CRITERIA:
        total = expo[c] if total is None else total + expo[c]
    shares = draws.select("season", *[(expo[c] / total).alias(c) for c in CRITERIA])
    return shares.groupBy("season").agg(*[F.avg(c).alias(c) for c in CRITERIA])


def weight_draws(weights: DataFrame, concentration: float = 5.0, n: int = 10_000, seed: int = 42) -> DataFrame:
    """(season, draw, one column per criterion): ``n`` seeded Dirichlet draws around each season's weights.

    A criterion's parameter is its weight times ``concentration``: the larger, the closer the draws
    stay to the weights. Size depends on ``n`` and the number of seasons alone.
    """
    parts = []
    for row in weights.orderBy("season").collect():
        shares = np.random.default_rng(seed).dirichlet([concentration * row[c] for c in CRITERIA], n)
        parts.append(pd.DataFrame(shares, columns=list(CRITERIA)).assign(season=row["season"], draw=range(n)))
    return weights.sparkSession.createDataFrame(pd.concat(parts))


def ranking_robustness(norm: DataFrame, draws: DataFrame) -> DataFrame:
    """Per season and scenario, over the weight vectors of ``draws``: mean score, mean rank and share of first places.

    Ties share the lowest rank. A scenario with a NULL criterion is not ranked and gets NULLs.
    """
    values = norm.select("season", "scenario", *[F.col(c).alias(f"v_{c}") for c in CRITERIA])
    # a few dozen scenarios meet each draw of their season
    scored = draws.join(F.broadcast(values.dropna(subset=[f"v_{c}" for c in CRITERIA])), "season")
    scored = scored.select("season", "draw", "scenario", sum(F.col(c) * F.col(f"v_{c}") for c in CRITERIA).alias("score"))
    rank = F.rank().over(Window.partitionBy("season", "draw").orderBy(F.desc("score")))
    means = scored.withColumn("rank", rank).groupBy("season", "scenario").agg(
        F.avg("score").alias("score"),
        F.avg("rank").alias("mean_rank"),
        F.avg((F.col("rank") == 1).cast("double")).alias("first_share"),
    )
    return norm.select("season", "scenario").join(means, ["season", "scenario"], "left")


def rank_faults(scores: DataFrame, normal_score: float = NORMAL_SCORE, seasons: DataFrame | None = None) -> DataFrame:
    """Add the class ``Normal`` at score 100 to each season and rank by score, largest first.

    ``seasons`` names the seasons to rank (default: those of the scores), so that one without any
    fault scenario still ranks ``Normal``.
    rank = 1 + number of rows of the season with a strictly larger score; ties share it; a NULL
    score has a NULL rank.
    """
    seasons = (scores if seasons is None else seasons).select("season").distinct()
    normal = seasons.select("season", F.lit(NORMAL).alias("label"), F.lit(normal_score).alias("score"))
    rows = scores.select("season", F.col("scenario").alias("label"), "score").unionByName(normal)
    order = Window.partitionBy("season").orderBy(F.desc_nulls_last("score"))
    rank = F.when(F.col("score").isNotNull(), F.rank().over(order).cast("long"))
    return rows.withColumn("rank", rank)


def rank_weights(ranked: DataFrame, power: int = RANK_POWER) -> DataFrame:
    """exp_weight = (m - rank + 1)^p / sum of these over the season's non-NULL ranks; m counts all rows."""
    season = Window.partitionBy("season")
    m = F.count(F.lit(1)).over(season)
    raw = F.pow(m - F.col("rank") + F.lit(1), F.lit(float(power)))
    with_raw = ranked.withColumn("_w", raw)
    return with_raw.withColumn("exp_weight", F.col("_w") / F.sum("_w").over(season)).drop("_w")


def compare_rankings(new: DataFrame, saved: DataFrame) -> DataFrame:
    """Full outer match of a new ranking with a saved one on (season, label)."""
    old = saved.dropDuplicates().select(
        "season", "label", F.col("rank").alias("old_rank"), F.col("exp_weight").alias("old_weight")
    )
    fresh = new.select(
        "season", "label", F.col("rank").alias("new_rank"), F.col("exp_weight").alias("new_weight"), F.lit(True).alias("_n")
    )
    old = old.withColumn("_o", F.lit(True))
    j = fresh.join(old, ["season", "label"], "full_outer")
    status = F.when(F.col("_n") & F.col("_o"), "both").when(F.col("_n"), "new_only").otherwise("saved_only")
    return j.select(
        "season",
        "label",
        "old_rank",
        "new_rank",
        (F.col("new_rank").cast("double") - F.col("old_rank")).alias("rank_change"),
        "old_weight",
        "new_weight",
        status.alias("status"),
    )
