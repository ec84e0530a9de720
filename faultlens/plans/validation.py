"""Judge the diagnosis classifier on runs that it never saw, smooth its diagnoses along a run, and calibrate its confidence.

Neighbouring rows of one run are much alike, so a split by rows lets the classifier meet its test rows
in training. Here every run lies wholly in one fold, and each fold is diagnosed by a classifier that
learned from the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.columns import FEATURES
from faultlens.operators import discretize, metrics, tan
from faultlens.operators.calibration import apply_steps, fit_steps
from faultlens.operators.ordered import positions
from faultlens.operators.smoothing import smooth_runs
from faultlens.plans.diagnosis import JOB_ON_UNSEEN, N_BINS_MAX, N_FEATURES, SEED, STRIDE, fit_rows, labelled_seasons, train_model
from faultlens.session import source_dir, written
from faultlens.sources import tables

FOLDS = 5
SWITCH_PENALTY = 5.0


def deal_runs(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """(run_id, fold) with folds from 1, whose sizes differ by at most the rows of the largest run.

    Runs are dealt in turn from the largest to the smallest, equal ones in a seeded order. So each fold
    gets at most one run more than another, and what it gains in one turn it cannot exceed in the next.
    """
    runs = rows.groupBy("run_id").agg((-F.count(F.lit(1))).alias("_less")).withColumn("_h", F.xxhash64(F.lit(seed), "run_id"))
    dealt = positions(runs.withColumn("_all", F.lit(0)), ["_all"], ["_less", "_h", "run_id"])
    return dealt.select("run_id", (F.col("pos") % folds + 1).cast("int").alias("fold"))


def fit_without_each_fold(rows: DataFrame, folds: int, rankings: DataFrame, season: str) -> dict[int, tuple[tan.TanModel, dict]]:
    """For each fold, the classifier and cut points that the other folds' ``rows`` give; none if they have no rows.

    The cuts of all classifiers are searched together: a feature's values without one fold are a series of
    their own, sampled from one sort of all values. So are their bins scored and counted.
    """
    others = {k: rows.filter(F.col("fold") != k) for k in range(1, folds + 1)}
    names = {(k, f): f"{k}/{f}" for k in others for f in FEATURES}
    values = discretize.fitting_values(rows, FEATURES, keys=("run_id", "seq", "fold"))
    found = discretize.sample_cuts(discretize.stride_samples_without(values, folds, "fold", STRIDE), list(names.values()), N_BINS_MAX)
    cuts = {k: {f: found[names[k, f]] for f in FEATURES} for k in others}

    binned = {k: discretize.bin_by_cuts(part, cuts[k], FEATURES) for k, part in others.items()}
    bins = reduce(DataFrame.unionByName, (discretize.long_bins(part, FEATURES, lambda f, k=k: names[k, f]) for k, part in binned.items()))
    info = {r["feature"]: r["mi"] for r in discretize.bin_mutual_info(bins).collect()}
    chosen = {}
    for k in others:
        own = [(f, info[names[k, f]]) for f in FEATURES if names[k, f] in info]
        chosen[k] = [f for f, _ in sorted(own, key=lambda x: (-round(x[1], discretize.TIE_DECIMALS), x[0]))[:N_FEATURES]]
    chosen = {k: features for k, features in chosen.items() if features}
    if not chosen:
        return {}
    counts = (tan.bin_counts(binned[k], features).withColumn("fold", F.lit(k)) for k, features in chosen.items())
    counts = written(reduce(DataFrame.unionByName, counts), "fold_counts")
    models = {}
    for k, features in chosen.items():
        own = counts.filter(F.col("fold") == k)
        classes = sorted(r["label"] for r in own.select("label").distinct().collect())
        models[k] = tan.fit_counts(own, features, tan.class_costs(classes, rankings, season)), cuts[k]
    return models


def diagnosed_folds(spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Every labelled row of both seasons with its fold, its prediction and the scores of all ``classes``.

    Cut points, features and costs are chosen anew for each fold, from the other folds only. A fold has
    NULL predictions if the others have no rows.
    """
    rankings = tables.saved_rankings(spark, data_dir)
    shape = "season string, run_id long, seq long, fold int, label string, prediction string, scores array<double>, classes array<string>"
    out = spark.createDataFrame([], shape)
    for season, labelled in labelled_seasons(spark, data_dir).items():
        rows = written(labelled.join(deal_runs(labelled, folds, seed), "run_id"), "folds")
        models = fit_without_each_fold(rows, folds, rankings, season)
        for fold in range(1, folds + 1):
            own = rows.filter(F.col("fold") == fold).withColumn("season", F.lit(season))
            if fold in models:
                model, cuts = models[fold]
                own = tan.tan_predict(discretize.bin_by_cuts(own, cuts, model.features), model, JOB_ON_UNSEEN, scores="scores")
                own = own.withColumn("classes", F.array(*[F.lit(c) for c in model.classes]))
            out = out.unionByName(own.drop("Month", *FEATURES), allowMissingColumns=True)
    return written(out, "diagnosed_folds")


def grouped_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and run, how many of its rows a classifier that never saw the run diagnoses rightly.

    Each row's prediction is written too, and the rates of each season and fold.
    """
    out_dir = source_dir(spark, "cross_validation", data_dir)
    rows = diagnosed_folds(spark, data_dir).drop("scores", "classes")
    rows.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    judged = [r for r in rows.filter("prediction is not null").select("season", "fold").distinct().collect()]
    rates = [
        metrics.rates(rows.filter((F.col("season") == season) & (F.col("fold") == fold))).select(F.lit(season).alias("season"), F.lit(fold).alias("fold"), "*")
        for season, fold in judged
    ]
    if rates:
        reduce(DataFrame.unionByName, rates).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/rates")
    hit = F.when(F.col("prediction").isNotNull(), (F.col("prediction") == F.col("label")).cast("long"))
    return rows.groupBy("season", "run_id", "fold").agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("hits"))


def smoothed_diagnosis(spark: SparkSession, data_dir: str, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Each row's own diagnosis beside the one in the likeliest sequence along its run."""
    smoothed = smooth_runs(diagnosed_folds(spark, data_dir), penalty, by=("season", "run_id"))
    return smoothed.select("run_id", "seq", "season", "label", "prediction", "smoothed")


def halved(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """``rows`` with ``part``: every other row of a season, in a seeded order, is there to fit and the next to apply."""
    ordered = positions(rows.withColumn("_h", F.xxhash64(F.lit(seed), "run_id", "seq")), ["season"], ["_h", "run_id", "seq"], "_pos")
    return ordered.withColumn("part", F.when(F.col("_pos") % 2 == 0, "fit").otherwise("apply")).drop("_h", "_pos")


def calibrated_confidence(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The classifier's share for each test row beside how often diagnoses of such a share are right.

    Half of a season's test rows fit the confidences, the others show how well they hold. The fitted steps
    are written as a table of (season, lowest_share, confidence).
    """
    judged = spark.createDataFrame([], "run_id long, seq long, season string, share double, hit boolean")
    for season, labelled in labelled_seasons(spark, data_dir).items():
        if labelled.isEmpty():
            continue
        fit = fit_rows(labelled, season)
        rows = tan.prediction_confidence(fit.test(), train_model(spark, data_dir, fit), JOB_ON_UNSEEN)
        judged = judged.unionByName(rows.select("run_id", "seq", F.lit(season).alias("season"), "share", (F.col("prediction") == F.col("label")).alias("hit")))
    judged = written(halved(judged, seed), "judged")
    seasons = [r["season"] for r in judged.select("season").distinct().collect()]
    steps = {season: fit_steps(judged.filter((F.col("season") == season) & (F.col("part") == "fit"))) for season in seasons}
    saved = [(season, *step) for season, own in steps.items() for step in own]
    saved = spark.createDataFrame(saved, "season string, lowest_share double, confidence double")
    saved.coalesce(1).write.mode("overwrite").parquet(f"{source_dir(spark, 'calibration', data_dir)}/steps")
    parts = [apply_steps(judged.filter(F.col("season") == season), own) for season, own in steps.items()]
    return reduce(DataFrame.unionByName, parts, apply_steps(judged.limit(0), []))
