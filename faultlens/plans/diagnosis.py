"""Fault diagnosis: train and test a cost-sensitive TAN classifier per season.

prepared telemetry -> training set of a season (transitions dropped, operating rows, normal
labels merged) -> entropy cuts and binning of 19 candidate features -> the 15 most informative
features -> stratified 80/20 split -> class costs from a saved ranking -> TAN fit -> prediction
of the test rows -> metrics.

The season's training set is cached while cuts and features are fitted; the split then stands in a
written table, so nothing stays cached once a job returns. Everything brought to the driver is
model-sized (cuts, feature scores, class counts, 105 pair weights). Jobs about one season take it as
an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.columns import FEATURES, NORMAL, SEASON_MONTHS
from faultlens.functions.rules import merge_normal
from faultlens.operators import discretize, metrics, prepare, tan
from faultlens.operators.labels import class_counts as count_classes
from faultlens.operators.prepare import distinct_by_run
from faultlens.plans import ranking, telemetry
from faultlens.session import cached, collected, source_dir, written
from faultlens.sources import tables
from faultlens.sources.results import read_ranking_csv, read_scenario_folder, write_csv

N_BINS_MAX = 5
N_FEATURES = 15
STRIDE = 10
TEST_SHARE = 0.2
SEED = 42
SEASONS = ("winter", "summer")
SCHEMES = ("equal", "ranked")
# Jobs score test rows whose bin never occurs in training (typically the null bin of a sparse
# missing value) by leaving out that one factor, so a single rare value cannot abort a run.
# The operator itself fails on such bins unless asked to skip them.
JOB_ON_UNSEEN = "skip"


def training_rows(prepared: DataFrame, target: str = "label_diagnosis") -> DataFrame:
    """The classifier's input of all months: run_id, seq, Month, label and the 19 candidate features.

    Transitions are dropped per run, then non-operating rows; both normal labels become ``Normal``;
    NULL labels are kept.
    """
    used = dict.fromkeys(["run_id", "seq", "Month", "Operational_mode", "slope", "FCU_WAT", target, *FEATURES])
    rows = prepare.drop_transitions(distinct_by_run(prepared.select(*used), whole_runs=True))
    return prepare.filter_operating(rows).select("run_id", "seq", "Month", merge_normal(F.col(target)).alias("label"), *FEATURES)


def training_set(prepared: DataFrame, season: str, target: str = "label_diagnosis") -> DataFrame:
    """A season's :func:`training_rows`, without their month."""
    return prepare.select_period(training_rows(prepared, target), SEASON_MONTHS[season]).drop("Month")


def labelled_seasons(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The labelled training rows of each season; runs are prepared once for all of them."""
    months = [m for season in SEASONS for m in SEASON_MONTHS[season]]
    rows = prepare.select_period(training_rows(tables.prepared_readings(spark, data_dir)), months)
    rows = written(rows.filter(F.col("label").isNotNull()), "training_rows")
    return {season: prepare.select_period(rows, SEASON_MONTHS[season]) for season in SEASONS}


@dataclass
class SeasonFit:
    """Everything of a season that does not depend on class costs."""

    season: str
    cuts: dict
    selected: list
    split: DataFrame

    @property
    def features(self) -> list[str]:
        return [f for f, _ in self.selected]

    def train(self) -> DataFrame:
        return self.split.filter(F.col("part") == "train")

    def test(self) -> DataFrame:
        return self.split.filter(F.col("part") == "test")

    def classes(self) -> list[str]:
        return [r["label"] for r in count_classes(self.split).orderBy("class_no").collect()]


def fit_bins(rows: DataFrame, n_bins_max: int = N_BINS_MAX, k: int = N_FEATURES, stride: int = STRIDE):
    """(entropy cuts of every feature, the ``k`` features whose bins tell most about the label)."""
    cuts = discretize.entropy_cuts(rows, FEATURES, n_bins_max, stride)
    mi = discretize.feature_mutual_info(discretize.bin_by_cuts(rows, cuts, FEATURES), FEATURES)
    return cuts, discretize.top_features(mi, k)


def fit_season(
    spark: SparkSession, data_dir: str, season: str, target: str = "label_diagnosis", train_only: bool = False
) -> SeasonFit:
    """:func:`fit_rows` on a season's labelled training rows."""
    rows = training_set(tables.prepared_readings(spark, data_dir), season, target)
    return fit_rows(rows.filter(F.col("label").isNotNull()), season, train_only)


def fit_rows(
    labelled: DataFrame,
    season: str,
    train_only: bool = False,
    n_bins_max: int = N_BINS_MAX,
    k: int = N_FEATURES,
    stride: int = STRIDE,
) -> SeasonFit:
    """Cuts, feature selection and split of a season.

    By default cuts and features are fitted on the whole season before the split; with
    ``train_only`` the split comes first and only training rows fit them, so test labels do not
    leak into the binning.
    """

    def binned(rows: DataFrame, *more: str) -> DataFrame:
        feats = [f for f, _ in selected]
        return discretize.bin_by_cuts(rows, cuts, feats).select("run_id", "seq", "label", *feats, *more)

    if train_only:
        with cached(labelled):
            parted = tan.stratified_split(labelled, TEST_SHARE, SEED)
        cuts, selected = fit_bins(parted.filter(F.col("part") == "train"), n_bins_max, k, stride)
        return SeasonFit(season, cuts, selected, binned(parted, "part"))
    with cached(labelled):
        cuts, selected = fit_bins(labelled, n_bins_max, k, stride)
        return SeasonFit(season, cuts, selected, tan.stratified_split(binned(labelled), TEST_SHARE, SEED))


def costs_for(spark: SparkSession, data_dir: str, fit: SeasonFit, scheme: str) -> dict[str, float]:
    rankings = tables.saved_rankings(spark, data_dir)
    return tan.class_costs(fit.classes(), rankings, fit.season, scheme)


def train_model(spark: SparkSession, data_dir: str, fit: SeasonFit, scheme: str = "ranked") -> tan.TanModel:
    costs = costs_for(spark, data_dir, fit, scheme)
    return tan.fit_tan(fit.train(), fit.features, costs)


def classify(fit: SeasonFit, model: tan.TanModel, on_unseen: str = "fail") -> DataFrame:
    return tan.tan_predict(fit.test(), model, on_unseen).select("run_id", "seq", "label", "prediction")


def report(scored: DataFrame, season: str, scheme: str, out_dir: str | None) -> DataFrame:
    """One metrics row for a run; writes the confusion matrix (true rows x predicted columns)."""
    classes = metrics.class_list(scored)
    if out_dir is not None:
        conf = metrics.confusion_matrix(scored, classes)
        wide = metrics.confusion_wide(conf, classes) if classes else conf
        write_csv(wide, f"{out_dir}/confusion_matrix_{season}_{scheme}")
    return metrics.rates(scored).select(F.lit(season).alias("season"), F.lit(scheme).alias("scheme"), "*")


def _empty_report(spark: SparkSession, season: str, scheme: str) -> DataFrame:
    return spark.createDataFrame(
        [(season, scheme, 0, None, None, None, None)],
        "season string, scheme string, rows long, accuracy double, far double, fnr double, mdr double",
    )


# ---- jobs ---------------------------------------------------------------------------------


def diagnosis_training_set(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's classifier input."""
    return training_set(tables.prepared_readings(spark, data_dir), season)


def class_counts(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's diagnosis classes with their row counts, in code-point order."""
    return count_classes(diagnosis_training_set(spark, data_dir, season))


def class_costs(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Cost of each class from the saved ranking; fails for an unranked class."""
    rows = diagnosis_training_set(spark, data_dir, season)
    classes = [r["label"] for r in count_classes(rows).orderBy("class_no").collect()]
    costs = tan.class_costs(classes, tables.saved_rankings(spark, data_dir), season, "ranked")
    return spark.createDataFrame(list(costs.items()), "label string, cost double")


def _long_bins(binned: DataFrame, features) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("bin")) for f in features])
    return binned.select("run_id", "seq", F.inline(pairs))


def bin_equal_width(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Equal-width bins (5, from 0) of the 19 features over the season's training set."""
    rows = diagnosis_training_set(spark, data_dir, season)
    return _long_bins(discretize.bin_equal_width(rows, FEATURES, N_BINS_MAX), FEATURES)


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label entropy in bits of each season's training set."""
    winter, summer = (rows.withColumn("season", F.lit(s)) for s, rows in labelled_seasons(spark, data_dir).items())
    both = winter.unionByName(summer)
    return discretize.label_entropy(both, by=("season",)).select("season", "entropy")


def split_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted label entropy within each feature's entropy-cut bins, per season."""
    out = None
    for s, labelled in labelled_seasons(spark, data_dir).items():
        with cached(labelled) as rows:
            cuts = discretize.entropy_cuts(rows, FEATURES, N_BINS_MAX, STRIDE)
            part = collected(discretize.split_entropy(rows, cuts, FEATURES))
        part = part.select(F.lit(s).alias("season"), "feature", "weighted_entropy")
        out = part if out is None else out.unionByName(part)
    return out


def split_candidates(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Candidate cut points of each feature on the season's stride sample."""
    with cached(diagnosis_training_set(spark, data_dir, season)) as rows:
        sample = discretize.stride_sample(discretize.fitting_values(rows, FEATURES), STRIDE)
    return discretize.split_candidates(sample).select("feature", "cut")


def entropy_cuts(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Greedy entropy cuts (up to 4 per feature) of the season's training set."""
    with cached(diagnosis_training_set(spark, data_dir, season)) as rows:
        return discretize.cuts_frame(spark, discretize.entropy_cuts(rows, FEATURES, N_BINS_MAX, STRIDE))


def bin_by_cuts(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Every row's bin per feature under the season's entropy cuts."""
    with cached(diagnosis_training_set(spark, data_dir, season)) as rows:
        cuts = discretize.entropy_cuts(rows, FEATURES, N_BINS_MAX, STRIDE)
    return _long_bins(discretize.bin_by_cuts(rows, cuts, FEATURES), FEATURES)


def feature_mutual_info(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Mutual information (nats) of each entropy-binned feature with the label."""
    with cached(diagnosis_training_set(spark, data_dir, season)) as rows:
        cuts = discretize.entropy_cuts(rows, FEATURES, N_BINS_MAX, STRIDE)
        return collected(discretize.feature_mutual_info(discretize.bin_by_cuts(rows, cuts, FEATURES), FEATURES))


def _selection_frame(spark: SparkSession, selected) -> DataFrame:
    return spark.createDataFrame([(i + 1, f, float(m)) for i, (f, m) in enumerate(selected)], "position int, feature string, mi double")


def select_features_entropy(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """The 15 features whose entropy-cut bins carry the most label information."""
    with cached(diagnosis_training_set(spark, data_dir, season)) as rows:
        return _selection_frame(spark, fit_bins(rows)[1])


def select_features_uniform(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """The 15 features whose equal-width bins carry the most label information."""
    rows = diagnosis_training_set(spark, data_dir, season)
    mi = discretize.feature_mutual_info(discretize.bin_equal_width(rows, FEATURES, N_BINS_MAX), FEATURES)
    return _selection_frame(spark, discretize.top_features(mi, N_FEATURES))


def stratified_split(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's labelled rows split 80/20 by class with seed 42."""
    rows = diagnosis_training_set(spark, data_dir, season).filter(F.col("label").isNotNull())
    with cached(rows.select("run_id", "seq", "label")) as labelled:
        return tan.stratified_split(labelled, TEST_SHARE, SEED)


def _season_model(spark: SparkSession, data_dir: str, season: str = "winter"):
    fit = fit_season(spark, data_dir, season)
    return fit, train_model(spark, data_dir, fit, "ranked")


def class_weights(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's class weights under ranked costs."""
    fit = fit_season(spark, data_dir, season)
    costs = costs_for(spark, data_dir, fit, "ranked")
    counts = {r["label"]: r["n"] for r in fit.train().groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    w = tan.class_weights(counts, {c: costs[c] for c in counts})
    return spark.createDataFrame([(c, counts[c], w[c]) for c in sorted(counts)], "label string, n long, weight double")


def pairwise_cmi(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Class-weighted conditional mutual information of every pair of selected features."""
    _, model = _season_model(spark, data_dir, season)
    return spark.createDataFrame(model.cmi, "feature_a string, feature_b string, cmi double")


def tan_structure(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Parent of each selected feature in the learned tree (NULL for the root)."""
    _, model = _season_model(spark, data_dir, season)
    rows = [(f, model.parents[f], i + 1) for i, f in enumerate(model.features)]
    return spark.createDataFrame(rows, "feature string, parent string, position int")


def class_priors(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Smoothed cost-weighted class priors."""
    _, model = _season_model(spark, data_dir, season)
    return model.priors.select("label", "prior")


def root_cpt(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """P(root bin | class) of the season's model."""
    _, model = _season_model(spark, data_dir, season)
    return model.root_cpt.select("label", "bin", "prob")


def child_cpts(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """P(bin | class, parent bin) of every non-root feature."""
    _, model = _season_model(spark, data_dir, season)
    return model.child_cpts.select("feature", "label", "parent_bin", "bin", "prob")


def tan_predict(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's test rows with the class predicted by the ranked-cost model."""
    fit, model = _season_model(spark, data_dir, season)
    return classify(fit, model, JOB_ON_UNSEEN)


def tan_classify(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """True and predicted labels of the season's test rows (ranked costs)."""
    return tan_predict(spark, data_dir, season)


def tan_classify_train_only(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """As tan_classify, with cuts and features fitted on the training rows only."""
    fit = fit_season(spark, data_dir, season, train_only=True)
    model = train_model(spark, data_dir, fit, "ranked")
    return classify(fit, model, JOB_ON_UNSEEN)


def detection_classify(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's classifier on the detection target (Normal against Fault), equal costs."""
    fit = fit_season(spark, data_dir, season, target="label_detection")
    return classify(fit, train_model(spark, data_dir, fit, "equal"), JOB_ON_UNSEEN)


def isolation_classify(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's classifier on the isolation target (Normal or a component group), equal costs."""
    fit = fit_season(spark, data_dir, season, target="label_isolation")
    return classify(fit, train_model(spark, data_dir, fit, "equal"), JOB_ON_UNSEEN)


def prediction_confidence(spark: SparkSession, data_dir: str, season: str = "winter", margin: float = 0.1) -> DataFrame:
    """How sure the classifier is of each test row, and which class comes second."""
    fit = fit_season(spark, data_dir, season)
    rows = tan.prediction_confidence(fit.test(), train_model(spark, data_dir, fit), JOB_ON_UNSEEN, margin)
    return rows.select("run_id", "seq", "label", "prediction", "share", "runner_up", "runner_up_share", "near_tie")


def rank_then_diagnose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the faults, then train and test the classifier with class costs from that fresh ranking.

    The ranking and each season's confusion matrix are written as CSV. A class without a weight in
    the ranking costs as little as the lowest ranked one.
    """
    out_dir = source_dir(spark, "rank_then_diagnose", data_dir)
    m, fir, norm = ranking.impact_tables(spark, data_dir)
    ranking.rank_and_write(m, fir, norm, ranking.explicit_weights(spark, data_dir), out_dir)
    out = spark.createDataFrame([], "season string, label string, cost double, ranked boolean, rows long, precision double, recall double")
    for season, labelled in labelled_seasons(spark, data_dir).items():
        fit = fit_rows(labelled, season)
        rows = {r["label"]: r["n"] for r in fit.split.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not rows:
            continue
        saved = read_ranking_csv(spark, f"{out_dir}/ranking_{season}", season).filter(F.col("exp_weight").isNotNull())
        weights = {r["label"]: r["exp_weight"] for r in saved.collect()}
        costs = {c: weights.get(c, min(weights.values())) for c in rows}
        scored = written(classify(fit, tan.fit_tan(fit.train(), fit.features, costs), JOB_ON_UNSEEN), "scored")
        report(scored, season, "fresh", out_dir)
        confusion = metrics.confusion_matrix(scored)
        classes = spark.createDataFrame(
            [(season, c, float(costs[c]), c in weights, n) for c, n in rows.items()], "season string, label string, cost double, ranked boolean, rows long"
        )
        part = classes.join(metrics.class_precision(confusion), "label", "left").join(metrics.class_recall(confusion), "label", "left")
        out = out.unionByName(part.fillna(0.0, ["precision", "recall"]))
    return out


def rank_and_diagnose_folder(spark: SparkSession, folder: str, weights: DataFrame) -> DataFrame:
    """Rank the faults and train the classifier from a ``folder`` of scenario CSV files without row keys.

    ``weights`` are the criterion weights of the ranking. The files' rows are stored as a data folder first,
    each file as one run, so every other job can run on them too. One row per season and label that was
    ranked or trained on. Fails if the fault-free scenario has no file or no rows in a season's month.
    """
    data_dir = source_dir(spark, "imported", folder)
    rows = read_scenario_folder(spark, folder, tables.PREPARED_SCHEMA, number_rows=True)
    rows.write.mode("overwrite").parquet(f"{data_dir}/fcu_prepared_readings.parquet")
    weights.write.mode("overwrite").parquet(f"{data_dir}/criterion_weights.parquet")
    trained = rank_then_diagnose(spark, data_dir).select("season", "label", "rows", "precision", "recall")
    out_dir = source_dir(spark, "rank_then_diagnose", data_dir)
    winter, summer = (read_ranking_csv(spark, f"{out_dir}/ranking_{season}", season) for season in SEASONS)
    ranked = winter.unionByName(summer).withColumn("rank", F.col("rank").cast("long"))
    both = ranked.join(trained, ["season", "label"], "full").fillna(0, ["rows"])
    return both.select("season", "label", "score", "rank", "exp_weight", "rows", "precision", "recall")


def save_season_classifier(labelled: DataFrame, rankings: DataFrame, season: str, path: str) -> bool:
    """Train on all labelled rows of a season with ranked costs and save the classifier; False if there are none."""
    with cached(labelled):
        classes = [r["label"] for r in count_classes(labelled).orderBy("class_no").collect()]
        if not classes:
            return False
        cuts, selected = fit_bins(labelled)
        features = [f for f, _ in selected]
        costs = tan.class_costs(classes, rankings, season)
        model = tan.fit_tan(discretize.bin_by_cuts(labelled, cuts, features), features, costs)
    tan.save_classifier(model, {f: cuts[f] for f in features}, path)
    return True


def save_classifiers(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Train and save a classifier for each season with labelled rows; where each one lies."""
    models, rankings = source_dir(spark, "classifiers", data_dir), tables.saved_rankings(spark, data_dir)
    seasons = labelled_seasons(spark, data_dir)
    return {s: f"{models}/{s}" for s, rows in seasons.items() if save_season_classifier(rows, rankings, s, f"{models}/{s}")}


def run_verdicts(predicted: DataFrame) -> DataFrame:
    """Per run of ``predicted`` (run_id, prediction): rows, share of Normal, and the fault predicted most often with its share."""
    counts = predicted.groupBy("run_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    normal = F.col("prediction") == F.lit(NORMAL)
    # most rows first, then byte order
    first = F.min(F.when(~normal, F.struct((-F.col("n")).alias("less"), F.col("prediction").alias("fault"))))
    runs = counts.groupBy("run_id").agg(
        F.sum("n").alias("scored_rows"), F.coalesce(F.sum(F.when(normal, F.col("n"))), F.lit(0)).alias("_normal"), first.alias("_first")
    )
    return runs.select(
        "run_id",
        "scored_rows",
        (F.col("_normal") / F.col("scored_rows")).alias("normal_share"),
        F.col("_first.fault").alias("top_fault"),
        (F.coalesce(-F.col("_first.less"), F.lit(0)) / F.col("scored_rows")).alias("fault_share"),
    )


def diagnose_raw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How normal each delivered raw run looks, and which fault it shows most.

    Classifiers learn from the prepared telemetry and are saved, one for each season; the raw runs are
    prepared and scored by the saved one of each row's season. Runs without rows to score have NULL
    shares.
    """
    models = save_classifiers(spark, data_dir)
    # their seq numbers the buckets in time order
    rows = prepare.filter_operating(prepare.drop_transitions(telemetry.prepared_from_raw(spark, data_dir)))
    rows = written(rows.select("run_id", "Month", *FEATURES), "operating")
    predicted = spark.createDataFrame([], "run_id long, prediction string")
    for season, path in models.items():
        model, cuts = tan.load_classifier(spark, path)
        own = discretize.bin_by_cuts(prepare.select_period(rows, SEASON_MONTHS[season]), cuts, model.features)
        predicted = predicted.unionByName(tan.tan_predict(own, model, JOB_ON_UNSEEN).select("run_id", "prediction"))
    runs = tables.raw_readings(spark, data_dir).groupBy("run_id").agg(F.min("scenario").alias("scenario"))
    return runs.join(run_verdicts(predicted), "run_id", "left").fillna(0, ["scored_rows"])


def _season_scored(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    fit, model = _season_model(spark, data_dir, season)
    return written(classify(fit, model, JOB_ON_UNSEEN), "scored")


def confusion_matrix(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """A season's test rows counted per (true, predicted) class."""
    return metrics.confusion_matrix(_season_scored(spark, data_dir, season))


def accuracy(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    return metrics.rates(_season_scored(spark, data_dir, season)).select("accuracy")


def false_alarm_rate(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    return metrics.rates(_season_scored(spark, data_dir, season)).select("far")


def false_negative_rate(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    return metrics.rates(_season_scored(spark, data_dir, season)).select("fnr")


def misdiagnosis_rate(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    return metrics.rates(_season_scored(spark, data_dir, season)).select("mdr")


def class_precision(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    return metrics.class_precision(metrics.confusion_matrix(_season_scored(spark, data_dir, season)))


def class_recall(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    return metrics.class_recall(metrics.confusion_matrix(_season_scored(spark, data_dir, season)))


def performance_report(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Metrics of the season's ranked-cost run; writes its confusion matrix."""
    return report(_season_scored(spark, data_dir, season), season, "ranked", source_dir(spark, "diagnosis", data_dir))


def _season_reports(spark: SparkSession, data_dir: str, schemes) -> DataFrame:
    out_dir = source_dir(spark, "diagnosis", data_dir)
    out = None
    for season, labelled in labelled_seasons(spark, data_dir).items():
        fit = fit_rows(labelled, season)
        has_rows = fit.split.limit(1).count() > 0
        for scheme in schemes:
            if has_rows:
                scored = written(classify(fit, train_model(spark, data_dir, fit, scheme), JOB_ON_UNSEEN), "scored")
                part = report(scored, season, scheme, out_dir)
            else:
                part = _empty_report(spark, season, scheme)
            out = part if out is None else out.unionByName(part)
    return out


def diagnosis_both_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both seasons under equal and ranked costs, metrics side by side."""
    return _season_reports(spark, data_dir, SCHEMES)


def fault_diagnosis_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis job as run in production: both seasons with ranked costs."""
    return _season_reports(spark, data_dir, ("ranked",))
