"""Keep the season classifiers up to date as months of telemetry arrive, and see when they no longer fit it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.columns import FEATURES, SEASON_MONTHS
from faultlens.operators import discretize, prepare, tan
from faultlens.operators.drift import bin_shift
from faultlens.operators.stored_counts import StoredCounts
from faultlens.plans import telemetry
from faultlens.plans.diagnosis import N_BINS_MAX, SEASONS, STRIDE, fit_bins, labelled_seasons, training_rows
from faultlens.session import cached, job_dir, source_dir
from faultlens.sources import tables


def rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training rows, stored by month, so that a month is read without the others."""
    rows = training_rows(tables.prepared_readings(spark, data_dir)).filter(F.col("label").isNotNull() & F.col("Month").isNotNull())
    path = job_dir(spark, "months", fresh=True)
    rows.write.partitionBy("Month").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def first_counts(rows: DataFrame) -> StoredCounts:
    """Choose cut points and features on labelled ``rows``, and count these."""
    with cached(rows):
        cuts, selected = fit_bins(rows)
        return StoredCounts.of(rows, [f for f, _ in selected], cuts)


def publish(counts: StoredCounts, rankings: DataFrame, season: str, path: str) -> tan.TanModel:
    """Fit the network with ranked costs; save its counts for later updates, and the classifier for scoring."""
    model = counts.fit(tan.class_costs(counts.classes(), rankings, season))
    counts.save(path)
    tan.save_classifier(model, counts.cuts, f"{path}/classifier")
    return model


def probability_table(model: tan.TanModel) -> DataFrame:
    """(feature, parent, label, parent_bin, bin, n, prob) of every probability table of the network.

    The root feature has no parent, and parent_bin 0.
    """
    columns = ("label", "parent_bin", "bin", "n", "prob")
    root = model.root_cpt.withColumn("parent_bin", F.lit(0)).select(F.lit(model.root).alias("feature"), F.lit(None).cast("string").alias("parent"), *columns)
    if model.child_cpts is None:
        return root
    parents = F.create_map(*[F.lit(x) for f, p in model.parents.items() if p for x in (f, p)])
    return root.unionByName(model.child_cpts.select("feature", parents[F.col("feature")].alias("parent"), *columns))


def incremental_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's network after its newest month was added to what it had learned from the others.

    The network of the other months is fitted and saved first. The update reads the saved counts and the
    newest month's rows only, and replaces the saved network. The newest month is the highest number
    among the season's months with rows; if there is no other, the network starts with it.
    """
    rows, rankings = rows_by_month(spark, data_dir), tables.saved_rankings(spark, data_dir)
    out_dir = source_dir(spark, "networks", data_dir)
    present = {r["Month"] for r in rows.select("Month").distinct().collect()}
    out = spark.createDataFrame(
        [], "season string, feature string, parent string, label string, parent_bin int, bin int, n long, prob double"
    )
    for season in SEASONS:
        *earlier, newest = sorted(present & set(SEASON_MONTHS[season])) or [None]
        if newest is None:
            continue
        path, new = f"{out_dir}/{season}", prepare.select_period(rows, [newest])
        if earlier:
            publish(first_counts(prepare.select_period(rows, earlier)), rankings, season, path)
            updated = StoredCounts.load(spark, path).with_rows(new)
        else:
            updated = first_counts(new)
        model = publish(updated, rankings, season, path)
        out = out.unionByName(probability_table(model).withColumn("season", F.lit(season)))
    return out


def season_cuts(seasons: dict[str, DataFrame]) -> dict[str, dict[str, list[float]]]:
    """The entropy cuts of every feature in each season, searched together."""
    names = {(season, f): f"{season}/{f}" for season in seasons for f in FEATURES}
    values = [
        discretize.fitting_values(rows, FEATURES).withColumn("feature", F.concat(F.lit(f"{season}/"), "feature")) for season, rows in seasons.items()
    ]
    found = discretize.value_cuts(reduce(DataFrame.unionByName, values), list(names.values()), N_BINS_MAX, STRIDE)
    return {season: {f: found[names[season, f]] for f in FEATURES} for season in seasons}


def telemetry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and feature, how far delivered raw readings have moved from the prepared telemetry.

    Readings are compared in the bins that the season's classifier uses, while the fan runs.
    """
    cuts = season_cuts(labelled_seasons(spark, data_dir))
    known = prepare.distinct_by_run(tables.prepared_readings(spark, data_dir).select("run_id", "seq", "Month", *FEATURES))
    new = prepare.coil_power(prepare.convert_units(telemetry.ingested(spark, data_dir))).withColumn("Month", F.month("ts"))
    running = F.col("FCU_WAT") > F.lit(0.1)
    return bin_shift(*(rows.filter(running).select("Month", *FEATURES) for rows in (known, new)), cuts, SEASON_MONTHS)
