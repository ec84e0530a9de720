"""Learning and forgetting months by their counts, against training on the rows themselves."""

import pytest
from pyspark.sql import functions as F

from faultlens.operators import discretize, tan
from faultlens.operators.stored_counts import StoredCounts
from faultlens.plans import upkeep

FEATS, CUTS = ["x", "y", "z"], {"x": [0.5], "y": [0.5, 1.5], "z": []}
COSTS = {"a": 1.0, "b": 2.0, "new": 0.5}


def months(spark):
    """Two months; the second brings a label and a missing value that the first lacks."""
    rows = [(i, i, 1, "ab"[i % 2], float(i % 2 if i % 5 else 0), float(i % 3), 1.0) for i in range(60)]
    rows += [(i, i, 2, ("a", "new")[i % 2], None if i % 7 == 0 else 1.0, float(i % 2), 2.0) for i in range(60, 100)]
    both = spark.createDataFrame(rows, "run_id long, seq long, Month int, label string, x double, y double, z double")
    return both.where("Month = 1"), both.where("Month = 2"), both


def table(model):
    return {tuple(r)[:5]: tuple(r)[5:] for r in upkeep.probability_table(model).collect()}


def test_added_months_equal_training_on_all_rows(spark, tmp_path):
    first, second, both = months(spark)
    StoredCounts.of(first, FEATS, CUTS).save(str(tmp_path / "network"))
    stored = StoredCounts.load(spark, str(tmp_path / "network"))
    updated = stored.with_rows(second)
    whole = tan.fit_tan(discretize.bin_by_cuts(both, CUTS, FEATS), FEATS, COSTS)
    model = updated.fit(COSTS)
    assert model.parents == whole.parents and model.weights == pytest.approx(whole.weights)
    got, expected = table(model), table(whole)
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)

    def counts(of):
        return sorted(map(tuple, of.counts.select("label", "a", "b", "u", "v", "n").collect()))

    assert counts(updated.without_rows(second)) == counts(stored)
    with pytest.raises(Exception, match="never learned"):
        stored.without_rows(second)


def test_every_row_counts_once_for_each_feature(spark, small_dir):
    found = upkeep.incremental_classifier(spark, small_dir)
    rows = upkeep.rows_by_month(spark, small_dir)
    for season, months in (("winter", [11, 12, 1, 2]), ("summer", [6, 7, 8, 9])):
        sizes = {r.label: r.n for r in rows.where(F.col("Month").isin(months)).groupBy("label").agg(F.count("*").alias("n")).collect()}
        own = found.where(F.col("season") == season).groupBy("feature", "label").agg(F.sum("n").alias("n")).collect()
        assert len({r.feature for r in own}) == 15 and all(r.n == sizes[r.label] for r in own) and {r.label for r in own} == set(sizes)
