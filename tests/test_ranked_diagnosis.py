"""Confidence of predictions, and diagnosis with class costs from a ranking made in the same flow."""

import pytest

from faultlens.operators import discretize, tan
from faultlens.plans import diagnosis


def test_confidence_shares(spark):
    rows = [(i, i, "ab"[i % 2], 1 + (i % 2 if i % 5 else 0), 1 + i % 3) for i in range(60)]
    df = spark.createDataFrame(rows, "run_id long, seq long, label string, x int, y int")
    model = tan.fit_tan(df, ["x", "y"], {"a": 1.0, "b": 1.0})
    predicted = {r.seq: r.prediction for r in tan.tan_predict(df, model).collect()}
    for r in tan.prediction_confidence(df, model, margin=0.3).collect():
        assert r.prediction == predicted[r.seq] and {r.prediction, r.runner_up} == {"a", "b"}
        assert r.share >= r.runner_up_share and r.share + r.runner_up_share == pytest.approx(1)
        assert r.near_tie == (r.share - r.runner_up_share < 0.3)
    only = df.where("label = 'a'")
    one = tan.prediction_confidence(only, tan.fit_tan(only, ["x", "y"], {"a": 1.0})).first()
    assert (one.share, one.runner_up, one.runner_up_share, one.near_tie) == (1.0, None, 0.0, False)


def test_ranking_feeds_the_classifier(spark, small_dir):
    rows = diagnosis.rank_then_diagnose(spark, small_dir).collect()
    assert {r.season for r in rows} == {"winter", "summer"}
    for season in ("winter", "summer"):
        own = [r for r in rows if r.season == season]
        assert len({r.label for r in own}) == len(own) and all(r.rows > 0 for r in own)
        assert max(own, key=lambda r: r.cost).label == "Normal"
        assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in own)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_saved_classifier_predicts_the_same(spark, tmp_path):
    rows = [(i, i, "ab"[i % 2], float(i % 2 if i % 5 else 0), float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "run_id long, seq long, label string, x double, y double")
    cuts = {"x": [0.5], "y": [0.5, 1.5]}
    binned = discretize.bin_by_cuts(df, cuts, ["x", "y"])
    model = tan.fit_tan(binned, ["x", "y"], {"a": 1.0, "b": 2.0})
    tan.save_classifier(model, cuts, str(tmp_path / "model"))
    loaded, saved_cuts = tan.load_classifier(spark, str(tmp_path / "model"))
    assert saved_cuts == cuts
    again = tan.tan_predict(discretize.bin_by_cuts(df, saved_cuts, loaded.features), loaded)
    assert sorted(again.select("seq", "prediction").collect()) == sorted(tan.tan_predict(binned, model).select("seq", "prediction").collect())


def test_verdict_of_each_run(spark):
    predicted = [(1, "Normal"), (1, "b"), (1, "a"), (1, "Normal"), (2, "Normal"), (3, "b"), (3, "b"), (3, "a")]
    got = diagnosis.run_verdicts(spark.createDataFrame(predicted, "run_id long, prediction string"))
    assert sorted(map(tuple, got.collect())) == [(1, 4, 0.5, "a", 0.25), (2, 1, 1.0, None, 0.0), (3, 3, 0.0, "b", pytest.approx(2 / 3))]


def test_every_raw_run_is_diagnosed(spark, small_dir):
    rows = diagnosis.diagnose_raw_runs(spark, small_dir).collect()
    runs = spark.read.parquet(f"{small_dir}/fcu_raw_readings.parquet").select("run_id").distinct().count()
    assert len(rows) == len({r.run_id for r in rows}) == runs and any(r.scored_rows for r in rows)
    for r in rows:
        assert (r.normal_share is None) == (r.scored_rows == 0)
        assert r.scored_rows == 0 or r.normal_share + r.fault_share <= 1 + 1e-9


def test_a_folder_without_the_baseline_is_not_ranked(spark, tmp_path):
    (tmp_path / "FCU_Fault.csv").write_text("Datetime,Month,FCU_WAT\n2023-01-02 03:00:00,1,5\n")
    weights = spark.createDataFrame([("winter", "fan", 1.0)], "season string, criterion string, weight double")
    with pytest.raises(ValueError, match="baseline"):
        diagnosis.rank_and_diagnose_folder(spark, str(tmp_path), weights)
