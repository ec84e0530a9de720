"""Labels, impact ratios, ranking and evaluation measures on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from faultlens.columns import CRITERIA
from faultlens.operators import impact, labels, metrics

LABEL_INPUT = (
    "scenario string, P_cooling double, P_heating double, FCU_CVLV double, FCU_CVLV_DM double, "
    "FCU_HVLV double, FCU_HVLV_DM double, FCU_DMPR double, FCU_DMPR_DM double, FCU_CLG_GPM double, FCU_HTG_GPM double"
)


def label_rows(spark, rows):
    base = dict(P_cooling=0.0, P_heating=0.0, FCU_CVLV=0.0, FCU_CVLV_DM=0.0, FCU_HVLV=0.0, FCU_HVLV_DM=0.0)
    base.update(FCU_DMPR=0.0, FCU_DMPR_DM=0.0, FCU_CLG_GPM=0.0, FCU_HTG_GPM=0.0)
    names = [c.split()[0] for c in LABEL_INPUT.split(", ")]
    data = []
    for scenario, values in rows:
        r = dict(base, scenario=scenario, **values)
        data.append(tuple(r[n] for n in names))
    return labels.with_labels(spark.createDataFrame(data, LABEL_INPUT))


def test_detection_isolation_diagnosis_rules(spark):
    cases = [
        ("FCU_FaultFree", {}, ("Normal old", "Normal old", "Normal old")),
        ("FCU_FilterRestriction_10%", {}, ("Fault", "Fault Air Duct system", "FCU_FilterRestriction_10%")),
        ("FCU_SensorBias_RMTemp_+2C", {}, ("Fault", "Fault RM_TEMP bias", "FCU_SensorBias_RMTemp_+2C")),
        ("FCU_Fouling_Cooling_Waterside_30", {"P_cooling": 49.9}, ("Normal new", "Normal new", "Normal new")),
        ("FCU_Fouling_Cooling_Waterside_30", {"P_cooling": 50.0}, ("Fault", "Fault Piping system", "FCU_Fouling_Cooling_Waterside_30")),
        ("FCU_Fouling_Heating_Waterside_30", {"P_heating": None}, ("Fault", "Fault Piping system", "FCU_Fouling_Heating_Waterside_30")),
        ("FCU_VLVStuck_Cooling_50", {"FCU_CVLV": 0.5, "FCU_CVLV_DM": 0.51}, ("Normal new", "Normal new", "Normal new")),
        ("FCU_VLVStuck_Cooling_50", {"FCU_CVLV": 0.5, "FCU_CVLV_DM": 0.53}, ("Fault", "Fault CC", "FCU_VLVStuck_Cooling_50")),
        ("FCU_OADMPRStuck_20", {"FCU_DMPR": 0.2, "FCU_DMPR_DM": 0.2}, ("Normal new", "Normal new", "Normal new")),
        ("FCU_OADMPRLeak_20", {}, ("Fault", "Fault OAD", "FCU_OADMPRLeak_20")),
        ("FCU_VLVLeak_Cooling_50", {"FCU_CLG_GPM": 0.5 * 0.36 * 1.05 + 1e-9}, ("Normal new", "Normal new", "Normal new")),
        ("FCU_VLVLeak_Cooling_50", {"FCU_CLG_GPM": 0.1}, ("Fault", "Fault CC", "FCU_VLVLeak_Cooling_50")),
        ("FCU_VLVLeak_Heating_20", {"FCU_HTG_GPM": 0.02}, ("Normal new", "Normal new", "Normal new")),
        ("FCU_Control_Unstable", {}, ("Fault", "Fault Control system", "FCU_Control_Unstable")),
        ("FCU_Unknown_Fault", {}, (None, None, None)),
        ("FCU_FaultFreeish", {}, (None, None, None)),
    ]
    out = label_rows(spark, [(s, v) for s, v, _ in cases]).collect()
    for (s, v, expected), r in zip(cases, out):
        assert (r["label_detection"], r["label_isolation"], r["label_diagnosis"]) == expected, (s, v)


def test_merge_normal_labels(spark):
    df = spark.createDataFrame([("Normal old", "Normal new", "Fault CC"), (None, "Normal", "x")], "a string, b string, c string")
    got = [tuple(r) for r in labels.merge_normal_labels(df, ("a", "b", "c")).collect()]
    assert got == [("Normal", "Normal", "Fault CC"), (None, "Normal", "x")]


def monthly(spark, rows):
    schema = "season string, scenario string, days long, heating_kwh double, cooling_kwh double, fan_wh double, comfort_dt double, iaq_ratio double"
    return spark.createDataFrame(rows, schema)


def test_impact_ratio_zero_baseline_and_air_sign(spark):
    m = monthly(
        spark,
        [
            ("winter", "FCU_FaultFree", 3, 10.0, 0.0, 100.0, 2.0, 0.5),
            ("winter", "F1", 3, 15.0, 2.0, 100.0, None, 0.25),
            ("winter", "F2", 3, 5.0, 0.0, 150.0, 1.0, 1.0),
        ],
    )
    fir = {r["scenario"]: r for r in impact.fault_impact_ratio(m, ["winter"]).collect()}
    assert (fir["F1"]["heating"], fir["F1"]["cooling"], fir["F1"]["fan"], fir["F1"]["comfort"], fir["F1"]["iaq"]) == (
        0.5,
        2.0,
        0.0,
        None,
        0.5,
    )
    assert (fir["F2"]["heating"], fir["F2"]["cooling"], fir["F2"]["iaq"]) == (-0.5, 0.0, -1.0)
    with pytest.raises(ValueError):
        impact.fault_impact_ratio(m.filter(F.col("scenario") != "FCU_FaultFree"), ["winter"])


def test_normalise_clips_and_scales(spark):
    fir = spark.createDataFrame(
        [("winter", "A", -1.0, 2.0, 3.0, None, 0.0), ("winter", "B", 1.0, 4.0, 3.0, 1.0, 0.0), ("winter", "C", 3.0, 0.0, 3.0, 2.0, 0.0)],
        "season string, scenario string, heating double, cooling double, fan double, comfort double, iaq double",
    )
    got = {r["scenario"]: tuple(r[c] for c in CRITERIA) for r in impact.normalize_impact(fir).collect()}
    assert got["A"] == (0.0, 50.0, 0.0, None, 0.0)
    assert got["B"] == (pytest.approx(100 / 3), 100.0, 0.0, 0.0, 0.0)
    assert got["C"] == (100.0, 0.0, 0.0, 100.0, 0.0)


def test_rank_ties_and_weights(spark):
    scores = spark.createDataFrame(
        [("winter", "A", 40.0), ("winter", "B", 40.0), ("winter", "C", 10.0), ("winter", "D", None)],
        "season string, scenario string, score double",
    )
    ranked = {r["label"]: r for r in impact.rank_weights(impact.rank_faults(scores)).collect()}
    assert {k: v["rank"] for k, v in ranked.items()} == {"Normal": 1, "A": 2, "B": 2, "C": 4, "D": None}
    raw = {"Normal": 25.0, "A": 16.0, "B": 16.0, "C": 4.0}
    total = sum(raw.values())
    for k, v in raw.items():
        assert ranked[k]["exp_weight"] == pytest.approx(v / total)
    assert ranked["D"]["exp_weight"] is None


def test_sampled_weights_are_seeded_and_near_the_expectation(spark):
    a = impact.sampled_weights(spark, ["winter", "summer"], n=10_000, seed=42).orderBy("season").collect()
    b = impact.sampled_weights(spark, ["winter", "summer"], n=10_000, seed=42).orderBy("season").collect()
    assert a == b
    for r in a:
        assert sum(r[c] for c in CRITERIA) == pytest.approx(1.0)
        for c in CRITERIA:
            assert r[c] == pytest.approx(0.2, abs=0.01)


SCORED = [
    ("Normal", "Normal"),
    ("Normal", "F1"),
    ("F1", "F1"),
    ("F1", "F2"),
    ("F2", "Normal"),
    ("F2", "F2"),
    ("F1", "Normal"),
]


def test_confusion_and_rates(spark):
    scored = spark.createDataFrame(SCORED, "label string, prediction string")
    conf = {(r["label"], r["prediction"]): r["count"] for r in metrics.confusion_matrix(scored, ["F1", "F2", "F3", "Normal"]).collect()}
    assert len(conf) == 16 and sum(conf.values()) == len(SCORED)
    assert conf[("F3", "F3")] == 0 and conf[("F1", "Normal")] == 1
    r = metrics.rates(scored).first()
    assert r["rows"] == 7
    assert r["accuracy"] == pytest.approx(300 / 7)
    assert r["far"] == pytest.approx(50.0)
    assert r["fnr"] == pytest.approx(200 / 3)  # rows predicted Normal that are faults
    assert r["mdr"] == pytest.approx(100 / 3)
    prec = {x["label"]: x["precision"] for x in metrics.class_precision(metrics.confusion_matrix(scored)).collect()}
    rec = {x["label"]: x["recall"] for x in metrics.class_recall(metrics.confusion_matrix(scored)).collect()}
    assert prec == pytest.approx({"F1": 0.5, "F2": 0.5, "Normal": 1 / 3})
    assert rec == pytest.approx({"F1": 1 / 3, "F2": 0.5, "Normal": 0.5})


def test_rates_null_on_empty_denominators(spark):
    scored = spark.createDataFrame([("F1", "F1")], "label string, prediction string")
    r = metrics.rates(scored).first()
    assert (r["accuracy"], r["far"], r["fnr"], r["mdr"]) == (100.0, None, None, 0.0)


def test_ranking_robustness_equals_ranking_every_draw(spark):
    values = {"a": (90.0, 10.0, 0.0, 5.0, 0.0), "b": (10.0, 90.0, 20.0, 5.0, 0.0), "c": (10.0, 90.0, 20.0, 5.0, 0.0), "d": (None, 100.0, 100.0, 100.0, 100.0)}
    columns = "season string, scenario string, " + ", ".join(f"{c} double" for c in CRITERIA)
    norm = spark.createDataFrame([("winter", k, *v) for k, v in values.items()], columns)
    weights = spark.createDataFrame([("winter", 0.4, 0.3, 0.1, 0.1, 0.1)], "season string, " + ", ".join(f"{c} double" for c in CRITERIA))
    draws = impact.weight_draws(weights, n=2_000)
    score, rank, first = ({k: 0.0 for k in "abc"} for _ in range(3))
    for w in draws.collect():
        own = {k: sum(w[c] * x for c, x in zip(CRITERIA, values[k], strict=True)) for k in "abc"}
        for k in own:
            place = 1 + sum(x > own[k] for x in own.values())
            score[k], rank[k], first[k] = score[k] + own[k] / 2000, rank[k] + place / 2000, first[k] + (place == 1) / 2000
    got = {r["scenario"]: r for r in impact.ranking_robustness(norm, draws).collect()}
    for k in "abc":
        assert (got[k]["score"], got[k]["mean_rank"], got[k]["first_share"]) == pytest.approx((score[k], rank[k], first[k]))
    assert got["a"]["score"] == pytest.approx(0.4 * 90 + 0.3 * 10 + 0.5, abs=2)
    assert tuple(got["d"])[2:] == (None, None, None)
