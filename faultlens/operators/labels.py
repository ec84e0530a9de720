"""Fault labels of telemetry rows and catalogues built from scenario names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.columns import LABEL_COLUMNS
from faultlens.functions import rules


def with_labels(df: DataFrame) -> DataFrame:
    """Adds label_detection, label_isolation and label_diagnosis from scenario and converted values."""
    det = rules.detection_label()
    return (
        df.withColumn("label_detection", det)
        .withColumn("label_isolation", rules.isolation_label(F.col("label_detection")))
        .withColumn("label_diagnosis", rules.diagnosis_label(F.col("label_detection")))
    )


def merge_normal_labels(df: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """``Normal old`` and ``Normal new`` become ``Normal`` in the label columns."""
    return df.withColumns({c: rules.merge_normal(F.col(c)) for c in columns})


def label_audit(prepared: DataFrame) -> DataFrame:
    """Rows whose stored label differs from the label recomputed from scenario and values.

    NULL equals NULL; strings compare exactly. One row per (run_id, seq, label column).
    """
    stored = {c: f"stored_{c}" for c in LABEL_COLUMNS}
    recomputed = with_labels(prepared.withColumnsRenamed(stored))
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"stored_{c}").alias("stored"),
                F.col(c).alias("recomputed"),
            )
            for c in LABEL_COLUMNS
        ]
    )
    return (
        recomputed.select("run_id", "seq", "scenario", F.inline(checks))
        .filter(~F.col("stored").eqNullSafe(F.col("recomputed")))
    )


def scenario_rules(raw: DataFrame) -> DataFrame:
    """Each distinct scenario with its fault group, detection rule kind, and run and row counts."""
    per_row = raw.select("scenario", "run_id", "seq").distinct()
    per_run = per_row.groupBy("scenario", "run_id").agg(F.count(F.lit(1)).alias("n"))
    per_scenario = per_run.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("n").cast("long").alias("rows")
    )
    kind = rules.rule_kind()
    return per_scenario.select(
        "scenario",
        rules.fault_group().alias("group"),
        kind.alias("rule"),
        kind.isNotNull().alias("matched"),
        "runs",
        "rows",
    )


def scan_scenarios(raw: DataFrame) -> DataFrame:
    """Inventory per scenario: distinct runs, delivered rows and distinct (run_id, seq) rows.

    Counted in three levels (row key, run, scenario) so each shuffle is keyed by something with
    many values and no scenario, however large, lands whole in one task.
    """
    per_row = raw.groupBy("scenario", "run_id", "seq").agg(F.count(F.lit(1)).alias("copies"))
    per_run = per_row.groupBy("scenario", "run_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return per_run.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_distinct_rows").cast("long").alias("n_distinct_rows"),
    )


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Distinct non-NULL labels with row counts, numbered from 1 in code-point order."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # Spark orders strings by their UTF-8 bytes, which is code-point order. The class list is
    # bounded by the fault catalogue, so one ordered window over it stays small.
    ordered = F.row_number().over(Window.orderBy(F.col(label)))
    return counts.select(F.col(label).alias("label"), "n", ordered.cast("int").alias("class_no"))
