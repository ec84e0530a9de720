"""Evaluation of a classifier run from (label, prediction) rows.

All measures come from one aggregation of the scored rows into a confusion table whose size is
bounded by the square of the class count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.columns import NORMAL


def class_list(scored: DataFrame) -> list[str]:
    """Classes seen as label or prediction, in byte order (bounded by the fault catalogue)."""
    seen = scored.select(F.col("label").alias("c")).union(scored.select(F.col("prediction").alias("c")))
    return [r["c"] for r in seen.filter(F.col("c").isNotNull()).distinct().orderBy("c").collect()]


def confusion_matrix(scored: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Count per (label, prediction) over the class list squared, 0 where no row."""
    classes = class_list(scored) if classes is None else list(classes)
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label string, prediction string")
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def _pct(num, den):
    return F.when(den > 0, F.lit(100.0) * num / den)


def rates(scored: DataFrame, normal: str = NORMAL) -> DataFrame:
    """One row: rows, accuracy, far, fnr, mdr (percentages; NULL on an empty denominator).

    fnr divides by rows *predicted* normal (a false omission rate), as the measure is defined
    for this diagnosis task.
    """
    lab, pred = F.col("label"), F.col("prediction")
    is_n, pred_n = lab == F.lit(normal), pred == F.lit(normal)
    both_fault = ~is_n & ~pred_n
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab == pred).alias("hit"),
        F.count_if(is_n).alias("n_norm"),
        F.count_if(is_n & ~pred_n).alias("false_alarm"),
        F.count_if(pred_n).alias("p_norm"),
        F.count_if(pred_n & ~is_n).alias("missed"),
        F.count_if(both_fault).alias("n_both"),
        F.count_if(both_fault & (lab != pred)).alias("wrong"),
    )
    return agg.select(
        F.col("rows").cast("long").alias("rows"),
        _pct(F.col("hit"), F.col("rows")).alias("accuracy"),
        _pct(F.col("false_alarm"), F.col("n_norm")).alias("far"),
        _pct(F.col("missed"), F.col("p_norm")).alias("fnr"),
        _pct(F.col("wrong"), F.col("n_both")).alias("mdr"),
    )


def class_precision(confusion: DataFrame) -> DataFrame:
    """Correct / predicted per class, 0 when never predicted."""
    per = confusion.groupBy(F.col("prediction").alias("label")).agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("hit"),
        F.sum("count").alias("n"),
    )
    return per.select("label", F.when(F.col("n") > 0, F.col("hit") / F.col("n")).otherwise(F.lit(0.0)).alias("precision"))


def class_recall(confusion: DataFrame) -> DataFrame:
    """Correct / actual per class, 0 when the class has no true rows."""
    per = confusion.groupBy("label").agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("hit"),
        F.sum("count").alias("n"),
    )
    return per.select("label", F.when(F.col("n") > 0, F.col("hit") / F.col("n")).otherwise(F.lit(0.0)).alias("recall"))


def confusion_wide(confusion: DataFrame, classes: list[str]) -> DataFrame:
    """True classes in rows, one column per predicted class, for export."""
    return confusion.groupBy("label").pivot("prediction", classes).agg(F.first("count")).orderBy("label")
