"""Turn scores into confidences that match how often such scores are right.

The fitted function is a staircase that never falls as the score rises: of all such functions it has the
least squared difference from the hits it learned from.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_steps(rows: DataFrame, score: str = "share", hit: str = "hit") -> list[tuple[float, float]]:
    """(lowest score, confidence) of each step, in rising order; none without rows.

    Equal scores are counted before the fit, so it sees one row for each distinct score. Steps are
    fractions of whole rows that differ from each other, so n rows give far fewer than n of them.
    """
    counted = rows.groupBy(F.col(score).alias("score")).agg(
        F.avg(F.col(hit).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows")
    )
    if counted.isEmpty():
        return []
    fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows").fit(counted)
    steps: list[tuple[float, float]] = []
    for lowest, confidence in zip(fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist(), strict=True):
        if not steps or confidence > steps[-1][1]:
            steps.append((lowest, confidence))
    return steps


def apply_steps(rows: DataFrame, steps: list[tuple[float, float]], score: str = "share", into: str = "calibrated") -> DataFrame:
    """Adds the confidence of the step each score stands on; scores below all steps take the lowest one's.

    Without steps the confidence is NULL.
    """
    if not steps:
        return rows.withColumn(into, F.lit(None).cast("double"))
    edges = [-float("inf"), *(lowest for lowest, _ in steps), float("inf")]
    confidences = [steps[0][1], *(confidence for _, confidence in steps)]
    placed = Bucketizer(splits=edges, inputCol=score, outputCol="_step").transform(rows)
    return placed.withColumn(into, F.get(F.lit(confidences), F.col("_step").cast("int"))).drop("_step")
