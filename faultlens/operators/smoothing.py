"""The likeliest sequence of classes along a run, when changes of class are rare."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def likeliest_sequence(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The class of each row (of ``scores``: rows x classes) in the sequence of highest value.

    The value is the sum of the classes' scores, less ``penalty`` for every two neighbours that differ.
    Of equal sequences, the one whose class comes first at the first difference wins.
    """
    # from the last row to the first: what each class can still reach, relative to the best one
    ahead = np.zeros_like(scores)
    value = scores[-1]
    for row in range(len(scores) - 2, -1, -1):
        ahead[row + 1] = value - value.max()
        value = scores[row] + np.maximum(ahead[row + 1], -penalty)
    chosen = np.empty(len(scores), int)
    chosen[0] = np.argmax(value)
    for row in range(1, len(scores)):
        options = ahead[row] - penalty
        options[chosen[row - 1]] += penalty
        chosen[row] = np.argmax(options)
    return chosen


def smooth_runs(rows: DataFrame, penalty: float, by=("run_id",), order: str = "seq") -> DataFrame:
    """Adds ``smoothed``: each row's class in the likeliest sequence of its run, NULL for rows without scores.

    ``scores`` holds each row's value of every class in ``classes``; both are the same length along a run.
    A run is sequenced in one task; it lasts a month at most.
    """
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    keys = [*by, order]

    def sequence(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values(order)
        places = likeliest_sequence(np.stack(run["scores"].to_numpy()), penalty)
        return run[keys].assign(place=places)

    scored = rows.filter(F.col("scores").isNotNull()).select(*keys, "scores")
    placed = scored.groupBy(*by).applyInPandas(sequence, ", ".join(f"{k} {kinds[k]}" for k in keys) + ", place int")
    return rows.join(placed, keys, "left").withColumn("smoothed", F.get("classes", F.col("place"))).drop("place")
