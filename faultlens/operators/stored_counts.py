"""What a diagnosis network learned from, kept as counts that can be added up and taken apart.

Structure, priors and probability tables all derive from the counts of bins and bin pairs per class.
So new rows are learned by adding their counts, and rows are forgotten by subtracting them; the rows
learned before are not needed again. Cut points and features stay as they were first chosen.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators import discretize, tan
from faultlens.session import written

_KEYS = ("label", "a", "b", "u", "v")


@dataclass
class StoredCounts:
    """Counts of the rows learned so far, with the features and cut points that they were counted by."""

    features: list[str]
    cuts: dict[str, list[float]]
    counts: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, features: list[str], cuts: dict[str, list[float]]) -> StoredCounts:
        binned = discretize.bin_by_cuts(rows, cuts, features)
        return cls(features, {f: cuts[f] for f in features}, written(tan.bin_counts(binned, features), "counts"))

    def with_rows(self, rows: DataFrame) -> StoredCounts:
        """The counts after learning labelled ``rows`` too."""
        return self._changed(rows, 1)

    def without_rows(self, rows: DataFrame) -> StoredCounts:
        """The counts as if ``rows`` had never been learned; fails if some of them were not."""
        return self._changed(rows, -1)

    def _changed(self, rows: DataFrame, sign: int) -> StoredCounts:
        own = StoredCounts.of(rows, self.features, self.cuts).counts
        both = self.counts.unionByName(own.withColumn("n", F.lit(sign) * F.col("n")))
        n = F.sum("n")
        unknown = F.raise_error(F.lit("rows to take out were never learned")).cast("double")
        summed = both.groupBy(*_KEYS).agg(F.when(n < 0, unknown).otherwise(n).alias("n")).filter(F.col("n") != 0)
        return StoredCounts(self.features, self.cuts, written(summed, "counts"))

    def classes(self) -> list[str]:
        return sorted(r["label"] for r in self.counts.select("label").distinct().collect())

    def fit(self, costs: dict[str, float]) -> tan.TanModel:
        return tan.fit_counts(self.counts, self.features, costs)

    def save(self, path: str) -> None:
        """Write the counts as a table that replaces an earlier one; it must not be the one that they are read from."""
        about = json.dumps({"features": self.features, "cuts": self.cuts})
        spark = self.counts.sparkSession
        spark.createDataFrame([(about,)], "about string").coalesce(1).write.mode("overwrite").parquet(f"{path}/about")
        self.counts.write.mode("overwrite").parquet(f"{path}/counts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredCounts:
        about = json.loads(spark.read.parquet(f"{path}/about").first()["about"])
        return cls(about["features"], about["cuts"], spark.read.parquet(f"{path}/counts"))
