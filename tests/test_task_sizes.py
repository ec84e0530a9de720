"""Steps that hold their rows in memory use more tasks for larger tables, not larger ones."""

from pyspark.sql import functions as F

from faultlens.operators import ordered
from faultlens.operators.prepare import distinct_by_run
from faultlens.session import written


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_more_runs_give_more_tasks(spark):
    rows = spark.range(450_000).select((F.col("id") % 900).alias("run_id"), F.col("id").alias("seq"), F.rand(1).alias("RM_TEMP"))
    for whole_runs in (True, False):
        assert max(rows_by_task(distinct_by_run(rows, whole_runs=whole_runs))) < 90_000
    runs = distinct_by_run(rows, whole_runs=True).select("run_id", F.spark_partition_id().alias("task")).distinct()
    assert runs.count() == 900


def test_more_rows_of_one_feature_give_more_slices(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(ordered, "written", lambda df, name: kept.append(df) or written(df, name))
    rows = spark.range(450_000).select(F.lit("RM_TEMP").alias("feature"), F.col("id").alias("value"))
    assert ordered.positions(rows, ["feature"], ["value"]).filter("pos != value").isEmpty()
    assert len(kept[0].select("_slice").distinct().collect()) == 9
    assert ordered.slice_ends(kept[0]).count() == 18
