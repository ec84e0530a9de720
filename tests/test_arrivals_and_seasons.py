"""Late files, seasons without data, and results of several sources side by side."""

import os
import shutil
import time

from pyspark.sql import functions as F

from faultlens.functions.timeparse import parse_time_column
from faultlens.operators import impact
from faultlens.plans import diagnosis, ranking, telemetry
from faultlens.streaming import jobs as streaming
from faultlens.streaming.common import stream_dir
from tests.oracle import same_rows


def test_stream_keeps_files_that_carry_an_old_date(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/fcu_raw_readings.parquet")
    table = tmp_path / "fcu_raw_readings.parquet"
    raw.where("run_id % 2 = 0").coalesce(1).write.parquet(str(table))
    streaming.raw_telemetry_stream_ingest(spark, str(tmp_path)).count()
    raw.where("run_id % 2 = 1").coalesce(1).write.parquet(str(tmp_path / "late"))
    (late,) = (tmp_path / "late").glob("part-*.parquet")
    shutil.copy(late, table / "late.parquet")
    month_ago = time.time() - 30 * 86400
    os.utime(table / "late.parquet", (month_ago, month_ago))
    streamed = streaming.raw_telemetry_stream_ingest(spark, str(tmp_path)).count()
    assert streamed == telemetry.raw_telemetry_ingest(spark, str(tmp_path)).count()


def test_streams_over_many_batches_equal_the_batch_jobs(spark, small_dir, tmp_path):
    # rows dealt to three files at random, so days and buckets fill up over several batches; a fourth file repeats some
    for name in ("fcu_raw_readings", "fcu_prepared_readings"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        deal = F.pmod(F.xxhash64("run_id", "seq"), F.lit(3))
        for some in (deal == 0, deal == 1, deal == 2, F.col("seq") % 5 == 0):
            rows.where(some).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    source = str(tmp_path)
    streaming.daily_energy_stream(spark, source, stream_dir(spark, "daily_energy", source), max_files=1)
    same_rows(streaming.stream_daily_energy(spark, source), ranking.daily_energy(spark, source).toPandas())
    out = stream_dir(spark, "resample", source)
    streaming.ingest_stream(spark, source, out, max_files=1)
    assert spark.read.parquet(f"{out}/readings").select("batch").distinct().count() >= 3
    streaming.bucket_sums_stream(spark, out)
    same_rows(streaming.stream_resample_mean(spark, source), telemetry.resample_mean(spark, source).toPandas())


def test_a_season_without_rows_gives_a_report_of_zero_rows(spark, small_dir, tmp_path):
    prepared = spark.read.parquet(f"{small_dir}/fcu_prepared_readings.parquet")
    prepared.where("Month in (11, 12, 1, 2)").write.parquet(str(tmp_path / "fcu_prepared_readings.parquet"))
    saved = spark.read.parquet(f"{small_dir}/saved_rankings.parquet")
    saved.write.parquet(str(tmp_path / "saved_rankings.parquet"))
    rows = {r["season"]: r for r in diagnosis.fault_diagnosis_training(spark, str(tmp_path)).collect()}
    assert rows["summer"]["rows"] == 0 and rows["summer"]["accuracy"] is None
    assert rows["winter"]["rows"] > 0


def test_results_of_two_sources_stay_readable(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/fcu_raw_readings.parquet")
    raw.limit(50).write.parquet(str(tmp_path / "fcu_raw_readings.parquet"))
    first = telemetry.raw_telemetry_ingest(spark, small_dir)
    n = first.count()
    assert telemetry.raw_telemetry_ingest(spark, str(tmp_path)).count() <= 50
    assert first.count() == n


def test_normal_is_ranked_without_any_fault(spark):
    scores = spark.createDataFrame([], "season string, scenario string, score double")
    seasons = spark.createDataFrame([("winter",)], "season string")
    (row,) = impact.rank_faults(scores, seasons=seasons).collect()
    assert (row["label"], row["score"], row["rank"]) == ("Normal", 100.0, 1)


def test_ratio_is_null_if_the_baseline_has_no_readings(spark, small_dir):
    kpis = ranking.KPIS
    monthly = spark.createDataFrame(
        [("winter", "FCU_FaultFree", 0, *[None] * 5), ("winter", "FCU_Fouling", 3, *[1.0] * 5)],
        "season string, scenario string, days long, " + ", ".join(f"{k} double" for k in kpis),
    )
    (row,) = impact.fault_impact_ratio(monthly, ["winter"]).collect()
    assert row["heating"] is None and row["iaq"] is None


def test_times_are_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([("\t2023-01-02T03:04:05 \n",), ("2023-02-30 00:00:00",)], "t string")
    parsed = [r[0] for r in rows.select(parse_time_column("t").cast("string")).collect()]
    assert parsed == ["2023-01-02 03:04:05", None]


