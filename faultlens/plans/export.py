"""End-to-end jobs: result export, and ranking straight from delivered raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.columns import SENSORS
from faultlens.operators import impact, kpis
from faultlens.plans import diagnosis, ranking, telemetry
from faultlens.session import collected, source_dir, written


def _manifest(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    """(table, path, rows) of written CSV folders, counted by reading them back."""
    parts = []
    for name, path in entries:
        n = spark.read.option("header", True).csv(path).select(F.lit(name).alias("table"), F.lit(path).alias("path"))
        parts.append(n.groupBy("table", "path").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def result_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write KPI, impact, normalised impact, ranking and confusion tables as headed CSV folders."""
    out = source_dir(spark, "export", data_dir)
    m, fir, norm = ranking.impact_tables(spark, data_dir)
    ranking.rank_and_write(m, fir, norm, ranking.explicit_weights(spark, data_dir), out)
    entries = [(f"{t}_{s}", f"{out}/{t}_{s}") for s in ranking.SEASONS for t in ("kpi", "fir", "fir_norm", "ranking")]
    for season in diagnosis.SEASONS:
        fit = diagnosis.fit_season(spark, data_dir, season)
        if fit.split.limit(1).count() == 0:
            continue
        scored = diagnosis.classify(fit, diagnosis.train_model(spark, data_dir, fit, "ranked"), diagnosis.JOB_ON_UNSEEN)
        diagnosis.report(written(scored, "scored"), season, "ranked", out)
        entries.append((f"confusion_matrix_{season}_ranked", f"{out}/confusion_matrix_{season}_ranked"))
    return _manifest(spark, entries)


def raw_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered raw readings, prepare them, then rank faults per season by weighted impact."""
    # resampling adds empty buckets to a run's gaps; one of them would void its whole day's comfort
    prepared = telemetry.prepared_from_raw(spark, data_dir).where(F.coalesce(*SENSORS).isNotNull())
    m = collected(kpis.monthly_kpis(written(prepared, "prepared"), ranking.season_months()))
    fir = impact.fault_impact_ratio(m, ranking.SEASONS)
    norm = impact.normalize_impact(fir)
    return ranking.rank_and_write(m, fir, norm, ranking.explicit_weights(spark, data_dir), source_dir(spark, "raw_ranking", data_dir))
