"""Fault impact ranking: which faults did the most harm in January (winter) and July (summer).

prepared telemetry -> daily KPIs per run-day -> monthly KPIs per scenario -> impact ratio against
the fault-free baseline -> normalised impact -> weighted score -> rank -> rank weights.

Only the first step touches telemetry rows: one scan, one shuffle by run, partial aggregation to
run-days. Every later table has one row per season and scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.columns import BASELINE_SCENARIO, CRITERIA, KPI_MONTH, KPIS
from faultlens.operators import impact, kpis, weather
from faultlens.session import collected, source_dir
from faultlens.sources import tables
from faultlens.sources.results import write_csv

SEASONS = ("winter", "summer")
RANKING_COLUMNS = ("season", "label", "score", "rank", "exp_weight")


def season_months(seasons=SEASONS) -> dict[str, int]:
    return {s: KPI_MONTH[s] for s in seasons}


def monthly(spark: SparkSession, data_dir: str, seasons=SEASONS) -> DataFrame:
    """Monthly KPIs per (season, scenario): a small table, computed once for all that read it."""
    prepared = tables.prepared_readings(spark, data_dir)
    return collected(kpis.monthly_kpis(prepared, season_months(seasons)))


def require_baseline_days(m: DataFrame, seasons=SEASONS) -> None:
    """Fail if a season's fault-free baseline has no readings in its month: nothing could be ranked against it."""
    days = m.filter((F.col("scenario") == F.lit(BASELINE_SCENARIO)) & (F.col("days") > 0))
    missing = set(seasons) - {r["season"] for r in days.select("season").collect()}
    if missing:
        raise ValueError(f"baseline scenario {BASELINE_SCENARIO} has no readings in the month of {sorted(missing)}")


def impact_tables(spark: SparkSession, data_dir: str, seasons=SEASONS):
    """(monthly KPIs, impact ratios, normalised impact) for the given seasons."""
    m = monthly(spark, data_dir, seasons)
    fir = impact.fault_impact_ratio(m, seasons)
    norm = impact.normalize_impact(fir)
    return m, fir, norm


def rank(scores: DataFrame, seasons: DataFrame) -> DataFrame:
    return impact.rank_weights(impact.rank_faults(scores, seasons=seasons)).select(*RANKING_COLUMNS)


def explicit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.weights_wide(tables.criterion_weights(spark, data_dir))


def rank_and_write(m: DataFrame, fir: DataFrame, norm: DataFrame, weights: DataFrame, out_dir: str, write_impact: bool = True) -> DataFrame:
    """Score, rank and write the season tables (KPI, impact, normalised impact, ranking) as CSV."""
    require_baseline_days(m)
    ranking = collected(rank(impact.weighted_score(norm, weights), m))
    for season in sorted({r["season"] for r in ranking.select("season").distinct().collect()}):
        only = F.col("season") == F.lit(season)
        if write_impact:
            write_csv(m.filter(only).select("scenario", *KPIS).orderBy("scenario"), f"{out_dir}/kpi_{season}")
            write_csv(fir.filter(only).select("scenario", *CRITERIA).orderBy("scenario"), f"{out_dir}/fir_{season}")
            write_csv(norm.filter(only).select("scenario", *CRITERIA).orderBy("scenario"), f"{out_dir}/fir_norm_{season}")
        write_csv(
            ranking.filter(only).select("label", "score", "rank", "exp_weight").orderBy("rank", "label"),
            f"{out_dir}/ranking_{season}",
        )
    return ranking


def fault_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking job with each season's explicit criterion weights; writes its tables as CSV."""
    m, fir, norm = impact_tables(spark, data_dir)
    return rank_and_write(m, fir, norm, explicit_weights(spark, data_dir), source_dir(spark, "ranking", data_dir))


def fault_impact_ranking_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking job weighted by the mean of 10,000 seeded flat-Dirichlet weight vectors."""
    m, fir, norm = impact_tables(spark, data_dir)
    w = impact.sampled_weights(spark, SEASONS)
    return rank_and_write(m, fir, norm, w, source_dir(spark, "ranking_sampled", data_dir), write_impact=False)


def _one_season(df: DataFrame, season: str) -> DataFrame:
    return df.filter(F.col("season") == F.lit(season)).drop("season")


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling kWh and fan Wh per run and calendar day."""
    d = kpis.daily_kpis(tables.prepared_readings(spark, data_dir))
    return d.select("run_id", "day", "scenario", "heating_kwh", "cooling_kwh", "fan_wh")


def daily_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comfort degree-hours outside the setpoint band in hours 6-18, per run and day."""
    d = kpis.daily_kpis(tables.prepared_readings(spark, data_dir))
    return d.select("run_id", "day", "scenario", "comfort_dt")


def daily_air_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outdoor / discharge air-flow ratio while discharge flow exceeds 10, per run and day."""
    d = kpis.daily_kpis(tables.prepared_readings(spark, data_dir))
    return d.select("run_id", "day", "scenario", "iaq_ratio")


def monthly_kpis(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """KPIs per scenario (mean over run-days)."""
    m = kpis.monthly_kpis(tables.prepared_readings(spark, data_dir), season_months((season,)))
    return _one_season(m, season).select("scenario", *KPIS)


def season_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per scenario for every month with readings, so that impact can be ranked for any of them."""
    return kpis.kpi_trend(tables.prepared_readings(spark, data_dir))


def same_day_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra energy of each fault per day against fault-free operation on the same date."""
    return kpis.same_day_excess(kpis.daily_kpis(tables.prepared_readings(spark, data_dir)))


def weather_matched_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra daily energy, discomfort and air ratio of each fault against fault-free days of the most similar weather."""
    daily = kpis.daily_kpis(tables.prepared_readings(spark, data_dir), sensor_means={"weather": "FCU_OAT"})
    return weather.weather_matched_excess(daily)


def fault_impact_ratio(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Impact ratio of each fault scenario against the baseline."""
    _, fir, _ = impact_tables(spark, data_dir, (season,))
    return _one_season(fir, season)


def normalize_impact(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Impact ratios clipped at 0 and scaled to 0..100 per criterion."""
    _, _, norm = impact_tables(spark, data_dir, (season,))
    return _one_season(norm, season)


def weighted_score(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Weighted score with the season's criterion weights."""
    _, _, norm = impact_tables(spark, data_dir, (season,))
    return _one_season(impact.weighted_score(norm, explicit_weights(spark, data_dir)), season)


def weighted_score_expected(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Weighted score with the expected flat-Dirichlet weights (0.2 each)."""
    _, _, norm = impact_tables(spark, data_dir, (season,))
    return _one_season(impact.weighted_score_expected(norm), season)


def weighted_score_sampled(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Weighted score averaged over 10,000 seeded flat-Dirichlet draws."""
    _, _, norm = impact_tables(spark, data_dir, (season,))
    return _one_season(impact.weighted_score(norm, impact.sampled_weights(spark, (season,))), season)


def rank_faults(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Ranking of fault scenarios by weighted score, Normal fixed at 100."""
    m, _, norm = impact_tables(spark, data_dir, (season,))
    scores = impact.weighted_score(norm, explicit_weights(spark, data_dir))
    return _one_season(impact.rank_faults(scores, seasons=m), season).select("label", "score", "rank")


def rank_weights(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """Ranking with class weights (m - rank + 1)^2 normalised."""
    m, _, norm = impact_tables(spark, data_dir, (season,))
    scores = impact.weighted_score(norm, explicit_weights(spark, data_dir))
    return _one_season(rank(scores, m), season).select("label", "score", "rank", "exp_weight")


def ranking_robustness(spark: SparkSession, data_dir: str, concentration: float = 5.0, draws: int = 10_000) -> DataFrame:
    """How firmly each fault holds its place when the criterion weights vary around the season's own."""
    _, _, norm = impact_tables(spark, data_dir)
    return impact.ranking_robustness(norm, impact.weight_draws(explicit_weights(spark, data_dir), concentration, draws))


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A freshly computed ranking against the saved one, per season and class."""
    m, _, norm = impact_tables(spark, data_dir)
    new = rank(impact.weighted_score(norm, explicit_weights(spark, data_dir)), m)
    return impact.compare_rankings(new, tables.saved_rankings(spark, data_dir))


def read_ranking(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """The saved ranking of a season as class weights."""
    saved = tables.saved_rankings(spark, data_dir)
    return saved.filter(F.col("season") == F.lit(season)).select("label", "exp_weight").dropDuplicates()
