WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings), daily AS (
  SELECT run_id, CAST(Datetime AS DATE) AS day, any_value(scenario) AS scenario,
    coalesce(sum(P_heating / 4e0), 0e0) / 1000e0 AS heating_kwh,
    coalesce(sum(P_cooling / 4e0), 0e0) / 1000e0 AS cooling_kwh,
    coalesce(sum(FCU_WAT / 4e0), 0e0) AS fan_wh,
    CASE WHEN count(*) FILTER (WHERE hour(Datetime) BETWEEN 6 AND 18 AND (RM_TEMP IS NULL OR RMHTGSPT IS NULL OR RMCLGSPT IS NULL)) > 0 THEN NULL
      ELSE (coalesce(sum(CASE WHEN hour(Datetime) BETWEEN 6 AND 18 THEN greatest(0e0, (RMHTGSPT - 5e0 / 9e0) - RM_TEMP) END), 0e0)
          + coalesce(sum(CASE WHEN hour(Datetime) BETWEEN 6 AND 18 THEN greatest(0e0, RM_TEMP - (RMCLGSPT + 5e0 / 9e0)) END), 0e0)) / 4e0 END AS comfort_dt,
    avg(CASE WHEN FCU_DA_CFM > 10e0 AND FCU_OA_CFM IS NOT NULL THEN FCU_OA_CFM / FCU_DA_CFM END) AS iaq_ratio
  FROM prep WHERE Datetime IS NOT NULL
  GROUP BY run_id, CAST(Datetime AS DATE)
), periods AS (
  SELECT * FROM (VALUES ('winter', 1), ('summer', 7)) AS p(season, month)
), scenarios AS (
  SELECT DISTINCT scenario FROM prep
), mk AS (
  SELECT p.season, d.scenario, count(*) AS days, avg(d.heating_kwh) AS heating_kwh, avg(d.cooling_kwh) AS cooling_kwh, avg(d.fan_wh) AS fan_wh, avg(d.comfort_dt) AS comfort_dt, avg(d.iaq_ratio) AS iaq_ratio
  FROM daily d JOIN periods p ON month(d.day) = p.month
  GROUP BY p.season, d.scenario
), monthly AS (
  SELECT p.season, s.scenario, mk.heating_kwh, mk.cooling_kwh, mk.fan_wh, mk.comfort_dt, mk.iaq_ratio
  FROM periods p CROSS JOIN scenarios s LEFT JOIN mk ON mk.season = p.season AND mk.scenario = s.scenario
), fir AS (
  SELECT f.season, f.scenario,
    CASE WHEN f.heating_kwh IS NULL OR b.heating_kwh IS NULL THEN NULL WHEN b.heating_kwh = 0 AND f.heating_kwh = 0 THEN 0e0 WHEN b.heating_kwh = 0 THEN f.heating_kwh ELSE (f.heating_kwh - b.heating_kwh) / b.heating_kwh END AS heating,
    CASE WHEN f.cooling_kwh IS NULL OR b.cooling_kwh IS NULL THEN NULL WHEN b.cooling_kwh = 0 AND f.cooling_kwh = 0 THEN 0e0 WHEN b.cooling_kwh = 0 THEN f.cooling_kwh ELSE (f.cooling_kwh - b.cooling_kwh) / b.cooling_kwh END AS cooling,
    CASE WHEN f.fan_wh IS NULL OR b.fan_wh IS NULL THEN NULL WHEN b.fan_wh = 0 AND f.fan_wh = 0 THEN 0e0 WHEN b.fan_wh = 0 THEN f.fan_wh ELSE (f.fan_wh - b.fan_wh) / b.fan_wh END AS fan,
    CASE WHEN f.comfort_dt IS NULL OR b.comfort_dt IS NULL THEN NULL WHEN b.comfort_dt = 0 AND f.comfort_dt = 0 THEN 0e0 WHEN b.comfort_dt = 0 THEN f.comfort_dt ELSE (f.comfort_dt - b.comfort_dt) / b.comfort_dt END AS comfort,
    -(CASE WHEN f.iaq_ratio IS NULL OR b.iaq_ratio IS NULL THEN NULL WHEN b.iaq_ratio = 0 AND f.iaq_ratio = 0 THEN 0e0 WHEN b.iaq_ratio = 0 THEN f.iaq_ratio ELSE (f.iaq_ratio - b.iaq_ratio) / b.iaq_ratio END) + 0e0 AS iaq
  FROM monthly f JOIN monthly b ON b.season = f.season AND b.scenario = 'FCU_FaultFree'
  WHERE f.scenario <> 'FCU_FaultFree'
), clipped AS (
  SELECT season, scenario, CASE WHEN heating < 0 THEN 0e0 ELSE heating END AS heating, CASE WHEN cooling < 0 THEN 0e0 ELSE cooling END AS cooling, CASE WHEN fan < 0 THEN 0e0 ELSE fan END AS fan, CASE WHEN comfort < 0 THEN 0e0 ELSE comfort END AS comfort, CASE WHEN iaq < 0 THEN 0e0 ELSE iaq END AS iaq FROM fir
), bounds AS (
  SELECT *, min(heating) OVER (PARTITION BY season) AS lo_heating, max(heating) OVER (PARTITION BY season) AS hi_heating, min(cooling) OVER (PARTITION BY season) AS lo_cooling, max(cooling) OVER (PARTITION BY season) AS hi_cooling, min(fan) OVER (PARTITION BY season) AS lo_fan, max(fan) OVER (PARTITION BY season) AS hi_fan, min(comfort) OVER (PARTITION BY season) AS lo_comfort, max(comfort) OVER (PARTITION BY season) AS hi_comfort, min(iaq) OVER (PARTITION BY season) AS lo_iaq, max(iaq) OVER (PARTITION BY season) AS hi_iaq FROM clipped
), norm AS (
  SELECT season, scenario, CASE WHEN hi_heating IS NULL THEN NULL WHEN hi_heating = lo_heating THEN 0e0 ELSE 100e0 * (heating - lo_heating) / (hi_heating - lo_heating) END AS heating, CASE WHEN hi_cooling IS NULL THEN NULL WHEN hi_cooling = lo_cooling THEN 0e0 ELSE 100e0 * (cooling - lo_cooling) / (hi_cooling - lo_cooling) END AS cooling, CASE WHEN hi_fan IS NULL THEN NULL WHEN hi_fan = lo_fan THEN 0e0 ELSE 100e0 * (fan - lo_fan) / (hi_fan - lo_fan) END AS fan, CASE WHEN hi_comfort IS NULL THEN NULL WHEN hi_comfort = lo_comfort THEN 0e0 ELSE 100e0 * (comfort - lo_comfort) / (hi_comfort - lo_comfort) END AS comfort, CASE WHEN hi_iaq IS NULL THEN NULL WHEN hi_iaq = lo_iaq THEN 0e0 ELSE 100e0 * (iaq - lo_iaq) / (hi_iaq - lo_iaq) END AS iaq FROM bounds
), w AS (
  SELECT season, max(weight) FILTER (WHERE criterion = 'heating') AS w_heating, max(weight) FILTER (WHERE criterion = 'cooling') AS w_cooling, max(weight) FILTER (WHERE criterion = 'fan') AS w_fan, max(weight) FILTER (WHERE criterion = 'comfort') AS w_comfort, max(weight) FILTER (WHERE criterion = 'iaq') AS w_iaq
  FROM criterion_weights GROUP BY season
), scores AS (
  SELECT n.season, n.scenario, w.w_heating * n.heating + w.w_cooling * n.cooling + w.w_fan * n.fan + w.w_comfort * n.comfort + w.w_iaq * n.iaq AS score
  FROM norm n LEFT JOIN w ON w.season = n.season
), withnormal AS (
  SELECT season, scenario AS label, score FROM scores
  UNION ALL SELECT season, 'Normal', 100e0 FROM periods
), ranked AS (
  SELECT *, CASE WHEN score IS NOT NULL THEN rank() OVER (PARTITION BY season ORDER BY score DESC NULLS LAST) END AS rank,
         count(*) OVER (PARTITION BY season) AS m
  FROM withnormal
), weighted AS (
  SELECT season, label, score, CAST(rank AS BIGINT) AS rank,
    power(m - rank + 1, 2) / sum(power(m - rank + 1, 2)) OVER (PARTITION BY season) AS exp_weight
  FROM ranked
), old AS (
  SELECT DISTINCT season, label, rank AS old_rank, exp_weight AS old_weight FROM saved_rankings
)
SELECT coalesce(n.season, o.season) AS season, coalesce(n.label, o.label) AS label, o.old_rank, n.rank AS new_rank,
  n.rank - o.old_rank AS rank_change, o.old_weight, n.exp_weight AS new_weight,
  CASE WHEN n.label IS NOT NULL AND o.label IS NOT NULL THEN 'both' WHEN n.label IS NOT NULL THEN 'new_only' ELSE 'saved_only' END AS status
FROM weighted n FULL OUTER JOIN old o ON n.season = o.season AND n.label = o.label
