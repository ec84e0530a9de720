WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings), daily AS (
  SELECT run_id, CAST(Datetime AS DATE) AS day, any_value(scenario) AS scenario, round(avg(FCU_OAT), 9) AS weather,
    isodow(CAST(Datetime AS DATE)) >= 6 AS weekend,
    coalesce(sum(P_heating / 4e0), 0e0) / 1000e0 AS heating_kwh,
    coalesce(sum(P_cooling / 4e0), 0e0) / 1000e0 AS cooling_kwh,
    coalesce(sum(FCU_WAT / 4e0), 0e0) AS fan_wh,
    CASE WHEN count(*) FILTER (WHERE hour(Datetime) BETWEEN 6 AND 18 AND (RM_TEMP IS NULL OR RMHTGSPT IS NULL OR RMCLGSPT IS NULL)) > 0 THEN NULL
      ELSE (coalesce(sum(CASE WHEN hour(Datetime) BETWEEN 6 AND 18 THEN greatest(0e0, (RMHTGSPT - 5e0 / 9e0) - RM_TEMP) END), 0e0)
          + coalesce(sum(CASE WHEN hour(Datetime) BETWEEN 6 AND 18 THEN greatest(0e0, RM_TEMP - (RMCLGSPT + 5e0 / 9e0)) END), 0e0)) / 4e0 END AS comfort_dt,
    avg(CASE WHEN FCU_DA_CFM > 10e0 AND FCU_OA_CFM IS NOT NULL THEN FCU_OA_CFM / FCU_DA_CFM END) AS iaq_ratio
  FROM prep WHERE Datetime IS NOT NULL
  GROUP BY run_id, CAST(Datetime AS DATE)
), pairs AS (
  SELECT d.run_id, d.day, u.heating_kwh AS h, u.cooling_kwh AS c, u.fan_wh AS f, u.comfort_dt AS t, u.iaq_ratio AS q,
    row_number() OVER (PARTITION BY d.run_id, d.day ORDER BY round(abs(d.weather - u.weather), 9), u.day, u.run_id) AS place
  FROM daily d JOIN daily u ON u.weekend = d.weekend AND round(abs(d.weather - u.weather), 9) <= 2
  WHERE u.scenario = 'FCU_FaultFree' AND d.scenario <> 'FCU_FaultFree'
), usual AS (
  SELECT run_id, day, avg(h) AS h, avg(c) AS c, avg(f) AS f, avg(t) AS t, avg(q) AS q FROM pairs WHERE place <= 5 GROUP BY run_id, day
)
SELECT d.scenario, count(*) AS run_days, count(u.day) AS matched_days, avg(heating_kwh - h) AS heating_kwh, avg(cooling_kwh - c) AS cooling_kwh,
  avg(fan_wh - f) AS fan_wh, avg(comfort_dt - t) AS comfort_dt, avg(iaq_ratio - q) AS iaq_ratio
FROM daily d LEFT JOIN usual u ON u.run_id = d.run_id AND u.day = d.day
WHERE d.scenario <> 'FCU_FaultFree'
GROUP BY d.scenario
