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
)
SELECT run_id, day, scenario, iaq_ratio FROM daily
