WITH valid AS (
  SELECT DISTINCT run_id, scenario, seq, CASE WHEN regexp_full_match(trim(Datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(Datetime), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN isnan(fcu_mode) THEN NULL ELSE fcu_mode END AS fcu_mode,
    CASE WHEN isnan(RM_TEMP) THEN NULL ELSE RM_TEMP END AS RM_TEMP,
    CASE WHEN isnan(RMCLGSPT) THEN NULL ELSE RMCLGSPT END AS RMCLGSPT,
    CASE WHEN isnan(RMHTGSPT) THEN NULL ELSE RMHTGSPT END AS RMHTGSPT,
    CASE WHEN isnan(FCU_MAT) THEN NULL ELSE FCU_MAT END AS FCU_MAT,
    CASE WHEN isnan(FCU_DAT) THEN NULL ELSE FCU_DAT END AS FCU_DAT,
    CASE WHEN isnan(FCU_RAT) THEN NULL ELSE FCU_RAT END AS FCU_RAT,
    CASE WHEN isnan(FCU_OAT) THEN NULL ELSE FCU_OAT END AS FCU_OAT,
    CASE WHEN isnan(FCU_CLG_EWT) THEN NULL ELSE FCU_CLG_EWT END AS FCU_CLG_EWT,
    CASE WHEN isnan(FCU_CLG_RWT) THEN NULL ELSE FCU_CLG_RWT END AS FCU_CLG_RWT,
    CASE WHEN isnan(FCU_HTG_EWT) THEN NULL ELSE FCU_HTG_EWT END AS FCU_HTG_EWT,
    CASE WHEN isnan(FCU_HTG_RWT) THEN NULL ELSE FCU_HTG_RWT END AS FCU_HTG_RWT,
    CASE WHEN isnan(FCU_CLG_GPM) THEN NULL ELSE FCU_CLG_GPM END AS FCU_CLG_GPM,
    CASE WHEN isnan(FCU_HTG_GPM) THEN NULL ELSE FCU_HTG_GPM END AS FCU_HTG_GPM,
    CASE WHEN isnan(FCU_DA_CFM) THEN NULL ELSE FCU_DA_CFM END AS FCU_DA_CFM,
    CASE WHEN isnan(FCU_OA_CFM) THEN NULL ELSE FCU_OA_CFM END AS FCU_OA_CFM,
    CASE WHEN isnan(FCU_SPD) THEN NULL ELSE FCU_SPD END AS FCU_SPD,
    CASE WHEN isnan(FCU_WAT) THEN NULL ELSE FCU_WAT END AS FCU_WAT,
    CASE WHEN isnan(FCU_CVLV_DM) THEN NULL ELSE FCU_CVLV_DM END AS FCU_CVLV_DM,
    CASE WHEN isnan(FCU_HVLV_DM) THEN NULL ELSE FCU_HVLV_DM END AS FCU_HVLV_DM,
    CASE WHEN isnan(FCU_DMPR_DM) THEN NULL ELSE FCU_DMPR_DM END AS FCU_DMPR_DM,
    CASE WHEN isnan(FCU_CVLV) THEN NULL ELSE FCU_CVLV END AS FCU_CVLV,
    CASE WHEN isnan(FCU_HVLV) THEN NULL ELSE FCU_HVLV END AS FCU_HVLV,
    CASE WHEN isnan(FCU_DMPR) THEN NULL ELSE FCU_DMPR END AS FCU_DMPR
  FROM fcu_raw_readings
  WHERE CASE WHEN regexp_full_match(trim(Datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(Datetime), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), latched AS (
  SELECT *,
    coalesce(last_value(CASE WHEN RM_TEMP > RMCLGSPT + 1e0 THEN 1 WHEN RM_TEMP < RMCLGSPT - 1e0 OR RM_TEMP IS NULL OR RMCLGSPT IS NULL THEN 0 END IGNORE NULLS)
      OVER (PARTITION BY run_id ORDER BY ts NULLS LAST, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c,
    coalesce(last_value(CASE WHEN RM_TEMP < RMHTGSPT - 1e0 THEN 1 WHEN RM_TEMP > RMHTGSPT + 1e0 OR RM_TEMP IS NULL OR RMHTGSPT IS NULL THEN 0 END IGNORE NULLS)
      OVER (PARTITION BY run_id ORDER BY ts NULLS LAST, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS h
  FROM valid
), states AS (
  SELECT *, CASE WHEN c >= 0.5e0 THEN 'On' ELSE 'Off' END AS Cooling_state, CASE WHEN h >= 0.5e0 THEN 'On' ELSE 'Off' END AS Heating_state FROM latched
)
SELECT run_id, seq, CASE WHEN fcu_mode < 1e0 THEN 'Shutdown mode'
  WHEN fcu_mode >= 1e0 AND fcu_mode < 2e0 AND Cooling_state = 'On' AND Heating_state = 'Off' THEN 'Cooling mode'
  WHEN fcu_mode = 2e0 AND Cooling_state = 'On' AND Heating_state = 'Off' THEN 'Setback cooling mode'
  WHEN fcu_mode >= 1e0 AND fcu_mode < 2e0 AND Cooling_state = 'Off' AND Heating_state = 'On' THEN 'Heating mode'
  WHEN fcu_mode = 2e0 AND Cooling_state = 'Off' AND Heating_state = 'On' THEN 'Setback heating mode'
  WHEN fcu_mode >= 1e0 AND fcu_mode < 2e0 AND Cooling_state = 'Off' AND Heating_state = 'Off' THEN 'Off mode'
  WHEN fcu_mode = 2e0 AND Cooling_state = 'Off' AND Heating_state = 'Off' THEN 'Setback off mode'
  WHEN fcu_mode >= 1e0 AND fcu_mode < 2e0 AND Cooling_state = 'On' AND Heating_state = 'On' THEN 'Simultaneous cc/hc'
  WHEN fcu_mode = 2e0 AND Cooling_state = 'On' AND Heating_state = 'On' THEN 'Setback simultaneous cc/hc'
END AS Operational_mode FROM states
