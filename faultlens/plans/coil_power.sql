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
), conv AS (
  SELECT run_id, scenario, seq, ts,
    fcu_mode AS fcu_mode, (RM_TEMP - 32e0) * 5e0 / 9e0 AS RM_TEMP, (RMCLGSPT - 32e0) * 5e0 / 9e0 AS RMCLGSPT, (RMHTGSPT - 32e0) * 5e0 / 9e0 AS RMHTGSPT, (FCU_MAT - 32e0) * 5e0 / 9e0 AS FCU_MAT, (FCU_DAT - 32e0) * 5e0 / 9e0 AS FCU_DAT, (FCU_RAT - 32e0) * 5e0 / 9e0 AS FCU_RAT, (FCU_OAT - 32e0) * 5e0 / 9e0 AS FCU_OAT, (FCU_CLG_EWT - 32e0) * 5e0 / 9e0 AS FCU_CLG_EWT, (FCU_CLG_RWT - 32e0) * 5e0 / 9e0 AS FCU_CLG_RWT, (FCU_HTG_EWT - 32e0) * 5e0 / 9e0 AS FCU_HTG_EWT, (FCU_HTG_RWT - 32e0) * 5e0 / 9e0 AS FCU_HTG_RWT, FCU_CLG_GPM * 63e0 / 1000e0 AS FCU_CLG_GPM, FCU_HTG_GPM * 63e0 / 1000e0 AS FCU_HTG_GPM, FCU_DA_CFM * 1.6990107955e0 AS FCU_DA_CFM, FCU_OA_CFM * 1.6990107955e0 AS FCU_OA_CFM, FCU_SPD * 60e0 AS FCU_SPD, FCU_WAT AS FCU_WAT, FCU_CVLV_DM AS FCU_CVLV_DM, FCU_HVLV_DM AS FCU_HVLV_DM, FCU_DMPR_DM AS FCU_DMPR_DM, FCU_CVLV AS FCU_CVLV, FCU_HVLV AS FCU_HVLV, FCU_DMPR AS FCU_DMPR
  FROM valid
), powered AS (
  SELECT *, FCU_CLG_GPM * 4186e0 * abs(FCU_CLG_EWT - FCU_CLG_RWT) AS P_cooling,
            FCU_HTG_GPM * 4186e0 * abs(FCU_HTG_EWT - FCU_HTG_RWT) AS P_heating
  FROM conv
)
SELECT run_id, seq, P_cooling, P_heating FROM powered
