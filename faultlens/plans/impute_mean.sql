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
)
SELECT run_id, seq, coalesce(fcu_mode, avg(fcu_mode) OVER (PARTITION BY run_id)) AS fcu_mode, coalesce(RM_TEMP, avg(RM_TEMP) OVER (PARTITION BY run_id)) AS RM_TEMP, coalesce(RMCLGSPT, avg(RMCLGSPT) OVER (PARTITION BY run_id)) AS RMCLGSPT, coalesce(RMHTGSPT, avg(RMHTGSPT) OVER (PARTITION BY run_id)) AS RMHTGSPT, coalesce(FCU_MAT, avg(FCU_MAT) OVER (PARTITION BY run_id)) AS FCU_MAT, coalesce(FCU_DAT, avg(FCU_DAT) OVER (PARTITION BY run_id)) AS FCU_DAT, coalesce(FCU_RAT, avg(FCU_RAT) OVER (PARTITION BY run_id)) AS FCU_RAT, coalesce(FCU_OAT, avg(FCU_OAT) OVER (PARTITION BY run_id)) AS FCU_OAT, coalesce(FCU_CLG_EWT, avg(FCU_CLG_EWT) OVER (PARTITION BY run_id)) AS FCU_CLG_EWT, coalesce(FCU_CLG_RWT, avg(FCU_CLG_RWT) OVER (PARTITION BY run_id)) AS FCU_CLG_RWT, coalesce(FCU_HTG_EWT, avg(FCU_HTG_EWT) OVER (PARTITION BY run_id)) AS FCU_HTG_EWT, coalesce(FCU_HTG_RWT, avg(FCU_HTG_RWT) OVER (PARTITION BY run_id)) AS FCU_HTG_RWT, coalesce(FCU_CLG_GPM, avg(FCU_CLG_GPM) OVER (PARTITION BY run_id)) AS FCU_CLG_GPM, coalesce(FCU_HTG_GPM, avg(FCU_HTG_GPM) OVER (PARTITION BY run_id)) AS FCU_HTG_GPM, coalesce(FCU_DA_CFM, avg(FCU_DA_CFM) OVER (PARTITION BY run_id)) AS FCU_DA_CFM, coalesce(FCU_OA_CFM, avg(FCU_OA_CFM) OVER (PARTITION BY run_id)) AS FCU_OA_CFM, coalesce(FCU_SPD, avg(FCU_SPD) OVER (PARTITION BY run_id)) AS FCU_SPD, coalesce(FCU_WAT, avg(FCU_WAT) OVER (PARTITION BY run_id)) AS FCU_WAT, coalesce(FCU_CVLV_DM, avg(FCU_CVLV_DM) OVER (PARTITION BY run_id)) AS FCU_CVLV_DM, coalesce(FCU_HVLV_DM, avg(FCU_HVLV_DM) OVER (PARTITION BY run_id)) AS FCU_HVLV_DM, coalesce(FCU_DMPR_DM, avg(FCU_DMPR_DM) OVER (PARTITION BY run_id)) AS FCU_DMPR_DM, coalesce(FCU_CVLV, avg(FCU_CVLV) OVER (PARTITION BY run_id)) AS FCU_CVLV, coalesce(FCU_HVLV, avg(FCU_HVLV) OVER (PARTITION BY run_id)) AS FCU_HVLV, coalesce(FCU_DMPR, avg(FCU_DMPR) OVER (PARTITION BY run_id)) AS FCU_DMPR FROM valid
