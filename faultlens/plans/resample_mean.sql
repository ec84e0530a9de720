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
), b AS (
  SELECT run_id, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, avg(fcu_mode) AS fcu_mode, avg(RM_TEMP) AS RM_TEMP, avg(RMCLGSPT) AS RMCLGSPT, avg(RMHTGSPT) AS RMHTGSPT, avg(FCU_MAT) AS FCU_MAT, avg(FCU_DAT) AS FCU_DAT, avg(FCU_RAT) AS FCU_RAT, avg(FCU_OAT) AS FCU_OAT, avg(FCU_CLG_EWT) AS FCU_CLG_EWT, avg(FCU_CLG_RWT) AS FCU_CLG_RWT, avg(FCU_HTG_EWT) AS FCU_HTG_EWT, avg(FCU_HTG_RWT) AS FCU_HTG_RWT, avg(FCU_CLG_GPM) AS FCU_CLG_GPM, avg(FCU_HTG_GPM) AS FCU_HTG_GPM, avg(FCU_DA_CFM) AS FCU_DA_CFM, avg(FCU_OA_CFM) AS FCU_OA_CFM, avg(FCU_SPD) AS FCU_SPD, avg(FCU_WAT) AS FCU_WAT, avg(FCU_CVLV_DM) AS FCU_CVLV_DM, avg(FCU_HVLV_DM) AS FCU_HVLV_DM, avg(FCU_DMPR_DM) AS FCU_DMPR_DM, avg(FCU_CVLV) AS FCU_CVLV, avg(FCU_HVLV) AS FCU_HVLV, avg(FCU_DMPR) AS FCU_DMPR
  FROM valid GROUP BY run_id, time_bucket(INTERVAL 15 MINUTE, ts)
), spans AS (
  SELECT run_id, min(bucket_start) AS lo, max(bucket_start) AS hi FROM b GROUP BY run_id
), grid AS (
  SELECT run_id, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS bucket_start FROM spans
)
SELECT g.run_id, g.bucket_start, b.fcu_mode, b.RM_TEMP, b.RMCLGSPT, b.RMHTGSPT, b.FCU_MAT, b.FCU_DAT, b.FCU_RAT, b.FCU_OAT, b.FCU_CLG_EWT, b.FCU_CLG_RWT, b.FCU_HTG_EWT, b.FCU_HTG_RWT, b.FCU_CLG_GPM, b.FCU_HTG_GPM, b.FCU_DA_CFM, b.FCU_OA_CFM, b.FCU_SPD, b.FCU_WAT, b.FCU_CVLV_DM, b.FCU_HVLV_DM, b.FCU_DMPR_DM, b.FCU_CVLV, b.FCU_HVLV, b.FCU_DMPR
FROM grid g LEFT JOIN b USING (run_id, bucket_start)
