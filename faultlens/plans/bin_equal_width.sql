WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings), marked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1 AS first_row,
         coalesce(Operational_mode = lag(Operational_mode) OVER (PARTITION BY run_id ORDER BY seq), false) AS same_mode
  FROM prep
), kept AS (SELECT * FROM marked WHERE first_row OR same_mode), train AS (
  SELECT run_id, seq, CASE WHEN label_diagnosis IN ('Normal old', 'Normal new') THEN 'Normal' ELSE label_diagnosis END AS label, RM_TEMP, RMCLGSPT, RMHTGSPT, FCU_MAT, FCU_RAT, FCU_DAT, FCU_OAT, FCU_DA_CFM, FCU_OA_CFM, P_cooling, P_heating, FCU_WAT, FCU_SPD, FCU_CVLV_DM, FCU_HVLV_DM, FCU_DMPR_DM, FCU_CVLV, FCU_HVLV, FCU_DMPR
  FROM kept WHERE slope IS DISTINCT FROM 'transient' AND coalesce(FCU_WAT > 1e-1, false) AND Operational_mode IS DISTINCT FROM 'Shutdown mode' AND Month IN (11, 12, 1, 2)
)
SELECT run_id, seq, 'RM_TEMP' AS feature,
  CAST(CASE WHEN RM_TEMP IS NULL OR isnan(RM_TEMP) THEN NULL
            WHEN (SELECT max(RM_TEMP) FROM train WHERE NOT isnan(RM_TEMP)) = (SELECT min(RM_TEMP) FROM train WHERE NOT isnan(RM_TEMP)) THEN 0
            ELSE least(greatest(floor((RM_TEMP - (SELECT min(RM_TEMP) FROM train WHERE NOT isnan(RM_TEMP))) / (((SELECT max(RM_TEMP) FROM train WHERE NOT isnan(RM_TEMP)) - (SELECT min(RM_TEMP) FROM train WHERE NOT isnan(RM_TEMP))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'RMCLGSPT' AS feature,
  CAST(CASE WHEN RMCLGSPT IS NULL OR isnan(RMCLGSPT) THEN NULL
            WHEN (SELECT max(RMCLGSPT) FROM train WHERE NOT isnan(RMCLGSPT)) = (SELECT min(RMCLGSPT) FROM train WHERE NOT isnan(RMCLGSPT)) THEN 0
            ELSE least(greatest(floor((RMCLGSPT - (SELECT min(RMCLGSPT) FROM train WHERE NOT isnan(RMCLGSPT))) / (((SELECT max(RMCLGSPT) FROM train WHERE NOT isnan(RMCLGSPT)) - (SELECT min(RMCLGSPT) FROM train WHERE NOT isnan(RMCLGSPT))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'RMHTGSPT' AS feature,
  CAST(CASE WHEN RMHTGSPT IS NULL OR isnan(RMHTGSPT) THEN NULL
            WHEN (SELECT max(RMHTGSPT) FROM train WHERE NOT isnan(RMHTGSPT)) = (SELECT min(RMHTGSPT) FROM train WHERE NOT isnan(RMHTGSPT)) THEN 0
            ELSE least(greatest(floor((RMHTGSPT - (SELECT min(RMHTGSPT) FROM train WHERE NOT isnan(RMHTGSPT))) / (((SELECT max(RMHTGSPT) FROM train WHERE NOT isnan(RMHTGSPT)) - (SELECT min(RMHTGSPT) FROM train WHERE NOT isnan(RMHTGSPT))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_MAT' AS feature,
  CAST(CASE WHEN FCU_MAT IS NULL OR isnan(FCU_MAT) THEN NULL
            WHEN (SELECT max(FCU_MAT) FROM train WHERE NOT isnan(FCU_MAT)) = (SELECT min(FCU_MAT) FROM train WHERE NOT isnan(FCU_MAT)) THEN 0
            ELSE least(greatest(floor((FCU_MAT - (SELECT min(FCU_MAT) FROM train WHERE NOT isnan(FCU_MAT))) / (((SELECT max(FCU_MAT) FROM train WHERE NOT isnan(FCU_MAT)) - (SELECT min(FCU_MAT) FROM train WHERE NOT isnan(FCU_MAT))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_RAT' AS feature,
  CAST(CASE WHEN FCU_RAT IS NULL OR isnan(FCU_RAT) THEN NULL
            WHEN (SELECT max(FCU_RAT) FROM train WHERE NOT isnan(FCU_RAT)) = (SELECT min(FCU_RAT) FROM train WHERE NOT isnan(FCU_RAT)) THEN 0
            ELSE least(greatest(floor((FCU_RAT - (SELECT min(FCU_RAT) FROM train WHERE NOT isnan(FCU_RAT))) / (((SELECT max(FCU_RAT) FROM train WHERE NOT isnan(FCU_RAT)) - (SELECT min(FCU_RAT) FROM train WHERE NOT isnan(FCU_RAT))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_DAT' AS feature,
  CAST(CASE WHEN FCU_DAT IS NULL OR isnan(FCU_DAT) THEN NULL
            WHEN (SELECT max(FCU_DAT) FROM train WHERE NOT isnan(FCU_DAT)) = (SELECT min(FCU_DAT) FROM train WHERE NOT isnan(FCU_DAT)) THEN 0
            ELSE least(greatest(floor((FCU_DAT - (SELECT min(FCU_DAT) FROM train WHERE NOT isnan(FCU_DAT))) / (((SELECT max(FCU_DAT) FROM train WHERE NOT isnan(FCU_DAT)) - (SELECT min(FCU_DAT) FROM train WHERE NOT isnan(FCU_DAT))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_OAT' AS feature,
  CAST(CASE WHEN FCU_OAT IS NULL OR isnan(FCU_OAT) THEN NULL
            WHEN (SELECT max(FCU_OAT) FROM train WHERE NOT isnan(FCU_OAT)) = (SELECT min(FCU_OAT) FROM train WHERE NOT isnan(FCU_OAT)) THEN 0
            ELSE least(greatest(floor((FCU_OAT - (SELECT min(FCU_OAT) FROM train WHERE NOT isnan(FCU_OAT))) / (((SELECT max(FCU_OAT) FROM train WHERE NOT isnan(FCU_OAT)) - (SELECT min(FCU_OAT) FROM train WHERE NOT isnan(FCU_OAT))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_DA_CFM' AS feature,
  CAST(CASE WHEN FCU_DA_CFM IS NULL OR isnan(FCU_DA_CFM) THEN NULL
            WHEN (SELECT max(FCU_DA_CFM) FROM train WHERE NOT isnan(FCU_DA_CFM)) = (SELECT min(FCU_DA_CFM) FROM train WHERE NOT isnan(FCU_DA_CFM)) THEN 0
            ELSE least(greatest(floor((FCU_DA_CFM - (SELECT min(FCU_DA_CFM) FROM train WHERE NOT isnan(FCU_DA_CFM))) / (((SELECT max(FCU_DA_CFM) FROM train WHERE NOT isnan(FCU_DA_CFM)) - (SELECT min(FCU_DA_CFM) FROM train WHERE NOT isnan(FCU_DA_CFM))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_OA_CFM' AS feature,
  CAST(CASE WHEN FCU_OA_CFM IS NULL OR isnan(FCU_OA_CFM) THEN NULL
            WHEN (SELECT max(FCU_OA_CFM) FROM train WHERE NOT isnan(FCU_OA_CFM)) = (SELECT min(FCU_OA_CFM) FROM train WHERE NOT isnan(FCU_OA_CFM)) THEN 0
            ELSE least(greatest(floor((FCU_OA_CFM - (SELECT min(FCU_OA_CFM) FROM train WHERE NOT isnan(FCU_OA_CFM))) / (((SELECT max(FCU_OA_CFM) FROM train WHERE NOT isnan(FCU_OA_CFM)) - (SELECT min(FCU_OA_CFM) FROM train WHERE NOT isnan(FCU_OA_CFM))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'P_cooling' AS feature,
  CAST(CASE WHEN P_cooling IS NULL OR isnan(P_cooling) THEN NULL
            WHEN (SELECT max(P_cooling) FROM train WHERE NOT isnan(P_cooling)) = (SELECT min(P_cooling) FROM train WHERE NOT isnan(P_cooling)) THEN 0
            ELSE least(greatest(floor((P_cooling - (SELECT min(P_cooling) FROM train WHERE NOT isnan(P_cooling))) / (((SELECT max(P_cooling) FROM train WHERE NOT isnan(P_cooling)) - (SELECT min(P_cooling) FROM train WHERE NOT isnan(P_cooling))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'P_heating' AS feature,
  CAST(CASE WHEN P_heating IS NULL OR isnan(P_heating) THEN NULL
            WHEN (SELECT max(P_heating) FROM train WHERE NOT isnan(P_heating)) = (SELECT min(P_heating) FROM train WHERE NOT isnan(P_heating)) THEN 0
            ELSE least(greatest(floor((P_heating - (SELECT min(P_heating) FROM train WHERE NOT isnan(P_heating))) / (((SELECT max(P_heating) FROM train WHERE NOT isnan(P_heating)) - (SELECT min(P_heating) FROM train WHERE NOT isnan(P_heating))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_WAT' AS feature,
  CAST(CASE WHEN FCU_WAT IS NULL OR isnan(FCU_WAT) THEN NULL
            WHEN (SELECT max(FCU_WAT) FROM train WHERE NOT isnan(FCU_WAT)) = (SELECT min(FCU_WAT) FROM train WHERE NOT isnan(FCU_WAT)) THEN 0
            ELSE least(greatest(floor((FCU_WAT - (SELECT min(FCU_WAT) FROM train WHERE NOT isnan(FCU_WAT))) / (((SELECT max(FCU_WAT) FROM train WHERE NOT isnan(FCU_WAT)) - (SELECT min(FCU_WAT) FROM train WHERE NOT isnan(FCU_WAT))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_SPD' AS feature,
  CAST(CASE WHEN FCU_SPD IS NULL OR isnan(FCU_SPD) THEN NULL
            WHEN (SELECT max(FCU_SPD) FROM train WHERE NOT isnan(FCU_SPD)) = (SELECT min(FCU_SPD) FROM train WHERE NOT isnan(FCU_SPD)) THEN 0
            ELSE least(greatest(floor((FCU_SPD - (SELECT min(FCU_SPD) FROM train WHERE NOT isnan(FCU_SPD))) / (((SELECT max(FCU_SPD) FROM train WHERE NOT isnan(FCU_SPD)) - (SELECT min(FCU_SPD) FROM train WHERE NOT isnan(FCU_SPD))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_CVLV_DM' AS feature,
  CAST(CASE WHEN FCU_CVLV_DM IS NULL OR isnan(FCU_CVLV_DM) THEN NULL
            WHEN (SELECT max(FCU_CVLV_DM) FROM train WHERE NOT isnan(FCU_CVLV_DM)) = (SELECT min(FCU_CVLV_DM) FROM train WHERE NOT isnan(FCU_CVLV_DM)) THEN 0
            ELSE least(greatest(floor((FCU_CVLV_DM - (SELECT min(FCU_CVLV_DM) FROM train WHERE NOT isnan(FCU_CVLV_DM))) / (((SELECT max(FCU_CVLV_DM) FROM train WHERE NOT isnan(FCU_CVLV_DM)) - (SELECT min(FCU_CVLV_DM) FROM train WHERE NOT isnan(FCU_CVLV_DM))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_HVLV_DM' AS feature,
  CAST(CASE WHEN FCU_HVLV_DM IS NULL OR isnan(FCU_HVLV_DM) THEN NULL
            WHEN (SELECT max(FCU_HVLV_DM) FROM train WHERE NOT isnan(FCU_HVLV_DM)) = (SELECT min(FCU_HVLV_DM) FROM train WHERE NOT isnan(FCU_HVLV_DM)) THEN 0
            ELSE least(greatest(floor((FCU_HVLV_DM - (SELECT min(FCU_HVLV_DM) FROM train WHERE NOT isnan(FCU_HVLV_DM))) / (((SELECT max(FCU_HVLV_DM) FROM train WHERE NOT isnan(FCU_HVLV_DM)) - (SELECT min(FCU_HVLV_DM) FROM train WHERE NOT isnan(FCU_HVLV_DM))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_DMPR_DM' AS feature,
  CAST(CASE WHEN FCU_DMPR_DM IS NULL OR isnan(FCU_DMPR_DM) THEN NULL
            WHEN (SELECT max(FCU_DMPR_DM) FROM train WHERE NOT isnan(FCU_DMPR_DM)) = (SELECT min(FCU_DMPR_DM) FROM train WHERE NOT isnan(FCU_DMPR_DM)) THEN 0
            ELSE least(greatest(floor((FCU_DMPR_DM - (SELECT min(FCU_DMPR_DM) FROM train WHERE NOT isnan(FCU_DMPR_DM))) / (((SELECT max(FCU_DMPR_DM) FROM train WHERE NOT isnan(FCU_DMPR_DM)) - (SELECT min(FCU_DMPR_DM) FROM train WHERE NOT isnan(FCU_DMPR_DM))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_CVLV' AS feature,
  CAST(CASE WHEN FCU_CVLV IS NULL OR isnan(FCU_CVLV) THEN NULL
            WHEN (SELECT max(FCU_CVLV) FROM train WHERE NOT isnan(FCU_CVLV)) = (SELECT min(FCU_CVLV) FROM train WHERE NOT isnan(FCU_CVLV)) THEN 0
            ELSE least(greatest(floor((FCU_CVLV - (SELECT min(FCU_CVLV) FROM train WHERE NOT isnan(FCU_CVLV))) / (((SELECT max(FCU_CVLV) FROM train WHERE NOT isnan(FCU_CVLV)) - (SELECT min(FCU_CVLV) FROM train WHERE NOT isnan(FCU_CVLV))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_HVLV' AS feature,
  CAST(CASE WHEN FCU_HVLV IS NULL OR isnan(FCU_HVLV) THEN NULL
            WHEN (SELECT max(FCU_HVLV) FROM train WHERE NOT isnan(FCU_HVLV)) = (SELECT min(FCU_HVLV) FROM train WHERE NOT isnan(FCU_HVLV)) THEN 0
            ELSE least(greatest(floor((FCU_HVLV - (SELECT min(FCU_HVLV) FROM train WHERE NOT isnan(FCU_HVLV))) / (((SELECT max(FCU_HVLV) FROM train WHERE NOT isnan(FCU_HVLV)) - (SELECT min(FCU_HVLV) FROM train WHERE NOT isnan(FCU_HVLV))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
UNION ALL
SELECT run_id, seq, 'FCU_DMPR' AS feature,
  CAST(CASE WHEN FCU_DMPR IS NULL OR isnan(FCU_DMPR) THEN NULL
            WHEN (SELECT max(FCU_DMPR) FROM train WHERE NOT isnan(FCU_DMPR)) = (SELECT min(FCU_DMPR) FROM train WHERE NOT isnan(FCU_DMPR)) THEN 0
            ELSE least(greatest(floor((FCU_DMPR - (SELECT min(FCU_DMPR) FROM train WHERE NOT isnan(FCU_DMPR))) / (((SELECT max(FCU_DMPR) FROM train WHERE NOT isnan(FCU_DMPR)) - (SELECT min(FCU_DMPR) FROM train WHERE NOT isnan(FCU_DMPR))) / 5e0)), 0), 4) END AS INT) AS bin
FROM train
