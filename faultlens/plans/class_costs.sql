WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings), marked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1 AS first_row,
         coalesce(Operational_mode = lag(Operational_mode) OVER (PARTITION BY run_id ORDER BY seq), false) AS same_mode
  FROM prep
), kept AS (SELECT * FROM marked WHERE first_row OR same_mode), train AS (
  SELECT run_id, seq, CASE WHEN label_diagnosis IN ('Normal old', 'Normal new') THEN 'Normal' ELSE label_diagnosis END AS label, RM_TEMP, RMCLGSPT, RMHTGSPT, FCU_MAT, FCU_RAT, FCU_DAT, FCU_OAT, FCU_DA_CFM, FCU_OA_CFM, P_cooling, P_heating, FCU_WAT, FCU_SPD, FCU_CVLV_DM, FCU_HVLV_DM, FCU_DMPR_DM, FCU_CVLV, FCU_HVLV, FCU_DMPR
  FROM kept WHERE slope IS DISTINCT FROM 'transient' AND coalesce(FCU_WAT > 1e-1, false) AND Operational_mode IS DISTINCT FROM 'Shutdown mode' AND Month IN (11, 12, 1, 2)
), c AS (SELECT DISTINCT label FROM train WHERE label IS NOT NULL),
r AS (SELECT DISTINCT label, exp_weight FROM saved_rankings WHERE season = 'winter')
SELECT c.label, r.exp_weight AS cost FROM c JOIN r USING (label)
