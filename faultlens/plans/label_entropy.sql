WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings), marked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1 AS first_row,
         coalesce(Operational_mode = lag(Operational_mode) OVER (PARTITION BY run_id ORDER BY seq), false) AS same_mode
  FROM prep
), kept AS (SELECT * FROM marked WHERE first_row OR same_mode), train AS (
  SELECT run_id, seq, CASE WHEN label_diagnosis IN ('Normal old', 'Normal new') THEN 'Normal' ELSE label_diagnosis END AS label, RM_TEMP, RMCLGSPT, RMHTGSPT, FCU_MAT, FCU_RAT, FCU_DAT, FCU_OAT, FCU_DA_CFM, FCU_OA_CFM, P_cooling, P_heating, FCU_WAT, FCU_SPD, FCU_CVLV_DM, FCU_HVLV_DM, FCU_DMPR_DM, FCU_CVLV, FCU_HVLV, FCU_DMPR
  FROM kept WHERE slope IS DISTINCT FROM 'transient' AND coalesce(FCU_WAT > 1e-1, false) AND Operational_mode IS DISTINCT FROM 'Shutdown mode' AND Month IN (11, 12, 1, 2, 6, 7, 8, 9)
), seasoned AS (
  SELECT CASE WHEN k.Month_ IN (11, 12, 1, 2) THEN 'winter' ELSE 'summer' END AS season, label FROM train t JOIN (SELECT run_id, seq, Month AS Month_ FROM prep) k USING (run_id, seq)
  WHERE label IS NOT NULL
), c AS (SELECT season, label, count(*) AS n FROM seasoned GROUP BY season, label)
SELECT season, greatest(log2(sum(n)) - sum(n * log2(n)) / sum(n), 0e0) AS entropy FROM c GROUP BY season
