WITH delivered AS (
  SELECT run_id, count(*) AS rows_delivered FROM fcu_raw_readings GROUP BY run_id
), d AS (
  SELECT DISTINCT * FROM fcu_raw_readings
), t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(Datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(Datetime), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM d
), flagged AS (
  SELECT *, ts < max(ts) OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late FROM t
), per_run AS (
  SELECT run_id, any_value(scenario) AS scenario, count(*) AS n_distinct, count(*) FILTER (WHERE ts IS NULL) AS bad_time_rows,
    count(*) FILTER (WHERE ts IS NOT NULL AND coalesce(late, false)) AS late_rows, count(*) FILTER (WHERE fcu_mode IS NOT NULL AND NOT isnan(fcu_mode)) AS ok_fcu_mode, count(*) FILTER (WHERE RM_TEMP IS NOT NULL AND NOT isnan(RM_TEMP)) AS ok_RM_TEMP, count(*) FILTER (WHERE RMCLGSPT IS NOT NULL AND NOT isnan(RMCLGSPT)) AS ok_RMCLGSPT, count(*) FILTER (WHERE RMHTGSPT IS NOT NULL AND NOT isnan(RMHTGSPT)) AS ok_RMHTGSPT, count(*) FILTER (WHERE FCU_MAT IS NOT NULL AND NOT isnan(FCU_MAT)) AS ok_FCU_MAT, count(*) FILTER (WHERE FCU_DAT IS NOT NULL AND NOT isnan(FCU_DAT)) AS ok_FCU_DAT, count(*) FILTER (WHERE FCU_RAT IS NOT NULL AND NOT isnan(FCU_RAT)) AS ok_FCU_RAT, count(*) FILTER (WHERE FCU_OAT IS NOT NULL AND NOT isnan(FCU_OAT)) AS ok_FCU_OAT, count(*) FILTER (WHERE FCU_CLG_EWT IS NOT NULL AND NOT isnan(FCU_CLG_EWT)) AS ok_FCU_CLG_EWT, count(*) FILTER (WHERE FCU_CLG_RWT IS NOT NULL AND NOT isnan(FCU_CLG_RWT)) AS ok_FCU_CLG_RWT, count(*) FILTER (WHERE FCU_HTG_EWT IS NOT NULL AND NOT isnan(FCU_HTG_EWT)) AS ok_FCU_HTG_EWT, count(*) FILTER (WHERE FCU_HTG_RWT IS NOT NULL AND NOT isnan(FCU_HTG_RWT)) AS ok_FCU_HTG_RWT, count(*) FILTER (WHERE FCU_CLG_GPM IS NOT NULL AND NOT isnan(FCU_CLG_GPM)) AS ok_FCU_CLG_GPM, count(*) FILTER (WHERE FCU_HTG_GPM IS NOT NULL AND NOT isnan(FCU_HTG_GPM)) AS ok_FCU_HTG_GPM, count(*) FILTER (WHERE FCU_DA_CFM IS NOT NULL AND NOT isnan(FCU_DA_CFM)) AS ok_FCU_DA_CFM, count(*) FILTER (WHERE FCU_OA_CFM IS NOT NULL AND NOT isnan(FCU_OA_CFM)) AS ok_FCU_OA_CFM, count(*) FILTER (WHERE FCU_SPD IS NOT NULL AND NOT isnan(FCU_SPD)) AS ok_FCU_SPD, count(*) FILTER (WHERE FCU_WAT IS NOT NULL AND NOT isnan(FCU_WAT)) AS ok_FCU_WAT, count(*) FILTER (WHERE FCU_CVLV_DM IS NOT NULL AND NOT isnan(FCU_CVLV_DM)) AS ok_FCU_CVLV_DM, count(*) FILTER (WHERE FCU_HVLV_DM IS NOT NULL AND NOT isnan(FCU_HVLV_DM)) AS ok_FCU_HVLV_DM, count(*) FILTER (WHERE FCU_DMPR_DM IS NOT NULL AND NOT isnan(FCU_DMPR_DM)) AS ok_FCU_DMPR_DM, count(*) FILTER (WHERE FCU_CVLV IS NOT NULL AND NOT isnan(FCU_CVLV)) AS ok_FCU_CVLV, count(*) FILTER (WHERE FCU_HVLV IS NOT NULL AND NOT isnan(FCU_HVLV)) AS ok_FCU_HVLV, count(*) FILTER (WHERE FCU_DMPR IS NOT NULL AND NOT isnan(FCU_DMPR)) AS ok_FCU_DMPR
  FROM flagged GROUP BY run_id
), times AS (
  SELECT DISTINCT run_id, ts FROM t WHERE ts IS NOT NULL
), gaps AS (
  SELECT run_id, max(epoch_us(ts) - epoch_us(prev)) / 60000000e0 AS max_gap_minutes
  FROM (SELECT run_id, ts, lag(ts) OVER (PARTITION BY run_id ORDER BY ts) AS prev FROM times) GROUP BY run_id
)
SELECT p.run_id, p.scenario, d.rows_delivered, d.rows_delivered - p.n_distinct AS repeated_rows, p.bad_time_rows, p.late_rows,
  CAST((CASE WHEN ok_fcu_mode = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_RM_TEMP = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_RMCLGSPT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_RMHTGSPT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_MAT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_DAT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_RAT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_OAT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_CLG_EWT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_CLG_RWT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_HTG_EWT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_HTG_RWT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_CLG_GPM = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_HTG_GPM = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_DA_CFM = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_OA_CFM = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_SPD = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_WAT = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_CVLV_DM = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_HVLV_DM = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_DMPR_DM = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_CVLV = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_HVLV = 0 THEN 1 ELSE 0 END) + (CASE WHEN ok_FCU_DMPR = 0 THEN 1 ELSE 0 END) AS INT) AS dead_sensors, g.max_gap_minutes
FROM per_run p JOIN delivered d USING (run_id) LEFT JOIN gaps g USING (run_id)
