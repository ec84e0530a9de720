WITH r AS (SELECT DISTINCT * FROM fcu_raw_readings)
SELECT scenario, 'Datetime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Datetime IS NULL) AS n_missing FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'fcu_mode', count(*), count(*) FILTER (WHERE fcu_mode IS NULL OR isnan(fcu_mode)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'RM_TEMP', count(*), count(*) FILTER (WHERE RM_TEMP IS NULL OR isnan(RM_TEMP)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'RMCLGSPT', count(*), count(*) FILTER (WHERE RMCLGSPT IS NULL OR isnan(RMCLGSPT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'RMHTGSPT', count(*), count(*) FILTER (WHERE RMHTGSPT IS NULL OR isnan(RMHTGSPT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_MAT', count(*), count(*) FILTER (WHERE FCU_MAT IS NULL OR isnan(FCU_MAT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_DAT', count(*), count(*) FILTER (WHERE FCU_DAT IS NULL OR isnan(FCU_DAT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_RAT', count(*), count(*) FILTER (WHERE FCU_RAT IS NULL OR isnan(FCU_RAT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_OAT', count(*), count(*) FILTER (WHERE FCU_OAT IS NULL OR isnan(FCU_OAT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_CLG_EWT', count(*), count(*) FILTER (WHERE FCU_CLG_EWT IS NULL OR isnan(FCU_CLG_EWT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_CLG_RWT', count(*), count(*) FILTER (WHERE FCU_CLG_RWT IS NULL OR isnan(FCU_CLG_RWT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_HTG_EWT', count(*), count(*) FILTER (WHERE FCU_HTG_EWT IS NULL OR isnan(FCU_HTG_EWT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_HTG_RWT', count(*), count(*) FILTER (WHERE FCU_HTG_RWT IS NULL OR isnan(FCU_HTG_RWT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_CLG_GPM', count(*), count(*) FILTER (WHERE FCU_CLG_GPM IS NULL OR isnan(FCU_CLG_GPM)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_HTG_GPM', count(*), count(*) FILTER (WHERE FCU_HTG_GPM IS NULL OR isnan(FCU_HTG_GPM)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_DA_CFM', count(*), count(*) FILTER (WHERE FCU_DA_CFM IS NULL OR isnan(FCU_DA_CFM)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_OA_CFM', count(*), count(*) FILTER (WHERE FCU_OA_CFM IS NULL OR isnan(FCU_OA_CFM)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_SPD', count(*), count(*) FILTER (WHERE FCU_SPD IS NULL OR isnan(FCU_SPD)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_WAT', count(*), count(*) FILTER (WHERE FCU_WAT IS NULL OR isnan(FCU_WAT)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_CVLV_DM', count(*), count(*) FILTER (WHERE FCU_CVLV_DM IS NULL OR isnan(FCU_CVLV_DM)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_HVLV_DM', count(*), count(*) FILTER (WHERE FCU_HVLV_DM IS NULL OR isnan(FCU_HVLV_DM)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_DMPR_DM', count(*), count(*) FILTER (WHERE FCU_DMPR_DM IS NULL OR isnan(FCU_DMPR_DM)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_CVLV', count(*), count(*) FILTER (WHERE FCU_CVLV IS NULL OR isnan(FCU_CVLV)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_HVLV', count(*), count(*) FILTER (WHERE FCU_HVLV IS NULL OR isnan(FCU_HVLV)) FROM r GROUP BY scenario
UNION ALL
SELECT scenario, 'FCU_DMPR', count(*), count(*) FILTER (WHERE FCU_DMPR IS NULL OR isnan(FCU_DMPR)) FROM r GROUP BY scenario
