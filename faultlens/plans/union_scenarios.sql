SELECT 'raw' AS source, run_id, scenario, seq, RM_TEMP, FCU_WAT FROM fcu_raw_readings
UNION ALL
SELECT 'prepared' AS source, run_id, scenario, seq, RM_TEMP, FCU_WAT FROM fcu_prepared_readings
