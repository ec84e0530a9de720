WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings)
SELECT run_id, seq, scenario, Month FROM prep WHERE Month IN (11, 12, 1, 2)
