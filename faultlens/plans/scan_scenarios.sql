SELECT scenario, COUNT(DISTINCT run_id) AS n_runs, COUNT(*) AS n_rows, COUNT(DISTINCT (run_id, seq)) AS n_distinct_rows
FROM fcu_raw_readings
GROUP BY scenario
