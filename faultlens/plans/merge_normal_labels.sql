WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings)
SELECT run_id, seq, CASE WHEN label_detection IN ('Normal old', 'Normal new') THEN 'Normal' ELSE label_detection END AS label_detection, CASE WHEN label_isolation IN ('Normal old', 'Normal new') THEN 'Normal' ELSE label_isolation END AS label_isolation, CASE WHEN label_diagnosis IN ('Normal old', 'Normal new') THEN 'Normal' ELSE label_diagnosis END AS label_diagnosis FROM prep
