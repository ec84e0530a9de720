WITH r AS (SELECT DISTINCT run_id, seq, Datetime FROM fcu_raw_readings), t AS (SELECT run_id, seq, CASE WHEN regexp_full_match(trim(Datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(Datetime), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM r)
SELECT run_id, seq, ts, CAST(year(ts) AS INT) AS Year, CAST(month(ts) AS INT) AS Month, CAST(day(ts) AS INT) AS Day,
       CAST(hour(ts) AS INT) AS Hour, CAST(isodow(ts) - 1 AS INT) AS DayOfWeek
FROM t
