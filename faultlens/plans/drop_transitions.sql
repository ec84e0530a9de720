WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings), marked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1 AS first_row,
         coalesce(Operational_mode = lag(Operational_mode) OVER (PARTITION BY run_id ORDER BY seq), false) AS same_mode
  FROM prep
), kept AS (SELECT * FROM marked WHERE first_row OR same_mode)
SELECT run_id, seq, scenario, Datetime, Operational_mode FROM kept
