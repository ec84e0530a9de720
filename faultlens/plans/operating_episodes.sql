WITH timed AS (
  SELECT DISTINCT run_id, seq, scenario, Datetime AS s, Operational_mode AS mode FROM fcu_prepared_readings WHERE Datetime IS NOT NULL
), lasting AS (
  SELECT *, least(lead(s) OVER w, s + INTERVAL 15 MINUTE) AS e FROM timed WINDOW w AS (PARTITION BY run_id ORDER BY s, seq)
), parted AS (
  SELECT *, CASE WHEN lag(mode) OVER w = mode AND lag(e) OVER w = s THEN 0 ELSE 1 END AS new FROM lasting WINDOW w AS (PARTITION BY run_id ORDER BY s, seq)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY run_id ORDER BY s, seq) AS no FROM parted
), episodes AS (
  SELECT run_id, scenario, mode, min(s) AS s, max(e) AS e FROM numbered WHERE mode IS NOT NULL GROUP BY run_id, scenario, mode, no
)
SELECT a.scenario, a.mode, b.mode AS baseline_mode, count(*) AS overlaps,
  sum(epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 3600e6 AS hours
FROM episodes a JOIN episodes b ON greatest(a.s, b.s) < least(a.e, b.e)
WHERE a.scenario <> 'FCU_FaultFree' AND b.scenario = 'FCU_FaultFree'
GROUP BY a.scenario, a.mode, b.mode
