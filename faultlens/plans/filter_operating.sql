WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings)
SELECT run_id, seq, slope, FCU_WAT, Operational_mode FROM prep WHERE slope IS DISTINCT FROM 'transient' AND coalesce(FCU_WAT > 1e-1, false) AND Operational_mode IS DISTINCT FROM 'Shutdown mode'
