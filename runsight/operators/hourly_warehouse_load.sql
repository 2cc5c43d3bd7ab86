-- Statements, queue waits, spills and queued seconds per warehouse and hour (DuckDB SQL over the CTE staged_runs).
SELECT warehouse_name, run_hour,
       COUNT(*) AS statements,
       COUNT(*) FILTER (WHERE had_queue_wait) AS queued,
       COUNT(*) FILTER (WHERE has_spill) AS spilled,
       CAST(SUM(queued_overload_seconds) AS DECIMAL(28,3)) AS queued_seconds
FROM staged_runs
GROUP BY warehouse_name, run_hour
