-- Failed runs per model since 2026-11-24 (DuckDB SQL over the CTE staged_runs).
SELECT dbt_model_name, CAST(COUNT(*) AS BIGINT) AS failure_count
FROM staged_runs
WHERE execution_status = 'FAIL' AND run_date >= DATE '2026-11-24'
GROUP BY dbt_model_name
