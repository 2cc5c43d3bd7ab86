-- Runs classified as timeouts since 2026-11-24 (DuckDB SQL over the CTEs staged_runs and incident_categories).
SELECT CAST(COUNT(*) AS BIGINT) AS timeout_count
FROM staged_runs s JOIN incident_categories c ON s.query_id = c.query_id
WHERE c.failure_category = 'timeout' AND s.run_date >= DATE '2026-11-24'
