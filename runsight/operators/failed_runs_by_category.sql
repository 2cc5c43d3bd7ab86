-- Failed runs per non-NULL category (DuckDB SQL over the CTEs staged_runs and incident_categories).
SELECT c.failure_category, CAST(COUNT(*) AS BIGINT) AS count
FROM staged_runs s JOIN incident_categories c ON s.query_id = c.query_id
WHERE s.execution_status = 'FAIL' AND c.failure_category IS NOT NULL
GROUP BY c.failure_category
