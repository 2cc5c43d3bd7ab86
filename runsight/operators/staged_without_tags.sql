-- Staged runs whose tag has no materialization key (DuckDB SQL over the CTE staged_runs).
SELECT query_id, dbt_model_name, run_date
FROM staged_runs
WHERE dbt_materialization IS NULL
