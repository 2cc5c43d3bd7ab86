-- Staged runs of the last 30 days before 2026-12-01, in DuckDB SQL over the view query_history.
WITH tagged AS (
    SELECT *,
           CASE WHEN regexp_matches(query_tag, '^\s*\{') AND json_valid(query_tag)
                THEN CAST(query_tag AS JSON) END AS tag
    FROM query_history
    WHERE start_time >= TIMESTAMP '2026-11-01 00:00:00'
),
kept AS (
    SELECT * FROM tagged
    WHERE json_extract_string(tag, '$.app') = 'dbt'
      AND json_extract_string(tag, '$.node_resource_type') IN ('model', 'test', 'seed', 'snapshot')
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY end_time DESC NULLS LAST) AS rn
    FROM kept
)
SELECT
    query_id, query_text, query_type, query_tag, database_name, schema_name, user_name, role_name,
    warehouse_name, warehouse_size, execution_status, error_code, error_message, start_time, end_time,
    CAST(CAST(total_elapsed_time AS DECIMAL(18,3)) * 0.001 AS DECIMAL(18,3)) AS total_elapsed_seconds,
    CAST(CAST(compilation_time AS DECIMAL(18,3)) * 0.001 AS DECIMAL(18,3)) AS compilation_seconds,
    CAST(CAST(execution_time AS DECIMAL(18,3)) * 0.001 AS DECIMAL(18,3)) AS execution_seconds,
    CAST(CAST(queued_overload_time AS DECIMAL(18,3)) * 0.001 AS DECIMAL(18,3)) AS queued_overload_seconds,
    bytes_scanned, bytes_written, partitions_scanned, partitions_total, rows_produced,
    bytes_spilled_to_local_storage, bytes_spilled_to_remote_storage,
    json_extract_string(tag, '$.node_name') AS dbt_model_name,
    json_extract_string(tag, '$.node_id') AS dbt_node_id,
    json_extract_string(tag, '$.invocation_id') AS dbt_invocation_id,
    json_extract_string(tag, '$.node_resource_type') AS dbt_resource_type,
    json_extract_string(tag, '$.materialized') AS dbt_materialization,
    json_extract_string(tag, '$.target_name') AS dbt_target,
    json_extract_string(tag, '$.project_name') AS dbt_project_name,
    json_extract_string(tag, '$.dbt_version') AS dbt_version,
    TRY_CAST(json_extract_string(tag, '$.full_refresh') AS BOOLEAN) AS is_full_refresh,
    execution_status = 'FAIL' AS is_failure,
    execution_status = 'SUCCESS' AS is_success,
    CASE WHEN total_elapsed_time > 600000 THEN 'critical_slow'
         WHEN total_elapsed_time > 300000 THEN 'slow' END AS slow_run_flag,
    CAST(CAST((bytes_scanned * 100 + 536870912) // 1073741824 AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2))
        AS gb_scanned,
    (bytes_spilled_to_local_storage > 0) OR (bytes_spilled_to_remote_storage > 0) AS has_spill,
    queued_overload_time > 30000 AS had_queue_wait,
    CAST(start_time AS DATE) AS run_date,
    date_trunc('hour', start_time) AS run_hour
FROM latest
WHERE rn = 1
