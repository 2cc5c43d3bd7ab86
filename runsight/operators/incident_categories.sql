-- Default category of every incident candidate (DuckDB SQL over the CTE staged_runs).
-- Failed runs: first matching rule on the lower-cased message; a failure without a
-- duration has no description and so no category. Other incidents: spill, queue, else cost.
SELECT query_id,
       CASE
         WHEN execution_status = 'FAIL' AND total_elapsed_seconds IS NULL THEN NULL
         WHEN execution_status = 'FAIL' THEN
           CASE
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'connection|network|socket') THEN 'network_error'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'timeout|timed out') THEN 'timeout'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'not authorized|insufficient privileges|permission denied') THEN 'permission_denied'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'invalid identifier|column[^\n]*not found|schema mismatch') THEN 'schema_drift'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'does not exist|not found') THEN 'missing_object'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'duplicate|null value|constraint') THEN 'data_quality_failure'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'out of memory') THEN 'warehouse_too_small'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'too many queries|concurrency') THEN 'warehouse_overloaded'
             WHEN regexp_matches(lower(coalesce(error_message, '')), 'quota|budget') THEN 'cost_spike'
             ELSE 'logic_error'
           END
         WHEN has_spill THEN 'warehouse_too_small'
         WHEN had_queue_wait THEN 'warehouse_overloaded'
         ELSE 'cost_spike'
       END AS failure_category
FROM staged_runs
WHERE execution_status = 'FAIL' OR slow_run_flag IS NOT NULL OR has_spill
