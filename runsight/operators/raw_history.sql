-- The raw log with its tag next to the id (DuckDB SQL over the view query_history).
SELECT query_id, query_tag, query_text, query_type, database_name, schema_name, user_name, role_name,
       warehouse_name, warehouse_size, execution_status, error_code, error_message, start_time, end_time,
       total_elapsed_time, compilation_time, execution_time, queued_overload_time, bytes_scanned,
       bytes_written, partitions_scanned, partitions_total, rows_produced,
       bytes_spilled_to_local_storage, bytes_spilled_to_remote_storage
FROM query_history
