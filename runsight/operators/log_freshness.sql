-- Row count, newest start and end, and minutes of lag behind 2026-12-01 00:00 (DuckDB SQL over query_history).
SELECT COUNT(*) AS records,
       MAX(start_time) AS latest_start_time,
       MAX(end_time) AS latest_end_time,
       (epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(MAX(end_time))) / 60000000.0 AS lag_minutes
FROM query_history
