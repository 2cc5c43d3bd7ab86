-- Log statement ids delivered more than once, with their counts (DuckDB SQL over the view query_history).
SELECT query_id, COUNT(*) AS occurrences
FROM query_history
WHERE query_id IS NOT NULL
GROUP BY query_id
HAVING COUNT(*) > 1
