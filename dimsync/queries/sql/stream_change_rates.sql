SELECT time_bucket(INTERVAL 15 MINUTE, commit_time) - to_minutes(15 * quarters) AS window_start,
  source_table,
  count(*) FILTER (op_type = 'insert') AS inserts,
  count(*) FILTER (op_type = 'update') AS updates,
  count(*) FILTER (op_type = 'delete') AS deletes,
  count(*) FILTER (op_type = 'bootstrap-insert') AS bootstraps
FROM changes, range(4) AS earlier(quarters)
WHERE source_table IS NOT NULL AND arrived_at <= commit_time + INTERVAL 1 HOUR
GROUP BY ALL
