WITH states AS (
  SELECT * FROM replay_entries, (VALUES (DATE '2025-03-07'), (DATE '2025-03-14')) moments(moment)
  WHERE (arrived_at < moment) IS NOT FALSE
  QUALIFY row_number() OVER (
      PARTITION BY moment, sink_table, row_key, family, qualifier ORDER BY seq DESC) = 1
    AND bool_and(value IS NOT NULL) OVER (
      PARTITION BY moment, sink_table, row_key ORDER BY seq DESC)
),
pairs AS (
  SELECT sink_table, row_key, family, qualifier,
    max(value) FILTER (moment = '2025-03-07') AS old_value,
    max(value) FILTER (moment = '2025-03-14') AS new_value
  FROM states GROUP BY ALL
)
SELECT sink_table, row_key, family, qualifier,
  CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END
    AS kind,
  old_value, new_value
FROM pairs WHERE old_value IS DISTINCT FROM new_value
