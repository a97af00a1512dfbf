WITH runs AS (
  SELECT seq AS start_seq, source_table, lead(seq) OVER markers AS end_seq,
    CASE lead(op_type) OVER markers
      WHEN 'bootstrap-complete' THEN 'complete' WHEN 'bootstrap-start' THEN 'restarted'
      ELSE 'open' END AS status
  FROM messages
  WHERE NOT malformed AND database_name = 'shop' AND source_table IS NOT NULL
    AND op_type IN ('bootstrap-start', 'bootstrap-complete')
  WINDOW markers AS (PARTITION BY source_table ORDER BY seq)
  QUALIFY op_type = 'bootstrap-start'
)
SELECT runs.*, count(*) FILTER (op_type = 'bootstrap-insert') AS rows_sent,
  count(*) FILTER (op_type <> 'bootstrap-insert') AS live_changes
FROM runs LEFT JOIN changes ON changes.source_table = runs.source_table
  AND seq > start_seq AND (seq < end_seq) IS NOT FALSE
GROUP BY ALL
