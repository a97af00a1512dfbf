WITH pauses AS (
  SELECT *, arrived_at > lag(arrived_at) OVER history + INTERVAL 10 MINUTE AS follows_pause
  FROM changes WHERE op_type = 'update' AND source_table IS NOT NULL AND row_id IS NOT NULL
  WINDOW history AS (PARTITION BY source_table, row_id ORDER BY arrived_at)
),
numbered AS (
  SELECT *, count(*) FILTER (follows_pause) OVER history AS burst_no
  FROM pauses WINDOW history AS (PARTITION BY source_table, row_id ORDER BY arrived_at)
)
SELECT source_table, row_id, min(arrived_at) AS burst_start, max(arrived_at) AS burst_end,
  count(*) AS updates, max(seq) AS last_seq
FROM numbered GROUP BY source_table, row_id, burst_no HAVING updates >= 3
