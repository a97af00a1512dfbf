SELECT event.seq, op, event.sink_table, count(DISTINCT lost.row_key) AS rows_lost,
  count(lost.value) AS cells_lost, count(DISTINCT back.row_key) AS rows_back
FROM rule_events event
LEFT JOIN synced lost ON lost.dropped_seq = event.seq
LEFT JOIN (SELECT DISTINCT sink_table, row_key FROM synced WHERE dropped_seq IS NULL) back
  ON back.sink_table = lost.sink_table AND back.row_key = lost.row_key
WHERE drops GROUP BY ALL
