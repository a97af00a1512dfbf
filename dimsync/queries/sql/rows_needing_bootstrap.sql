SELECT sink_table, row_key, arg_max(source_table, seq) AS source_table, max(seq) AS last_seq,
  count(*) AS cell_count
FROM rebuilt JOIN changes USING (seq)
ANTI JOIN (FROM synced WHERE dropped_seq IS NULL) USING (sink_table, row_key)
GROUP BY ALL
