SELECT sink_table, table_family IS NOT NULL AS is_live, table_family AS family, created_seq,
  drop_count
FROM (
  SELECT sink_table, count(*) FILTER (drops AND stood) AS drop_count FROM table_turns GROUP BY ALL
)
LEFT JOIN (FROM table_lives WHERE dropped_seq IS NULL) USING (sink_table)
