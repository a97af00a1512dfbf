SELECT sink_table,
  count(*) FILTER (op_type <> 'delete') AS puts,
  count(*) FILTER (op_type = 'delete') AS deletes,
  count(DISTINCT row_key) AS row_keys,
  coalesce(sum(list_count(map_values(kept))) FILTER (op_type <> 'delete'), 0)::BIGINT AS cells,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT DISTINCT sink_table FROM rule_snapshot) LEFT JOIN writes USING (sink_table)
GROUP BY ALL
