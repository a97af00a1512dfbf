SELECT arrived_at::DATE AS arrival_day,
  CASE WHEN malformed THEN '' ELSE coalesce(source_table, '') END AS source_table,
  CASE WHEN malformed THEN 'malformed'
       WHEN database_name IS DISTINCT FROM 'shop' THEN 'other_database'
       WHEN (op_type IN ('insert', 'update', 'delete', 'bootstrap-insert')) IS NOT TRUE
         THEN 'other_type'
       WHEN NOT is_change THEN 'empty_payload'
       WHEN sink_table IS NULL THEN 'no_rule'
       WHEN row_key IS NULL THEN 'missing_row_key'
       ELSE 'routed' END AS outcome,
  count(*) AS messages, sum(coalesce(strlen(value), 0))::BIGINT AS total_bytes
FROM messages
LEFT JOIN (SELECT seq, sink_table, row_key FROM routed WHERE rule_set = 'in force') USING (seq)
GROUP BY 1, 2, 3
