WITH moves AS (
  SELECT sink_table, old[sink_row_key] AS old_key, arg_max(row_key, seq) AS new_key, max(seq) AS seq
  FROM writes WHERE op_type = 'update' AND old_key <> row_key GROUP BY ALL
)
SELECT sink_table, old_key, new_key, seq, cell_count
FROM moves JOIN replayed_rows USING (sink_table)
WHERE row_key = old_key AND (put_seq > seq) IS NOT TRUE
