SELECT sink_table, row_key, 'put' AS entry, family, qualifier, value, seq
FROM replayed WHERE seq IS NOT NULL
UNION ALL
SELECT sink_table, row_key, 'delete', '', '', NULL, max(seq)
FROM writes WHERE op_type = 'delete' GROUP BY sink_table, row_key
