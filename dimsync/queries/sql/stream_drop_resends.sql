SELECT min(seq) AS seq, source_table, op_type, row_id, count(*) AS copies, max(seq) AS last_seq
FROM changes GROUP BY value, source_table, op_type, row_id
