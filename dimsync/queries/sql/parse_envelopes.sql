SELECT seq, database_name, source_table, op_type, commit_time, row_id, column_count,
  cardinality(old)::INT AS old_count
FROM messages WHERE NOT malformed
