SELECT seq, database_name, source_table, op_type, row_id, column_count
FROM messages WHERE NOT malformed AND op_type IN ('insert', 'update', 'delete', 'bootstrap-insert')
