SELECT sink_table, row_key, family, qualifier, value FROM synced WHERE dropped_seq IS NULL
