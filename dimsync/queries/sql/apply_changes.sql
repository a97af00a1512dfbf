SELECT sink_table, row_key, family, qualifier, value, seq AS written_seq FROM replayed
