SELECT seq, sink_table, sink_row_key AS key_name, row_key FROM writes
