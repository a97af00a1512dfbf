SELECT sink_table, row_key, family, qualifier, value FROM rebuilt
