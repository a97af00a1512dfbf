SELECT seq, source_table, op_type, sink_table, family, row_key
FROM routed WHERE rule_set = 'preloaded'
