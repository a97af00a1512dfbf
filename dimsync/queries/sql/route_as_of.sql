SELECT seq, source_table, op_type, rule_seq, sink_table, family, row_key
FROM routed WHERE rule_set = 'in force'
