SELECT source_table, sink_table, sink_columns, sink_family, sink_row_key, op, seq
FROM rule_events QUALIFY seq = max(seq) OVER (PARTITION BY source_table) AND NOT removes
