SELECT sink_table, row_key, family, qualifier, value
FROM dim_cells ANTI JOIN (FROM writes WHERE op_type = 'delete') USING (sink_table, row_key)
