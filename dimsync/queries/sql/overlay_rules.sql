SELECT source_table,
  row_number() OVER (PARTITION BY source_table ORDER BY from_seq NULLS FIRST)::INT AS version_no,
  CASE WHEN from_seq IS NULL THEN 'preload' ELSE 'live' END AS origin,
  from_seq, to_seq, sink_table, sink_columns, sink_family, sink_row_key
FROM rule_versions
