SELECT seq, sink_table, row_key, family, qualifier, value
FROM replay_entries WHERE seq IS NOT NULL AND value IS NOT NULL
