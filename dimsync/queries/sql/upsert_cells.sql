SELECT sink_table, row_key, family, qualifier, first(value ORDER BY seq DESC) AS value
FROM replay_entries WHERE value IS NOT NULL GROUP BY ALL
