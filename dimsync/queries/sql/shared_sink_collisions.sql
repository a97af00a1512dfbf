WITH steps AS (
  SELECT *, lag(source_table) OVER (PARTITION BY sink_table, row_key ORDER BY seq) AS previous
  FROM routed WHERE rule_set = 'in force' AND row_key IS NOT NULL
)
SELECT sink_table, row_key,
  string_agg(DISTINCT source_table, ',' ORDER BY source_table) AS source_tables, count(*) AS writes,
  count(*) FILTER (source_table <> previous) AS handovers, arg_max(source_table, seq) AS last_source
FROM steps GROUP BY ALL HAVING handovers > 0
