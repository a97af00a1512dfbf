WITH originals AS (
  SELECT * FROM changes WHERE source_table IS NOT NULL AND row_id IS NOT NULL
  QUALIFY seq = min(seq) OVER (PARTITION BY value)
),
steps AS (
  SELECT *, lag(seq) OVER history AS previous_seq, lag(data) OVER history AS previous_data,
    lag(op_type) OVER history = 'delete' AS after_delete, map_concat(data, old) AS earlier
  FROM originals WINDOW history AS (PARTITION BY source_table, row_id ORDER BY seq)
)
SELECT seq, source_table, row_id, previous_seq, 'mismatch' AS kind,
  string_agg(name, ',' ORDER BY name) AS column_names
FROM steps, unnest(map_keys(previous_data)) AS members(name)
WHERE op_type = 'update' AND NOT after_delete
  AND map_contains(earlier, name) AND earlier[name] IS DISTINCT FROM previous_data[name]
GROUP BY ALL
UNION ALL
SELECT seq, source_table, row_id, previous_seq, 'after_delete', ''
FROM steps WHERE op_type = 'update' AND after_delete
