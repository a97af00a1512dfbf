SELECT seq, sink_table,
  coalesce(string_agg(name, ',' ORDER BY name) FILTER (map_contains(kept, name)), '')
    AS kept_columns,
  coalesce(string_agg(name, ',' ORDER BY name) FILTER (NOT map_contains(kept, name)), '')
    AS dropped_columns
FROM routed, unnest(map_keys(data)) AS members(name)
WHERE rule_set = 'preloaded' GROUP BY ALL
