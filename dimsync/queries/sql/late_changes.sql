SELECT seq, source_table, row_id, op_type, max(ts) OVER earlier - ts AS behind_seconds,
  arg_max(seq, (ts, -seq)) OVER earlier AS overtaken_by
FROM changes WHERE source_table IS NOT NULL AND row_id IS NOT NULL AND ts IS NOT NULL
WINDOW earlier AS (PARTITION BY source_table, row_id ORDER BY seq)
QUALIFY behind_seconds > 0
