WITH parts AS (
  SELECT * FROM changes WHERE xid IS NOT NULL AND xoffset IS NOT NULL
  QUALIFY seq = min(seq) OVER (PARTITION BY xid, xoffset)
)
SELECT xid, count(*) AS received, max(xoffset) FILTER (is_commit) + 1 AS expected,
  list(xoffset ORDER BY xoffset) IS NOT DISTINCT FROM range(expected) AS is_complete,
  coalesce(string_agg(DISTINCT source_table, ',' ORDER BY source_table), '') AS source_tables,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM parts GROUP BY xid
