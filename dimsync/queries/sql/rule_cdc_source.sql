WITH joined AS (SELECT max(seq) AS joined_seq FROM rule_records WHERE arrived_at < '2025-03-08'),
records AS (
  SELECT 'r' AS op, * FROM rule_versions, joined
  WHERE (from_seq IS NULL OR from_seq <= joined_seq) AND (to_seq <= joined_seq) IS NOT TRUE
  UNION ALL BY NAME
  SELECT * FROM rule_events, joined WHERE seq IS NOT NULL AND (seq > joined_seq) IS NOT FALSE
)
SELECT row_number() OVER (ORDER BY seq NULLS FIRST, source_table) AS record_no, seq, op,
  source_table, sink_table, sink_columns, sink_family, sink_row_key
FROM records
