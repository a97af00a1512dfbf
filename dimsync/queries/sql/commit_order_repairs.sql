WITH commit_places AS (
  SELECT seq,
    row_number() OVER (ORDER BY ts NULLS FIRST, xid NULLS FIRST, xoffset NULLS FIRST, seq) AS place
  FROM writes
),
by_commit AS (
  SELECT * FROM replay_entries LEFT JOIN commit_places USING (seq)
  QUALIFY row_number() OVER (
      PARTITION BY sink_table, row_key, family, qualifier ORDER BY place DESC) = 1
    AND bool_and(value IS NOT NULL) OVER (PARTITION BY sink_table, row_key ORDER BY place DESC)
)
SELECT sink_table, row_key, family, qualifier,
  replayed.value AS arrival_value, by_commit.value AS commit_value
FROM replayed FULL JOIN by_commit USING (sink_table, row_key, family, qualifier)
WHERE arrival_value IS DISTINCT FROM commit_value
