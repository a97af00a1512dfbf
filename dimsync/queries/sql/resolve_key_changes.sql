WITH RECURSIVE moves AS (
  SELECT seq, source_table, old['id'] AS old_id, row_id AS new_id
  FROM changes WHERE op_type = 'update' AND source_table IS NOT NULL AND old_id <> new_id
  QUALIFY seq = min(seq) OVER (PARTITION BY value)
),
successors AS (
  SELECT move.seq AS last_seq, min(later.seq) AS next_seq,
    arg_min(later.new_id, later.seq) AS next_id
  FROM moves move JOIN moves later
    ON later.source_table = move.source_table AND later.old_id = move.new_id
    AND later.seq > move.seq
  GROUP BY ALL
),
chains AS (
  SELECT *, new_id AS final_id, 1 AS hops, seq AS last_seq FROM moves
  UNION ALL
  SELECT seq, source_table, old_id, new_id, next_id, hops + 1, next_seq
  FROM chains JOIN successors USING (last_seq)
)
SELECT * EXCLUDE (last_seq) FROM chains ANTI JOIN successors USING (last_seq)
