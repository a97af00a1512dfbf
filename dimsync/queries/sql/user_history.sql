WITH steps AS (
  SELECT DISTINCT row_key, seq, arrived_at FROM replay_entries WHERE sink_table = 'dim_user_info'
),
states AS (
  SELECT steps.*, count(value) > 0 AS is_there,
    max(value) FILTER (family = 'info' AND qualifier = 'user_level') AS user_level,
    max(value) FILTER (family = 'info' AND qualifier = 'province_id') AS province_id
  FROM steps LEFT JOIN cell_versions cell
    ON sink_table = 'dim_user_info' AND cell.row_key = steps.row_key
    AND (cell.seq IS NULL OR cell.seq <= steps.seq) AND (steps.seq < to_seq) IS NOT FALSE
  GROUP BY ALL
),
turns AS (
  SELECT * FROM states
  QUALIFY (is_there, user_level, province_id) IS DISTINCT FROM
    lag((is_there, user_level, province_id)) OVER (PARTITION BY row_key ORDER BY seq NULLS FIRST)
)
SELECT row_key, (count(*) FILTER (is_there) OVER history)::INT AS version_no, user_level,
  province_id, seq AS from_seq, lead(seq) OVER history AS to_seq,
  arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to
FROM turns WINDOW history AS (PARTITION BY row_key ORDER BY seq NULLS FIRST) QUALIFY is_there
