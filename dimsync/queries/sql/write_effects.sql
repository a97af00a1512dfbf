WITH met AS (
  SELECT *, coalesce(
    lag(op_type <> 'delete') OVER (PARTITION BY sink_table, row_key ORDER BY seq),
    EXISTS (FROM dim_cells WHERE sink_table = writes.sink_table AND row_key = writes.row_key)
  ) AS had_cells
  FROM writes
)
SELECT sink_table, op_type,
  CASE WHEN op_type = 'delete' THEN if(had_cells, 'deleted', 'nothing_to_delete')
       WHEN NOT had_cells THEN 'created'
       WHEN seq IN (SELECT seq FROM cell_changes) THEN 'changed'
       ELSE 'no_change' END AS effect,
  count(*) AS writes, count(DISTINCT row_key) AS row_keys
FROM met GROUP BY 1, 2, 3
