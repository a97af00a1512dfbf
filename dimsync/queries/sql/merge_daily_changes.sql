WITH runs AS (
  SELECT arrived_at::DATE AS merge_day, sink_table, count(*) AS writes FROM writes GROUP BY ALL
),
states AS (
  SELECT * FROM runs JOIN replay_entries USING (sink_table), (VALUES (0), (1)) sides(is_after)
  WHERE (arrived_at::DATE < merge_day + is_after) IS NOT FALSE
  QUALIFY row_number() OVER (
      PARTITION BY merge_day, is_after, sink_table, row_key, family, qualifier
      ORDER BY arrived_at::DATE DESC, seq DESC) = 1
    AND bool_and(value IS NOT NULL) OVER (
      PARTITION BY merge_day, is_after, sink_table, row_key
      ORDER BY arrived_at::DATE DESC, seq DESC)
),
pairs AS (
  SELECT merge_day, sink_table, row_key,
    list_sort(list((family, qualifier, value)) FILTER (is_after = 0)) AS old_cells,
    list_sort(list((family, qualifier, value)) FILTER (is_after = 1)) AS new_cells
  FROM states GROUP BY ALL
)
SELECT merge_day, sink_table, writes,
  count(new_cells) FILTER (old_cells IS NULL) AS rows_added,
  count(old_cells) FILTER (new_cells IS NULL) AS rows_removed,
  count(*) FILTER (old_cells <> new_cells) AS rows_changed,
  count(new_cells) AS rows_total
FROM runs LEFT JOIN pairs USING (merge_day, sink_table) GROUP BY ALL
