SELECT sink_table, row_key, family, qualifier, cell.value AS stale_value, cell.seq AS written_seq,
  min(put.seq) AS cleared_seq
FROM replayed cell JOIN writes put USING (sink_table, row_key, family)
WHERE op_type <> 'delete' AND map_contains(kept, qualifier) AND kept[qualifier] IS NULL
  AND (put.seq > cell.seq) IS NOT FALSE
GROUP BY ALL
