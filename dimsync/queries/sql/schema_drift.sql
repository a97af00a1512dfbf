WITH layouts AS (
  SELECT source_table, list_sort(map_keys(data)) AS layout, count(*) AS changes,
    min(seq) AS first_seq, max(seq) AS last_seq
  FROM changes WHERE source_table IS NOT NULL GROUP BY ALL
),
versions AS (
  SELECT *, row_number() OVER history AS version_no, lag(layout, 1, layout) OVER history AS previous
  FROM layouts WINDOW history AS (PARTITION BY source_table ORDER BY first_seq)
)
SELECT source_table, version_no::INT AS version_no, array_to_string(layout, ',') AS column_names,
  changes, first_seq, last_seq,
  coalesce(array_to_string([name FOR name IN layout IF name NOT IN previous], ','), '') AS added,
  coalesce(array_to_string([name FOR name IN previous IF name NOT IN layout], ','), '') AS removed
FROM versions
