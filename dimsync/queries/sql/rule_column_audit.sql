WITH seen AS (
  SELECT source_table, column_name, count(*) AS seen, count(data[column_name]) AS filled
  FROM changes, unnest(map_keys(data)) AS members(column_name) GROUP BY ALL
),
listed AS (
  SELECT DISTINCT source_table, column_name, true AS is_listed
  FROM final_rules, unnest(string_split(sink_columns, ',')) AS pieces(column_name)
  WHERE column_name <> ''
)
SELECT source_table, column_name,
  CASE WHEN seen > 0 AND is_listed AND column_name <> 'op_type' THEN 'kept'
       WHEN seen > 0 THEN 'dropped'
       WHEN count(seen) OVER (PARTITION BY source_table, lower(trim(column_name))) > 0
         THEN 'misspelled'
       ELSE 'unused' END AS status,
  (column_name = sink_row_key) IS TRUE AS is_key,
  coalesce(seen, 0) AS seen_count, coalesce(filled, 0) AS filled_count
FROM seen FULL JOIN listed USING (source_table, column_name) JOIN final_rules USING (source_table)
