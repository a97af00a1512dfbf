WITH articles AS (
  SELECT line_id, line.seq, sku_id, count(value) > 0 AS sku_found,
    map_from_entries(list((qualifier, value)) FILTER (family = 'info')) AS info
  FROM order_lines line
  LEFT JOIN cell_versions cell ON sink_table = 'dim_sku_info' AND row_key = sku_id
    AND (cell.seq < line.seq) IS NOT FALSE AND (line.seq <= to_seq) IS NOT FALSE
  GROUP BY ALL
)
SELECT line_id, line.seq, sku_id, sku_found, info['name'] AS sku_name,
  TRY_CAST(info['price'] AS DECIMAL(16, 2)) AS list_price, info['brand_id'] AS brand_id,
  value AS brand_name
FROM articles line
LEFT JOIN cell_versions cell
  ON (sink_table, family, qualifier) = ('dim_brand_info', 'info', 'name')
  AND row_key = info['brand_id']
  AND (cell.seq < line.seq) IS NOT FALSE AND (line.seq <= to_seq) IS NOT FALSE
