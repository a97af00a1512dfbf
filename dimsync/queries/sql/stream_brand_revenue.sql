SELECT create_time::DATE AS order_day, coalesce(sku.info['brand_id'], '') AS brand_id,
  brand.info['name'] AS brand_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  coalesce(sum(sku_num), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(37, 2) AS revenue
FROM order_lines
LEFT JOIN replayed_rows sku ON sku.sink_table = 'dim_sku_info' AND sku.row_key = sku_id
LEFT JOIN replayed_rows brand
  ON brand.sink_table = 'dim_brand_info' AND brand.row_key = sku.info['brand_id']
WHERE create_time IS NOT NULL GROUP BY ALL
