WITH source AS (
  SELECT 'dim_user_info' AS sink_table, id::VARCHAR AS row_key,
    MAP {'name': name, 'email': email, 'user_level': user_level::VARCHAR,
         'province_id': province_id::VARCHAR, 'balance': balance::VARCHAR} AS texts
  FROM user_info
  UNION ALL
  SELECT 'dim_sku_info', id::VARCHAR,
    MAP {'name': name, 'price': price::VARCHAR, 'stock': stock::VARCHAR,
         'brand_id': brand_id::VARCHAR, 'is_sale': is_sale::VARCHAR}
  FROM sku_info
)
SELECT sink_table, row_key, column_name, 'wrong_value' AS finding,
  texts[column_name] AS source_value, info[column_name] AS stored_value
FROM source JOIN replayed_rows USING (sink_table, row_key),
  unnest(map_keys(texts)) AS members(column_name)
WHERE source_value IS DISTINCT FROM stored_value
UNION ALL
SELECT sink_table, row_key, '*', if(texts IS NULL, 'extra_row', 'missing_row'), NULL, NULL
FROM source FULL JOIN replayed_rows USING (sink_table, row_key)
WHERE sink_table IN ('dim_user_info', 'dim_sku_info') AND (texts IS NULL OR cell_count IS NULL)
