SELECT sku.row_key AS sku_id, sku.info['name'] AS sku_name,
  TRY_CAST(sku.info['price'] AS DECIMAL(16, 2)) AS price,
  sku.info['spu_id'] AS spu_id, spu.info['name'] AS spu_name,
  sku.info['brand_id'] AS brand_id, brand.info['name'] AS brand_name,
  sku.info['category_id'] AS category_id, category.info['name'] AS category_name,
  parent.info['name'] AS parent_category_name
FROM replayed_rows sku
LEFT JOIN replayed_rows spu
  ON spu.sink_table = 'dim_spu_info' AND spu.row_key = sku.info['spu_id']
LEFT JOIN replayed_rows brand
  ON brand.sink_table = 'dim_brand_info' AND brand.row_key = sku.info['brand_id']
LEFT JOIN replayed_rows category
  ON category.sink_table = 'dim_category_info' AND category.row_key = sku.info['category_id']
LEFT JOIN replayed_rows parent
  ON parent.sink_table = 'dim_category_info' AND parent.row_key = category.info['parent_id']
WHERE sku.sink_table = 'dim_sku_info'
