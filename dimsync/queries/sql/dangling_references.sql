WITH links(sink_table, qualifier, target) AS (
  VALUES ('dim_sku_info', 'spu_id', 'dim_spu_info'),
         ('dim_sku_info', 'brand_id', 'dim_brand_info'),
         ('dim_sku_info', 'category_id', 'dim_category_info'),
         ('dim_spu_info', 'brand_id', 'dim_brand_info'),
         ('dim_category_info', 'parent_id', 'dim_category_info'),
         ('dim_user_info', 'province_id', 'dim_province_info')
),
pointers AS (
  SELECT sink_table, qualifier, target, value AS missing_key, count(*) AS referring_rows
  FROM replayed JOIN links USING (sink_table, qualifier) WHERE family = 'info' GROUP BY ALL
)
SELECT sink_table, qualifier, missing_key, referring_rows,
  (SELECT max(seq) FROM writes
   WHERE op_type = 'delete' AND sink_table = target AND row_key = missing_key) AS deleted_seq
FROM pointers
WHERE NOT EXISTS (FROM replayed_rows WHERE sink_table = target AND row_key = missing_key)
