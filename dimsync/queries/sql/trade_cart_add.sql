SELECT seq, row_id AS cart_id, data['user_id'] AS user_id, data['sku_id'] AS sku_id,
  TRY_CAST(data['sku_num'] AS BIGINT)
    - CASE op_type WHEN 'insert' THEN 0 WHEN 'update' THEN TRY_CAST(old['sku_num'] AS BIGINT) END
    AS added_units,
  commit_time AS add_time
FROM changes WHERE source_table = 'cart_info' AND added_units > 0
QUALIFY seq = min(seq) OVER (PARTITION BY value)
