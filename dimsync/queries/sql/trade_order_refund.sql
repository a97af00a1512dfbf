SELECT row_id AS refund_id, data['order_id'] AS order_id, user_id, province_id,
  data['sku_id'] AS sku_id, data['reason_code'] AS reason_code, info['name'] AS reason_name,
  TRY_CAST(data['refund_amount'] AS DECIMAL(16, 2)) AS refund_amount, commit_time AS refund_time
FROM first_inserts
LEFT JOIN placed_orders ON placed_orders.order_id = data['order_id']
LEFT JOIN replayed_rows ON sink_table = 'dim_code_dict' AND row_key = data['reason_code']
WHERE source_table = 'refund_info'
