WITH cancellations AS (
  SELECT * FROM changes
  WHERE source_table = 'order_info' AND op_type = 'update'
    AND data['order_status'] = 'cancelled' AND map_contains(old, 'order_status')
  QUALIFY seq = min(seq) OVER (PARTITION BY row_id)
)
SELECT line_id, order_id, data['user_id'] AS user_id, sku_id, sku_num, amount,
  commit_time AS cancel_time
FROM order_lines JOIN cancellations ON order_id = row_id
