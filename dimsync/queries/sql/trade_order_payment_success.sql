WITH payments AS (
  SELECT * FROM changes
  WHERE source_table = 'payment_info' AND op_type = 'update' AND row_id IS NOT NULL
    AND data['payment_status'] = 'success' AND map_contains(old, 'payment_status')
  QUALIFY seq = min(seq) OVER (PARTITION BY row_id)
)
SELECT row_id AS payment_id, line_id, order_id, sku_id, data['payment_type'] AS payment_type,
  amount, commit_time AS pay_time
FROM payments JOIN order_lines ON order_id = data['order_id']
WHERE abs(epoch_us(payments.arrived_at) - epoch_us(order_lines.arrived_at)) <= 86400000000
