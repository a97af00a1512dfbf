WITH payouts AS (
  SELECT * FROM changes
  WHERE source_table = 'refund_payment' AND op_type = 'update' AND row_id IS NOT NULL
    AND data['refund_status'] = 'success' AND map_contains(old, 'refund_status')
  QUALIFY seq = min(seq) OVER (PARTITION BY row_id)
)
SELECT payouts.row_id AS payout_id, payouts.data['refund_id'] AS refund_id,
  refund.data['order_id'] AS order_id, refund.data['sku_id'] AS sku_id, user_id, province_id,
  TRY_CAST(payouts.data['total_amount'] AS DECIMAL(16, 2)) AS amount,
  payouts.commit_time AS payout_time
FROM payouts
LEFT JOIN first_inserts refund
  ON refund.source_table = 'refund_info' AND refund.row_id = payouts.data['refund_id']
LEFT JOIN placed_orders ON placed_orders.order_id = refund.data['order_id']
