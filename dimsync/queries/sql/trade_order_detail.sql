SELECT line_id, order_id, user_id, province_id, sku_id, sku_num, order_price, amount, create_time
FROM order_lines JOIN placed_orders USING (order_id)
