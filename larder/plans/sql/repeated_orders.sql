-- uses: orders
SELECT order_id, count(*) AS copies,
  count(*) FILTER (WHERE _source_table = 'historical_orders') AS history_copies,
  count(*) FILTER (WHERE _source_table IS DISTINCT FROM 'historical_orders') AS live_copies,
  count(DISTINCT struct_pack(order_timestamp, restaurant_id, customer_id, total_amount, payment_method, order_status)) = 1 AS same_values
FROM bronze WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
