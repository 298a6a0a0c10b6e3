-- uses: orders
SELECT order_id, order_timestamp, restaurant_id, customer_id, order_type, items, total_amount, payment_method, order_status FROM hist
