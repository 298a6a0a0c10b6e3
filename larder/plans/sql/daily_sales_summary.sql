-- uses: orders
SELECT order_date,
  count(DISTINCT order_id) AS total_orders,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue,
  CAST(CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(total_amount)) // (2 * count(total_amount)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
  count(DISTINCT customer_id) AS unique_customers,
  count(DISTINCT restaurant_id) AS unique_restaurants,
  count(DISTINCT CASE WHEN order_type = 'dine_in' THEN order_id END) AS dine_in_orders,
  count(DISTINCT CASE WHEN order_type = 'takeaway' THEN order_id END) AS takeaway_orders,
  count(DISTINCT CASE WHEN order_type = 'delivery' THEN order_id END) AS delivery_orders
FROM fact_orders GROUP BY order_date
