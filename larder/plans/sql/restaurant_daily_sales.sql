-- uses: orders
SELECT restaurant_id, order_date, count(DISTINCT order_id) AS orders,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
  CAST(CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(total_amount)) // (2 * count(total_amount)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
  count(DISTINCT customer_id) AS customers
FROM fact_orders GROUP BY ALL
