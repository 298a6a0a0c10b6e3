-- uses: orders
SELECT day_of_week, order_hour, count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
  day_of_week IN ('Saturday', 'Sunday') AS is_weekend
FROM fact_orders GROUP BY day_of_week, order_hour
