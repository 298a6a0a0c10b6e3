-- uses: orders
SELECT CASE WHEN _source_table = 'historical_orders' THEN 'history' ELSE 'live' END AS source,
  count(*) AS rows, count(DISTINCT order_id) AS distinct_orders,
  min(order_timestamp) AS first_order_time, max(order_timestamp) AS last_order_time,
  count(*) FILTER (WHERE order_timestamp IS NULL) AS null_times,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount_sum
FROM bronze GROUP BY 1
