-- uses: orders
SELECT CASE WHEN _source_table = 'historical_orders' THEN 'history' ELSE 'live' END AS source,
  order_status, order_type, count(*) AS rows, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_amount_sum
FROM bronze GROUP BY ALL
