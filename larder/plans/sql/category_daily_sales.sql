-- uses: orders
SELECT order_date, item_category, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(subtotal) AS DECIMAL(18,2)) AS revenue,
  count(DISTINCT order_id) AS orders, count(*) AS lines
FROM fact_order_items GROUP BY ALL
