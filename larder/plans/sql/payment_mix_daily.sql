-- uses: orders
, d AS (SELECT order_date, count(DISTINCT order_id) AS n FROM fact_orders GROUP BY order_date)
SELECT f.order_date, payment_method, count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
  CAST(count(DISTINCT order_id) AS DOUBLE) / max(d.n) AS share_of_orders
FROM fact_orders f JOIN d USING (order_date) GROUP BY f.order_date, payment_method
