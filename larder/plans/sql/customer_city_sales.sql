-- uses: orders
, c AS (
  SELECT customer_id, nullif(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city FROM customers
)
SELECT c.city, count(DISTINCT f.customer_id) AS customers, count(DISTINCT f.order_id) AS orders,
  CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS revenue
FROM fact_orders f JOIN c ON f.customer_id = c.customer_id GROUP BY c.city
