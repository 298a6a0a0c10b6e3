-- uses: orders
, counted AS (
  SELECT f.customer_id, r.name AS restaurant_name, count(*) AS n
  FROM fact_orders f JOIN restaurants r ON f.restaurant_id = r.restaurant_id
  WHERE f.customer_id IS NOT NULL AND r.name IS NOT NULL
  GROUP BY ALL
)
SELECT customer_id, restaurant_name, n AS order_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, restaurant_name COLLATE "binary" ASC) AS rk FROM counted
) WHERE rk = 1
