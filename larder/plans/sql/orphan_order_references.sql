-- uses: orders
, flagged AS (
  SELECT f.order_id, f.restaurant_id, f.customer_id,
    r.restaurant_id IS NULL AS rm, c.customer_id IS NULL AS cm
  FROM fact_orders f
  LEFT JOIN (SELECT DISTINCT restaurant_id FROM restaurants) r ON f.restaurant_id = r.restaurant_id
  LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON f.customer_id = c.customer_id
),
per AS (SELECT order_id, count(*) AS rows, CAST(sum(total_amount) AS DECIMAL(18,2)) AS s FROM fact_orders GROUP BY order_id),
pick AS (
  SELECT order_id, restaurant_id, customer_id,
    CASE WHEN rm AND cm THEN 'both' WHEN rm THEN 'restaurant' ELSE 'customer' END AS missing
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY restaurant_id COLLATE "binary", customer_id COLLATE "binary") AS rk
    FROM flagged WHERE rm OR cm
  ) WHERE rk = 1
)
SELECT pick.order_id, restaurant_id, customer_id, missing, per.rows, per.s AS total_amount_sum
FROM pick JOIN per USING (order_id)
