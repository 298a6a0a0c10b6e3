-- uses: orders
SELECT f.restaurant_id, r.name AS restaurant_name, f.order_type, count(DISTINCT f.order_id) AS orders,
  CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS revenue
FROM fact_orders f JOIN restaurants r ON f.restaurant_id = r.restaurant_id
GROUP BY f.restaurant_id, r.name, f.order_type
