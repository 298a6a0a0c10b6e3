-- uses: orders
, s AS (
  SELECT restaurant_id, item_id, sum(quantity) AS units, sum(subtotal) AS revenue, count(DISTINCT order_id) AS orders,
    CAST(CAST((2 * CAST(sum(unit_price) * 100 AS HUGEINT) + count(unit_price)) // (2 * count(unit_price)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_unit_price
  FROM fact_order_items GROUP BY ALL
)
SELECT m.restaurant_id, m.item_id, m.name, m.category, m.price,
  CAST(coalesce(units, 0) AS BIGINT) AS units_sold, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  coalesce(orders, 0) AS orders, avg_unit_price
FROM menu_items m LEFT JOIN s USING (restaurant_id, item_id)
