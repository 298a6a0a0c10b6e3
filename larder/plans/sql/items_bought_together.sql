-- uses: orders
, held AS (SELECT DISTINCT restaurant_id, order_id, item_id FROM fact_order_items),
single AS (SELECT restaurant_id, item_id, count(*) AS n FROM held GROUP BY 1, 2),
total AS (SELECT restaurant_id, count(DISTINCT order_id) AS restaurant_orders FROM held GROUP BY 1),
pair AS (
  SELECT restaurant_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
  FROM held a JOIN held b USING (restaurant_id, order_id) WHERE a.item_id < b.item_id GROUP BY 1, 2, 3
)
SELECT p.restaurant_id, item_a, item_b, p.n AS orders_together, x.n AS orders_a, y.n AS orders_b, restaurant_orders,
  p.n * restaurant_orders / (x.n * y.n) AS lift
FROM pair p JOIN single x ON x.restaurant_id = p.restaurant_id AND x.item_id = item_a
JOIN single y ON y.restaurant_id = p.restaurant_id AND y.item_id = item_b JOIN total t ON t.restaurant_id = p.restaurant_id
