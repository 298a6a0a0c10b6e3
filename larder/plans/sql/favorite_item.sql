-- uses: orders
, summed AS (
  SELECT o.customer_id, i.item_name, sum(i.quantity) AS q
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.customer_id IS NOT NULL AND i.item_name IS NOT NULL
  GROUP BY ALL
)
SELECT customer_id, item_name AS favorite_item, CAST(q AS BIGINT) AS total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY q DESC, item_name COLLATE "binary" ASC) AS rk FROM summed
) WHERE rk = 1
