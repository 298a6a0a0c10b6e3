-- uses: orders
, per_item AS (
  SELECT restaurant_id, item_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(subtotal) AS DECIMAL(18,2)) AS revenue,
    min(item_name COLLATE "binary") AS item_name
  FROM fact_order_items GROUP BY restaurant_id, item_id
)
SELECT restaurant_id, CAST(rk AS INTEGER) AS rank, item_id, item_name, units, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY units DESC, item_id COLLATE "binary") AS rk FROM per_item
) WHERE rk <= 5
