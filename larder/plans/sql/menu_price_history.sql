WITH e AS (
  SELECT false AS is_current, snapshot_date, restaurant_id, item_id, price FROM menu_snapshots
  UNION ALL
  SELECT true, NULL, restaurant_id, item_id, price FROM menu_items
),
s AS (
  SELECT *, row_number() OVER w AS rn, lag(price) OVER w AS prev
  FROM e WINDOW w AS (PARTITION BY restaurant_id, item_id ORDER BY is_current, snapshot_date)
)
SELECT restaurant_id, item_id, list(price ORDER BY is_current, snapshot_date) AS prices,
  min(snapshot_date) AS first_seen, bool_or(is_current) AS on_current_menu,
  CAST(count(*) FILTER (WHERE rn > 1 AND price IS DISTINCT FROM prev) AS INTEGER) AS price_changes,
  min(price) AS min_price, max(price) AS max_price
FROM s GROUP BY restaurant_id, item_id
