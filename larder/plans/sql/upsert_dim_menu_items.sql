WITH e AS (
  SELECT false AS is_current, snapshot_date, restaurant_id, item_id, name, category, price, ingredients, is_vegetarian, spice_level FROM menu_snapshots
  UNION ALL
  SELECT true, NULL, restaurant_id, item_id, name, category, price, ingredients, is_vegetarian, spice_level FROM menu_items
)
SELECT restaurant_id, item_id, name, category, price, ingredients, is_vegetarian, spice_level FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id, item_id ORDER BY is_current DESC, snapshot_date DESC NULLS LAST) AS rk FROM e
) WHERE rk = 1
