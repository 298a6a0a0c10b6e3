WITH o AS (SELECT * FROM menu_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM menu_snapshots))
SELECT CASE WHEN o.item_id IS NULL THEN 'insert' WHEN n.item_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  coalesce(n.restaurant_id, o.restaurant_id) AS restaurant_id, coalesce(n.item_id, o.item_id) AS item_id,
  CASE WHEN n.item_id IS NULL THEN o.name ELSE n.name END AS name,
  CASE WHEN n.item_id IS NULL THEN o.category ELSE n.category END AS category,
  CASE WHEN n.item_id IS NULL THEN o.price ELSE n.price END AS price,
  CASE WHEN n.item_id IS NULL THEN o.ingredients ELSE n.ingredients END AS ingredients,
  CASE WHEN n.item_id IS NULL THEN o.is_vegetarian ELSE n.is_vegetarian END AS is_vegetarian,
  CASE WHEN n.item_id IS NULL THEN o.spice_level ELSE n.spice_level END AS spice_level
FROM o FULL OUTER JOIN menu_items n ON o.restaurant_id = n.restaurant_id AND o.item_id = n.item_id
WHERE o.item_id IS NULL OR n.item_id IS NULL
  OR o.name IS DISTINCT FROM n.name OR o.category IS DISTINCT FROM n.category OR o.price IS DISTINCT FROM n.price
  OR o.ingredients IS DISTINCT FROM n.ingredients OR o.is_vegetarian IS DISTINCT FROM n.is_vegetarian
  OR o.spice_level IS DISTINCT FROM n.spice_level
