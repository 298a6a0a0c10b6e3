SELECT 'restaurants' AS source_table, count(*) AS rows_landed, 'ok' AS status FROM restaurants
UNION ALL SELECT 'menu_items', count(*), 'ok' FROM menu_items
UNION ALL SELECT 'customers', count(*), 'ok' FROM customers
UNION ALL SELECT 'historical_orders', count(*), 'ok' FROM historical_orders
UNION ALL SELECT 'reviews', count(*), 'ok' FROM reviews
