-- uses: orders, reviews
SELECT 'restaurants' AS table_name, count(*) AS rows FROM restaurants
UNION ALL SELECT 'menu_items', count(*) FROM menu_items
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'historical_orders', count(*) FROM historical_orders
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'dim_customers', count(*) FROM customers
UNION ALL SELECT 'dim_restaurants', count(*) FROM restaurants
UNION ALL SELECT 'dim_menu_items', count(*) FROM (
  SELECT restaurant_id, item_id FROM menu_snapshots UNION SELECT restaurant_id, item_id FROM menu_items)
UNION ALL SELECT 'orders', count(*) FROM bronze
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
UNION ALL SELECT 'daily_sales_summary', count(DISTINCT order_date) FROM fact_orders
UNION ALL SELECT 'restaurant_reviews', count(*) FROM restaurants
UNION ALL SELECT 'customer_360', count(*) FROM customers
