-- uses: orders
SELECT * FROM fact_order_items
