-- uses: orders
SELECT * FROM fact_orders
