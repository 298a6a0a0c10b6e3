-- uses: orders
SELECT restaurant_id, item_id, order_date, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(subtotal) AS DECIMAL(18,2)) AS revenue
FROM fact_order_items GROUP BY ALL
