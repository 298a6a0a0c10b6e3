-- uses: orders
, spend AS (SELECT customer_id, sum(total_amount) AS s FROM fact_orders GROUP BY customer_id)
SELECT c.customer_id, CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS lifetime_spend,
  CASE WHEN s IS NULL THEN NULL WHEN s >= 5000 THEN 'Platinum' WHEN s >= 2000 THEN 'Gold' WHEN s >= 1000 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier,
  coalesce(s >= 5000, false) AS is_vip
FROM customers c LEFT JOIN spend USING (customer_id)
