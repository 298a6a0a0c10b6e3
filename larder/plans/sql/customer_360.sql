-- uses: orders, reviews
, o AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS spend,
    CAST(CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(total_amount)) // (2 * count(total_amount)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS aov,
    max(order_date) AS last_order_date
  FROM fact_orders GROUP BY customer_id
),
rv_stats AS (
  SELECT customer_id,
    CAST(CAST((2 * sum(rating) * 100 + count(rating)) // (2 * count(rating)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_rating_given,
    count(DISTINCT review_id) AS total_reviews
  FROM fact_reviews GROUP BY customer_id
),
fr_counted AS (
  SELECT f.customer_id, r.name AS restaurant_name, count(*) AS n
  FROM fact_orders f JOIN restaurants r ON f.restaurant_id = r.restaurant_id
  WHERE f.customer_id IS NOT NULL AND r.name IS NOT NULL GROUP BY ALL
),
fr AS (
  SELECT customer_id, restaurant_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, restaurant_name COLLATE "binary") AS rk FROM fr_counted
  ) WHERE rk = 1
),
fi_summed AS (
  SELECT o.customer_id, i.item_name, sum(i.quantity) AS q
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.customer_id IS NOT NULL AND i.item_name IS NOT NULL GROUP BY ALL
),
fi AS (
  SELECT customer_id, item_name AS favorite_item FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY q DESC, item_name COLLATE "binary") AS rk FROM fi_summed
  ) WHERE rk = 1
)
SELECT c.customer_id, c.name AS customer_name, c.email, c.city, c.join_date,
  coalesce(o.total_orders, 0) AS total_orders,
  CAST(coalesce(o.spend, 0) AS DECIMAL(18,2)) AS lifetime_spend,
  coalesce(o.aov, CAST(0 AS DECIMAL(10,2))) AS avg_order_value,
  o.last_order_date,
  CASE WHEN o.spend IS NULL THEN NULL WHEN o.spend >= 5000 THEN 'Platinum' WHEN o.spend >= 2000 THEN 'Gold' WHEN o.spend >= 1000 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier,
  coalesce(rv_stats.avg_rating_given, CAST(0 AS DECIMAL(10,2))) AS avg_rating_given,
  coalesce(rv_stats.total_reviews, 0) AS total_reviews,
  fr.restaurant_name, fi.favorite_item,
  coalesce(o.spend >= 5000, false) AS is_vip
FROM customers c
LEFT JOIN o USING (customer_id)
LEFT JOIN rv_stats USING (customer_id)
LEFT JOIN fr USING (customer_id)
LEFT JOIN fi USING (customer_id)
