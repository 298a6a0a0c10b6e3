-- uses: orders, reviews
, lines AS (SELECT order_id, restaurant_id, item_id, min(item_name) AS item_name FROM fact_order_items GROUP BY 1, 2, 3)
SELECT l.restaurant_id, l.item_id, min(item_name) AS item_name, count(*) AS reviews,
  CAST((200 * CAST(sum(rating) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_rating,
  count(*) FILTER (sentiment = 'negative') AS negative_reviews, count(*) FILTER (issue_food_quality) AS food_quality_issues,
  count(*) FILTER (issue_portion_size) AS portion_size_issues, count(*) FILTER (issue_pricing) AS pricing_issues
FROM lines l JOIN fact_reviews r USING (order_id) GROUP BY 1, 2
