-- uses: reviews
SELECT restaurant_id, count(*) AS reviews,
  count(*) FILTER (WHERE issue_delivery) AS delivery_issues, CAST(count(*) FILTER (WHERE issue_delivery) AS DOUBLE) / count(*) AS delivery_rate,
  count(*) FILTER (WHERE issue_food_quality) AS food_quality_issues, CAST(count(*) FILTER (WHERE issue_food_quality) AS DOUBLE) / count(*) AS food_quality_rate,
  count(*) FILTER (WHERE issue_pricing) AS pricing_issues, CAST(count(*) FILTER (WHERE issue_pricing) AS DOUBLE) / count(*) AS pricing_rate,
  count(*) FILTER (WHERE issue_portion_size) AS portion_size_issues, CAST(count(*) FILTER (WHERE issue_portion_size) AS DOUBLE) / count(*) AS portion_size_rate
FROM fact_reviews GROUP BY restaurant_id
