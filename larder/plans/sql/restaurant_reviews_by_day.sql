-- uses: reviews
SELECT restaurant_id, CAST(review_timestamp AT TIME ZONE 'UTC' AS DATE) AS review_date,
  count(DISTINCT review_id) AS total_reviews,
  ((2 * sum(rating) * 100 + count(rating)) // (2 * count(rating))) / 100.0 AS avg_rating,
  count(*) FILTER (WHERE sentiment = 'positive') AS sentiment_positive_count,
  count(*) FILTER (WHERE sentiment = 'neutral') AS sentiment_neutral_count,
  count(*) FILTER (WHERE sentiment = 'negative') AS sentiment_negative_count
FROM fact_reviews GROUP BY ALL
