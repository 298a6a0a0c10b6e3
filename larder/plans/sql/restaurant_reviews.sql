-- uses: reviews
, stats AS (
  SELECT restaurant_id, count(DISTINCT review_id) AS total_reviews,
    ((2 * sum(rating) * 100 + count(rating)) // (2 * count(rating))) / 100.0 AS avg_rating,
    count(*) FILTER (WHERE rating = 5) AS r5, count(*) FILTER (WHERE rating = 4) AS r4,
    count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 2) AS r2,
    count(*) FILTER (WHERE rating = 1) AS r1,
    count(*) FILTER (WHERE sentiment = 'positive') AS sp, count(*) FILTER (WHERE sentiment = 'negative') AS sn,
    count(*) FILTER (WHERE sentiment = 'neutral') AS su
  FROM fact_reviews GROUP BY restaurant_id
)
SELECT r.restaurant_id, r.name AS restaurant_name, r.city,
  coalesce(total_reviews, 0) AS total_reviews, CAST(coalesce(avg_rating, 0.0) AS DOUBLE) AS avg_rating,
  coalesce(r5, 0) AS rating_5_count, coalesce(r4, 0) AS rating_4_count, coalesce(r3, 0) AS rating_3_count,
  coalesce(r2, 0) AS rating_2_count, coalesce(r1, 0) AS rating_1_count,
  coalesce(sp, 0) AS sentiment_positive_count, coalesce(sn, 0) AS sentiment_negative_count,
  coalesce(su, 0) AS sentiment_neutral_count
FROM restaurants r LEFT JOIN stats s USING (restaurant_id)
