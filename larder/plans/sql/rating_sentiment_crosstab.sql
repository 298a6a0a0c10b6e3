-- uses: reviews
SELECT rating, sentiment, count(*) AS reviews,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY rating) AS share_of_rating
FROM fact_reviews GROUP BY rating, sentiment
