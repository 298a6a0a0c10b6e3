-- uses: reviews
SELECT * FROM fact_reviews
