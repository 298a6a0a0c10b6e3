SELECT rating, count(*) AS reviews, min(review_timestamp) AS first_review_time, max(review_timestamp) AS last_review_time,
  count(*) FILTER (WHERE review_text IS NULL OR regexp_full_match(review_text, '\s*')) AS empty_texts,
  CAST(avg(length(review_text)) AS DOUBLE) AS mean_text_chars
FROM reviews GROUP BY rating
