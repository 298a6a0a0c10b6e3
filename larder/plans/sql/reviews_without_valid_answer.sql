-- uses: reviews
, att AS (SELECT review_id, count(DISTINCT attempt) AS n FROM review_answers GROUP BY review_id),
x AS (
  SELECT rv.review_id, rv.rating,
    CASE WHEN rv.analysis_json IS NULL THEN 'no_answer'
      WHEN NOT rv.bare THEN 'not_json'
      WHEN NOT coalesce(json_extract_string(rv.aj, '$.sentiment') IN ('positive', 'neutral', 'negative'), false) THEN 'bad_sentiment'
      WHEN NOT coalesce(rv.rating > 0, false) THEN 'bad_rating' END AS reason
  FROM rv
)
SELECT x.review_id, reason, rating, coalesce(att.n, 0) AS attempts FROM x LEFT JOIN att USING (review_id) WHERE reason IS NOT NULL
