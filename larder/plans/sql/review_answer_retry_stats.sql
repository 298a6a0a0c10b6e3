WITH a AS (SELECT DISTINCT ON (review_id, attempt) * FROM review_answers),
a0 AS (SELECT *, CASE WHEN json_valid(analysis_json) AND rtrim(analysis_json) LIKE '%}' THEN analysis_json END AS aj0 FROM a),
a1 AS (SELECT *, CASE WHEN json_type(aj0) = 'OBJECT' THEN aj0 END AS aj FROM a0)
SELECT model, CAST(answered_at AT TIME ZONE 'UTC' AS DATE) AS answer_date, count(*) AS calls,
  count(*) FILTER (WHERE attempt > 1) AS retries,
  count(*) FILTER (WHERE analysis_json IS NULL) AS null_answers,
  count(*) FILTER (WHERE NOT coalesce(json_extract_string(aj, '$.sentiment') IN ('positive', 'neutral', 'negative'), false)) AS unusable,
  count(DISTINCT review_id) AS reviews
FROM a1 GROUP BY ALL
