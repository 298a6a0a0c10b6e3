-- Reviews labelled from their chosen classifier answer (DuckDB).
answers_present AS (
  SELECT DISTINCT review_id, attempt, analysis_json FROM review_answers WHERE analysis_json IS NOT NULL
),
chosen AS (
  SELECT review_id, analysis_json FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY attempt DESC, analysis_json) AS rn FROM answers_present
  ) WHERE rn = 1
),
rv0 AS (
  SELECT r.*, c.analysis_json, CASE WHEN json_valid(c.analysis_json) AND rtrim(c.analysis_json) LIKE '%}' THEN c.analysis_json END AS aj0
  FROM reviews r LEFT JOIN chosen c USING (review_id)
),
rv AS (
  SELECT *, CASE WHEN json_type(aj0) = 'OBJECT' THEN aj0 END AS aj, coalesce(json_type(aj0) = 'OBJECT', false) AS bare FROM rv0
),
rev_cand AS (
  SELECT review_id, order_id, customer_id, restaurant_id, rating, review_text, analysis_json,
    CASE WHEN bare THEN json_extract_string(aj, '$.sentiment') END AS sentiment,
    CASE WHEN bare THEN CASE json_extract_string(aj, '$.issue_delivery') WHEN 'true' THEN true WHEN 'false' THEN false END END AS issue_delivery,
    CASE WHEN bare THEN json_extract_string(aj, '$.issue_delivery_reason') END AS issue_delivery_reason,
    CASE WHEN bare THEN CASE json_extract_string(aj, '$.issue_food_quality') WHEN 'true' THEN true WHEN 'false' THEN false END END AS issue_food_quality,
    CASE WHEN bare THEN json_extract_string(aj, '$.issue_food_quality_reason') END AS issue_food_quality_reason,
    CASE WHEN bare THEN CASE json_extract_string(aj, '$.issue_pricing') WHEN 'true' THEN true WHEN 'false' THEN false END END AS issue_pricing,
    CASE WHEN bare THEN json_extract_string(aj, '$.issue_pricing_reason') END AS issue_pricing_reason,
    CASE WHEN bare THEN CASE json_extract_string(aj, '$.issue_portion_size') WHEN 'true' THEN true WHEN 'false' THEN false END END AS issue_portion_size,
    CASE WHEN bare THEN json_extract_string(aj, '$.issue_portion_size_reason') END AS issue_portion_size_reason,
    review_timestamp
  FROM rv
),
fact_reviews AS (
  SELECT * FROM rev_cand
  WHERE coalesce(sentiment IN ('positive', 'neutral', 'negative'), false) AND coalesce(rating > 0, false)
)
