WITH a AS (SELECT DISTINCT ON (review_id, attempt) review_id, attempt, analysis_json FROM review_answers),
a0 AS (SELECT *, CASE WHEN json_valid(analysis_json) AND rtrim(analysis_json) LIKE '%}' THEN analysis_json END AS aj0 FROM a),
a1 AS (SELECT *, CASE WHEN json_type(aj0) = 'OBJECT' THEN aj0 END AS aj FROM a0)
SELECT review_id, attempt,
  json_extract_string(aj, '$.sentiment') AS sentiment,
  CASE json_extract_string(aj, '$.issue_delivery') WHEN 'true' THEN true WHEN 'false' THEN false END AS issue_delivery,
  json_extract_string(aj, '$.issue_delivery_reason') AS issue_delivery_reason,
  CASE json_extract_string(aj, '$.issue_food_quality') WHEN 'true' THEN true WHEN 'false' THEN false END AS issue_food_quality,
  json_extract_string(aj, '$.issue_food_quality_reason') AS issue_food_quality_reason,
  CASE json_extract_string(aj, '$.issue_pricing') WHEN 'true' THEN true WHEN 'false' THEN false END AS issue_pricing,
  json_extract_string(aj, '$.issue_pricing_reason') AS issue_pricing_reason,
  CASE json_extract_string(aj, '$.issue_portion_size') WHEN 'true' THEN true WHEN 'false' THEN false END AS issue_portion_size,
  json_extract_string(aj, '$.issue_portion_size_reason') AS issue_portion_size_reason,
  coalesce(json_extract_string(aj, '$.sentiment') IN ('positive', 'neutral', 'negative'), false) AS usable
FROM a1
