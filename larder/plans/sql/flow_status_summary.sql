WITH p AS (SELECT *, CASE WHEN json_valid(details) AND rtrim(details) LIKE '%}' THEN details END AS d0 FROM flow_event_log),
q AS (SELECT *, CASE WHEN json_type(d0) = 'OBJECT' THEN d0 END AS d FROM p)
SELECT json_extract_string(d, '$.flow_definition.output_dataset') AS output_dataset,
  json_extract_string(d, '$.flow_progress.status') AS status,
  count(*) AS events, max("timestamp") AS last_time,
  CAST(sum(CASE WHEN json_type(d, '$.flow_progress.metrics.num_output_rows') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) END) AS BIGINT) AS output_rows
FROM q WHERE json_extract_string(d, '$.flow_progress.status') IS NOT NULL
GROUP BY 1, 2
