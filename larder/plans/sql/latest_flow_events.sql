WITH p AS (SELECT *, CASE WHEN json_valid(details) AND rtrim(details) LIKE '%}' THEN details END AS d0 FROM flow_event_log),
q AS (SELECT *, CASE WHEN json_type(d0) = 'OBJECT' THEN d0 END AS d FROM p)
SELECT id, "timestamp",
  json_extract_string(d, '$.flow_definition.output_dataset') AS output_dataset,
  json_extract_string(d, '$.flow_progress.status') AS status,
  CAST(json_extract(d, '$.planning_information') AS VARCHAR) AS planning_information
FROM q WHERE coalesce(json_type(d, '$.planning_information') <> 'NULL', false)
ORDER BY "timestamp" DESC, id LIMIT 10
