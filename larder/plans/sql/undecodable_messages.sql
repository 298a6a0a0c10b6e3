-- uses: orders
, checked AS (
  SELECT "topic", "partition", "offset", v,
    CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN coalesce(json_type(vv, '$.order_id') <> 'VARCHAR', true) THEN 'no_order_id'
      WHEN coalesce(json_type(vv, '$.timestamp') <> 'VARCHAR', true)
        OR NOT regexp_full_match(json_extract_string(vv, '$.timestamp'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
        OR try_cast(CASE WHEN regexp_matches(json_extract_string(vv, '$.timestamp'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(vv, '$.timestamp') ELSE json_extract_string(vv, '$.timestamp') || 'Z' END AS TIMESTAMPTZ) IS NULL
        THEN 'bad_timestamp'
    END AS reason
  FROM msg_obj
)
SELECT "topic", "partition", "offset", reason, v AS value_text FROM checked WHERE reason IS NOT NULL
