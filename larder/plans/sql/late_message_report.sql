-- uses: orders
, t AS (
  SELECT broker_time AT TIME ZONE 'UTC' AS bt,
    CASE WHEN is_obj AND regexp_full_match(json_extract_string(vv, '$.timestamp'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(CASE WHEN regexp_matches(json_extract_string(vv, '$.timestamp'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(vv, '$.timestamp') ELSE json_extract_string(vv, '$.timestamp') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS ot
  FROM msg_obj
)
SELECT CAST(ot AS DATE) AS order_date, count(*) AS messages,
  count(*) FILTER (WHERE epoch_us(bt) - epoch_us(ot) > 3600000000) AS late_messages,
  CAST(floor(max(epoch_us(bt) - epoch_us(ot)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM t WHERE ot IS NOT NULL GROUP BY 1
