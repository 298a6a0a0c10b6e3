-- Bronze orders and the two order facts over the raw extracts (DuckDB).
hist AS (
  SELECT order_id,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS order_timestamp,
    restaurant_id, customer_id, order_type, items,
    try_cast(total_amount AS DECIMAL(10,2)) AS total_amount,
    payment_method, order_status, 'historical_orders' AS _source_table
  FROM historical_orders
),
msg AS (
  SELECT decode(value) AS v, "topic", "partition", "offset", "timestamp" AS broker_time FROM order_messages
),
msg_valid AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS vv FROM msg
),
msg_obj AS (
  SELECT * REPLACE (CASE WHEN json_type(vv) = 'OBJECT' THEN vv END AS vv),
    coalesce(json_type(vv) = 'OBJECT', false) AS is_obj FROM msg_valid
),
live AS (
  SELECT
    CASE WHEN is_obj THEN json_extract_string(vv, '$.order_id') END AS order_id,
    CASE WHEN is_obj AND regexp_full_match(json_extract_string(vv, '$.timestamp'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(CASE WHEN regexp_matches(json_extract_string(vv, '$.timestamp'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(vv, '$.timestamp') ELSE json_extract_string(vv, '$.timestamp') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS order_timestamp,
    CASE WHEN is_obj THEN json_extract_string(vv, '$.restaurant_id') END AS restaurant_id,
    CASE WHEN is_obj THEN json_extract_string(vv, '$.customer_id') END AS customer_id,
    CASE WHEN is_obj THEN json_extract_string(vv, '$.order_type') END AS order_type,
    CASE WHEN is_obj AND json_type(vv, '$.items') NOT IN ('NULL') THEN CAST(json_extract(vv, '$.items') AS VARCHAR) END AS items,
    CASE WHEN is_obj AND json_type(vv, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN try_cast(CAST(json_extract(vv, '$.total_amount') AS DOUBLE) AS DECIMAL(10,2)) END AS total_amount,
    CASE WHEN is_obj THEN json_extract_string(vv, '$.payment_method') END AS payment_method,
    CASE WHEN is_obj THEN json_extract_string(vv, '$.order_status') END AS order_status,
    CAST(NULL AS VARCHAR) AS _source_table
  FROM msg_obj
),
bronze AS (
  SELECT * FROM live UNION ALL SELECT * FROM hist
),
bronze_valid AS (
  SELECT *, CASE WHEN ltrim(items) LIKE '[%' AND json_valid(items) THEN items END AS items_json FROM bronze
),
bronze_parsed AS (
  SELECT *, coalesce(json_type(items_json) = 'ARRAY', false) AS items_ok FROM bronze_valid
),
fo_cand AS (
  SELECT order_id, order_timestamp,
    CAST(order_timestamp AS DATE) AS order_date,
    CAST(hour(order_timestamp) AS INTEGER) AS order_hour,
    dayname(order_timestamp) AS day_of_week,
    coalesce(dayofweek(order_timestamp) IN (0, 6), false) AS is_weekend,
    restaurant_id, customer_id, order_type,
    CAST(json_array_length(CASE WHEN items_ok THEN items_json END) AS INTEGER) AS item_count,
    total_amount, payment_method, order_status
  FROM bronze_parsed
),
fact_orders AS (
  SELECT * FROM fo_cand
  WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
    AND restaurant_id IS NOT NULL AND coalesce(item_count > 0, false) AND coalesce(total_amount > 0, false)
    AND coalesce(order_status IN ('completed', 'pending', 'ready', 'delivered', 'preparing', 'confirm', 'confirmed'), false)
    AND coalesce(payment_method IN ('cash', 'card', 'wallet'), false)
),
raw_lines AS (
  SELECT order_id, restaurant_id, order_timestamp, unnest(CAST(json_extract(items_json, '$[*]') AS JSON[])) AS line
  FROM bronze_parsed WHERE items_ok
),
fi_cand AS (
  SELECT order_id,
    json_extract_string(line, '$.item_id') AS item_id,
    restaurant_id, order_timestamp,
    CAST(order_timestamp AS DATE) AS order_date,
    json_extract_string(line, '$.name') AS item_name,
    json_extract_string(line, '$.category') AS item_category,
    CASE WHEN json_type(line, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(line, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(line, '$.unit_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(CAST(json_extract(line, '$.unit_price') AS DOUBLE) AS DECIMAL(10,2)) END AS unit_price,
    CASE WHEN json_type(line, '$.subtotal') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(CAST(json_extract(line, '$.subtotal') AS DOUBLE) AS DECIMAL(10,2)) END AS subtotal
  FROM raw_lines
),
fact_order_items AS (
  SELECT * FROM fi_cand
  WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
    AND coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false) AND coalesce(subtotal > 0, false)
)
