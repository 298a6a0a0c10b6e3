WITH changes AS (
  SELECT DISTINCT ON (start_lsn, seqval, operation) * FROM customer_change_log WHERE operation IN (1, 2, 4)
  ORDER BY start_lsn, seqval, operation, capture_instance DESC
),
events AS (
  SELECT customer_id, name, email, phone, city, join_date, start_lsn, seqval, operation, commit_time FROM changes
  UNION ALL SELECT customer_id, name, email, phone, city, join_date, -1, -1, 0, NULL FROM customers
),
timed AS (SELECT *, lead(commit_time) OVER (PARTITION BY customer_id ORDER BY start_lsn, seqval, operation) AS valid_to FROM events)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY start_lsn, seqval, operation) AS INT) AS version,
  name, email, phone, city, join_date, commit_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM timed WHERE operation <> 1
