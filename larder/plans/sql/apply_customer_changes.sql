WITH ch AS (SELECT DISTINCT ON (start_lsn, seqval, operation) * FROM customer_change_log WHERE operation IN (1, 2, 4)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_lsn DESC, seqval DESC, operation DESC) AS rk FROM ch)
  WHERE rk = 1
)
SELECT customer_id, name, email, phone, city, join_date FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM latest)
UNION ALL
SELECT customer_id, name, email, phone, city, join_date FROM latest WHERE operation <> 1
