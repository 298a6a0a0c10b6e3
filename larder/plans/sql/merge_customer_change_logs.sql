WITH n AS (SELECT * FROM customer_change_log WHERE capture_instance = 'dbo_customers_v2'),
o AS (SELECT * FROM customer_change_log WHERE capture_instance = 'dbo_customers_v1' AND start_lsn > 0)
SELECT capture_instance, start_lsn, seqval, operation, update_mask, commit_time, customer_id, name, email, phone, city, join_date, marketing_opt_in FROM n
UNION ALL
SELECT 'dbo_customers_v2', start_lsn, seqval, operation, update_mask, commit_time, customer_id, name, email, phone, city, join_date, CAST(NULL AS BOOLEAN)
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.start_lsn = o.start_lsn AND n.seqval = o.seqval AND n.operation = o.operation)
