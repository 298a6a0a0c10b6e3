-- uses: orders
, firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM fact_orders GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, order_date) AS INT) AS months_since, cohort_customers,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_customers AS retention,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fact_orders JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2, 3
