WITH activity AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM fact_transactions WHERE transaction_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM activity GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers
FROM activity a JOIN cohorts c ON a.customer_id = c.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, 2, s.cohort_size
