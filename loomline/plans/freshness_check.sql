SELECT 'fact_transactions' AS table_name, max(transaction_date) AS newest_date,
       CAST(DATE '2025-07-01' - max(transaction_date) AS INTEGER) AS age_days,
       coalesce(DATE '2025-07-01' - max(transaction_date) <= 2, false) AS passed
FROM fact_transactions
