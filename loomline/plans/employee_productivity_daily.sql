SELECT employee_id, store_id, transaction_date, currency, count(*) AS line_count,
       count(DISTINCT invoice_id) AS invoice_count, CAST(sum(quantity) AS BIGINT) AS units,
       round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
FROM fact_transactions
WHERE transaction_date IS NOT NULL
GROUP BY employee_id, store_id, transaction_date, currency
