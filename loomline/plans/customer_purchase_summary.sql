SELECT f.customer_id, c.name, count(DISTINCT f.invoice_id) AS invoice_count, count(*) AS line_count,
       CAST(sum(f.quantity) AS BIGINT) AS units, round(sum(CAST(f.line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount,
       min(f.transaction_date) AS first_date, max(f.transaction_date) AS last_date
FROM fact_transactions f
LEFT JOIN silver_customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id, c.name
