SELECT invoice_id, min(transaction_date) AS transaction_date, min(store_id) AS store_id,
       min(customer_id) AS customer_id, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       CAST(sum(quantity) AS BIGINT) AS units, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS computed_total, max(invoice_total) AS stated_total
FROM fact_transactions
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
