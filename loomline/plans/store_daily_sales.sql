SELECT store_id, transaction_date, currency, count(DISTINCT invoice_id) AS invoice_count,
       count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
FROM fact_transactions
GROUP BY store_id, transaction_date, currency
