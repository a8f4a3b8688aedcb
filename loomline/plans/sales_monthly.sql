SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_date,
       round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
FROM fact_transactions
GROUP BY CAST(date_trunc('month', transaction_date) AS DATE)
ORDER BY 1 ASC NULLS FIRST
