SELECT transaction_date, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
FROM fact_transactions
GROUP BY transaction_date
ORDER BY transaction_date ASC NULLS FIRST
