SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, country, currency,
       count(DISTINCT invoice_id) AS invoice_count, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
FROM fact_countries
GROUP BY 1, country, currency
