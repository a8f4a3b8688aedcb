SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, category, sub_category, currency,
       CAST(sum(quantity) AS BIGINT) AS units, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
FROM fact_products
GROUP BY 1, category, sub_category, currency
